SELECT * EXCLUDE (source) FROM sheet_sizes WHERE source = 'plain'
