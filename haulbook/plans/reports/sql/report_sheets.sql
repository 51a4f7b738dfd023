SELECT * EXCLUDE (source) FROM sheet_values WHERE source = 'plain'
