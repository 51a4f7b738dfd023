-- The marker lines of the one-column statements, with everything known about them.
SELECT * FROM filled_lines WHERE source = 'plain' AND has_marker
