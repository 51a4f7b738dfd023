-- The trips of the one-column statements, with exact figures.
SELECT * FROM checked_trips WHERE source = 'plain' AND status = 'ok'
