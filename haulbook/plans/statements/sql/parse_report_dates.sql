SELECT report_id, date_text, count(*) AS n_lines, guessed_date, day_first_date,
       coalesce(guessed_date <> day_first_date, false) AS ambiguous
FROM marked_lines JOIN date_meanings ON sets_date = date_text
WHERE source = 'plain'
GROUP BY ALL
