-- Each date text under the three ways of reading it.
SELECT DISTINCT sets_date AS date_text,
       try_strptime('20' || date_text[7:8] || date_text[3:6] || date_text[1:2], '%Y-%m-%d')::DATE
           AS day_first_date,
       CASE WHEN date_text[1:2] <= '12'
                THEN try_strptime('20' || date_text[7:8] || '-' || date_text[1:5], '%Y-%m-%d')::DATE
            WHEN date_text[1:2] <= '31' THEN day_first_date
            ELSE try_strptime('20' || date_text, '%Y-%m-%d')::DATE END AS guessed_date,
       CASE WHEN regexp_full_match(date_text, '20\d\d-\d\d-\d\d')
            THEN try_strptime(date_text, '%Y-%m-%d')::DATE END AS iso_date
FROM marked_lines
