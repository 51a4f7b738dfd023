WITH repairs AS (
    SELECT *, line || '   ' AS padded,
           regexp_replace(regexp_replace(padded, '^([0-9]{2})-([0-9])', '\1\2'),
                          '([^0-9][0-9]{2})-([0-9])', '\1\2', 'g') AS joined,
           regexp_replace(joined, '[^A-Za-ząćęłńóśźżĄĆĘŁŃÓŚŹŻ&.,/\-\p{Nd}\t-\r\x1c-\x1f\x85\pZ]', 'x', 'g') AS plain,
           ('(\d{2,5})\s+[L]+\s+(\d{2,5})\s+[L]+\s+[L0-9&.]+\s+\d{15}\s+(\d+,\d+|\d+)\s+\d+\s+'
            || '\w*\s*\d*\s+[\d,]+\s*/\s+[\d,]+\s+\d\s+([\d,]*)\s+\d*\s+\d*')
               .replace('L', 'A-Za-z \-ąćęłńóśźżĄĆĘŁŃÓŚŹŻ')
               .replace('\d', '\p{Nd}')
               .replace('\w', '[\pL\pN_]')
               .replace('\s', '[\t-\r\x1c-\x1f\x85\pZ]') AS pattern
    FROM unmatched_delivery_lines
),
chosen AS (
    SELECT *,
           CASE WHEN regexp_matches(padded, pattern) THEN ['trimmed_end', padded]
                WHEN regexp_matches(joined, pattern) THEN ['hyphenated_code', joined]
                WHEN regexp_matches(plain, pattern) THEN ['foreign_characters', plain]
                ELSE ['unknown', ''] END AS outcome
    FROM repairs
),
fields AS (
    SELECT *, [CASE WHEN regexp_full_match(text, '[0-9]{1,9}(,[0-9]{1,9})?') THEN replace(text, ',', '.')::DOUBLE END
               FOR text IN [regexp_extract(outcome[2], pattern, 3), regexp_extract(outcome[2], pattern, 4)]] AS numbers
    FROM chosen
)
SELECT report_id, page_no, pos, nr, outcome[1] AS cause,
       nullif(regexp_extract(outcome[2], pattern, 1), '') AS start_kod,
       nullif(regexp_extract(outcome[2], pattern, 2), '') AS stop_kod,
       numbers[1] AS mpal, numbers[2] AS kwota
FROM fields
