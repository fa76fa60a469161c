-- Each stored container spelling, its normalised form and ISO 6346 validity.
WITH spellings AS (
    SELECT container_number, count(*) AS rows,
           upper(regexp_replace(container_number, '[ \t\n\r\f\v]+', '', 'g')) AS n
    FROM export_nw WHERE container_number IS NOT NULL GROUP BY container_number
),
letters AS (
    SELECT MAP {'A': 10, 'B': 12, 'C': 13, 'D': 14, 'E': 15, 'F': 16, 'G': 17, 'H': 18, 'I': 19, 'J': 20, 'K': 21, 'L': 23, 'M': 24,
                'N': 25, 'O': 26, 'P': 27, 'Q': 28, 'R': 29, 'S': 30, 'T': 31, 'U': 32, 'V': 34, 'W': 35, 'X': 36, 'Y': 37, 'Z': 38} AS v
),
scored AS (
    SELECT s.*, regexp_full_match(n, '[A-Z]{3}[UJZ][0-9]{7}') AS shaped,
        CASE WHEN regexp_full_match(n, '[A-Z]{3}[UJZ][0-9]{7}') THEN
            ((l.v[substr(n, 1, 1)] * 1 + l.v[substr(n, 2, 1)] * 2 + l.v[substr(n, 3, 1)] * 4 + l.v[substr(n, 4, 1)] * 8
              + TRY_CAST(substr(n, 5, 1) AS INTEGER) * 16 + TRY_CAST(substr(n, 6, 1) AS INTEGER) * 32 + TRY_CAST(substr(n, 7, 1) AS INTEGER) * 64
              + TRY_CAST(substr(n, 8, 1) AS INTEGER) * 128 + TRY_CAST(substr(n, 9, 1) AS INTEGER) * 256 + TRY_CAST(substr(n, 10, 1) AS INTEGER) * 512) % 11) % 10
        END AS check_digit
    FROM spellings s, letters l
)
SELECT container_number, n AS normalised,
       coalesce(shaped AND check_digit = TRY_CAST(substr(n, 11, 1) AS INTEGER), false) AS valid, rows
FROM scored
