-- One row per restored tax number with its check, most frequent name and counts.
WITH bare AS (
    SELECT company_inn, regexp_replace(company_inn, '\s+', '', 'g') AS digits,
           trim(regexp_replace(company_name_unified, '\s+', ' ', 'g')) AS name
    FROM reference_inn WHERE company_inn IS NOT NULL
),
cells AS (
    SELECT company_inn, name,
           CASE WHEN regexp_full_match(digits, '[0-9]{1,9}') THEN lpad(digits, 10, '0')
                WHEN regexp_full_match(digits, '[0-9]{11}') THEN '0' || digits ELSE digits END AS tax_number
    FROM bare
),
names AS (
    SELECT tax_number, name, row_number() OVER (PARTITION BY tax_number ORDER BY count(*) DESC, name) AS place
    FROM cells WHERE name IS NOT NULL GROUP BY tax_number, name
),
numbers AS (
    SELECT tax_number, count(DISTINCT name) AS name_variants, count(DISTINCT company_inn) AS number_variants, count(*) AS rows,
           [try_cast(d AS INTEGER) FOR d IN string_split(tax_number, '')] AS d
    FROM cells GROUP BY tax_number
)
SELECT n.tax_number,
       CASE WHEN regexp_full_match(n.tax_number, '[0-9]{10}')
            THEN list_dot_product(CAST(d[1:9] AS DOUBLE[]), [2, 4, 10, 3, 5, 9, 4, 6, 8]::DOUBLE[]) % 11 % 10 = d[10]
            WHEN regexp_full_match(n.tax_number, '[0-9]{12}')
            THEN list_dot_product(CAST(d[1:10] AS DOUBLE[]), [7, 2, 4, 10, 3, 5, 9, 4, 6, 8]::DOUBLE[]) % 11 % 10 = d[11]
             AND list_dot_product(CAST(d[1:11] AS DOUBLE[]), [3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8]::DOUBLE[]) % 11 % 10 = d[12]
            ELSE false END AS valid,
       m.name AS company_name, name_variants, number_variants, rows
FROM numbers n LEFT JOIN names m ON m.tax_number = n.tax_number AND m.place = 1
