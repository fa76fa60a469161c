-- The first accepted file that shows each ticket overdue.
WITH fact AS ({{accepted_rows}}),
overdue AS (
    SELECT number, source_file, arrived_at, closing_date IS NULL AS open
    FROM fact
    WHERE number IS NOT NULL AND CAST(coalesce(closing_date, arrived_at) AS DATE) - CAST(creation_date AS DATE) > 1
),
files AS (SELECT number, source_file, arrived_at, bool_or(open) AS still_open FROM overdue GROUP BY ALL)
SELECT number, source_file, arrived_at, still_open FROM files
QUALIFY row_number() OVER (PARTITION BY number ORDER BY arrived_at, source_file) = 1
