-- Verdict per inbox file: row count, bad rows, reason and first bad column.
WITH files AS (
    SELECT file_name, CAST(arrived_at AS TIMESTAMP) AS arrived_at, header
    FROM export_files
    WHERE file_name NOT LIKE '%/%' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, 'error')
),
cells AS (
    SELECT
        source_file,
        {{missing:number}} AS c_number,
        {{missing:date_sozdaniya}} AS c_created,
        {{missing:date_zakritiya}} AS c_closed,
        {{missing:nedel_nazad_zakrito}} AS c_weeks
    FROM ticket_export
),
flags AS (
    SELECT
        source_file,
        c_number IS NOT NULL AND {{integer:c_number}} IS NULL AS bad_number,
        c_created IS NOT NULL AND {{timestamp:c_created}} IS NULL AS bad_created,
        c_closed IS NOT NULL AND {{timestamp:c_closed}} IS NULL AS bad_closed,
        c_weeks IS NOT NULL AND {{integer:c_weeks}} IS NULL AS bad_weeks
    FROM cells
),
stats AS (
    SELECT
        source_file,
        count(*) AS row_count,
        count(*) FILTER (WHERE bad_number OR bad_created OR bad_closed OR bad_weeks) AS bad_rows,
        bool_or(bad_number) AS bad_number,
        bool_or(bad_created) AS bad_created,
        bool_or(bad_closed) AS bad_closed,
        bool_or(bad_weeks) AS bad_weeks
    FROM flags
    GROUP BY source_file
),
joined AS (
    SELECT
        f.file_name,
        f.arrived_at,
        coalesce(s.row_count, 0) AS row_count,
        coalesce(s.bad_rows, 0) AS bad_rows,
        CASE
            WHEN NOT list_contains(f.header, 'number') THEN 'number'
            WHEN NOT list_contains(f.header, 'date_sozdaniya') THEN 'date_sozdaniya'
            WHEN NOT list_contains(f.header, 'date_zakritiya') THEN 'date_zakritiya'
            WHEN NOT list_contains(f.header, 'priznak_prosrochki') THEN 'priznak_prosrochki'
            WHEN NOT list_contains(f.header, 'nedel_nazad_zakrito') THEN 'nedel_nazad_zakrito'
        END AS missing_column,
        CASE
            WHEN s.bad_number THEN 'number'
            WHEN s.bad_created THEN 'date_sozdaniya'
            WHEN s.bad_closed THEN 'date_zakritiya'
            WHEN s.bad_weeks THEN 'nedel_nazad_zakrito'
        END AS bad_column
    FROM files f
    LEFT JOIN stats s ON s.source_file = f.file_name
)
SELECT
    file_name,
    arrived_at,
    row_count,
    bad_rows,
    CASE
        WHEN row_count = 0 THEN 'empty'
        WHEN missing_column IS NOT NULL THEN 'missing_column'
        WHEN bad_rows > 0 THEN 'bad_value'
    END AS reason,
    CASE
        WHEN row_count = 0 THEN NULL
        WHEN missing_column IS NOT NULL THEN missing_column
        WHEN bad_rows > 0 THEN bad_column
    END AS first_bad_column
FROM joined
