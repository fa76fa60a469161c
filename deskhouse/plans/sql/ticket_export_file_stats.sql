-- Per inbox file: lines, distinct readable numbers, acceptance, creation range.
WITH verdicts AS ({{file_verdicts}}),
cells AS (
    SELECT source_file, {{integer:c_number}} AS number, {{timestamp:c_created}} AS created
    FROM (SELECT source_file, {{missing:number}} AS c_number, {{missing:date_sozdaniya}} AS c_created FROM ticket_export)
),
stats AS (SELECT source_file, count(DISTINCT number) AS distinct_numbers, min(created) AS lo, max(created) AS hi FROM cells GROUP BY source_file)
SELECT v.file_name, v.arrived_at, CAST(v.row_count AS BIGINT) AS row_count, coalesce(s.distinct_numbers, 0) AS distinct_numbers,
       v.reason IS NULL AS accepted, s.lo AS earliest_creation, s.hi AS latest_creation,
       CAST(floor(epoch_us(v.arrived_at - s.hi) / 86400000000.0) AS BIGINT) AS lag_days
FROM verdicts v LEFT JOIN stats s ON s.source_file = v.file_name
