-- Pairs of accepted files with equal fact rows, the earlier file first.
WITH fact AS ({{accepted_rows}}),
per_file AS (
    SELECT source_file, arrived_at, count(*) AS copies,
           CAST(to_json([CAST(x AS VARCHAR) FOR x IN [CAST(number AS VARCHAR), initiator, responsible, co_executors, CAST(creation_date AS VARCHAR),
               CAST(closing_date AS VARCHAR), initiators_department, status, group_, request_type, automation_project,
               responsibles_department, tag, CAST(overdue_indicator AS VARCHAR), CAST(weeks_closed_ago AS VARCHAR)]]) AS VARCHAR) AS line
    FROM fact GROUP BY ALL
),
sizes AS (SELECT source_file, count(*) AS distinct_rows FROM per_file GROUP BY source_file)
SELECT a.source_file, b.source_file AS later_file, any_value(s.distinct_rows) AS distinct_rows, count(*) AS shared_rows,
       count(*) = any_value(s.distinct_rows) AS complete, CAST(sum(b.copies) AS BIGINT) AS repeated_rows
FROM per_file a JOIN per_file b ON a.line = b.line AND (a.arrived_at, a.source_file) < (b.arrived_at, b.source_file)
JOIN sizes s ON s.source_file = a.source_file
GROUP BY a.source_file, b.source_file
