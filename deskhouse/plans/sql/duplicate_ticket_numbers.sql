-- Numbers loaded more than once, with distinct versions and files.
WITH fact AS ({{accepted_rows}})
SELECT number, count(*) AS row_count,
       count(DISTINCT (number, initiator, responsible, co_executors, creation_date, closing_date, initiators_department, status,
                       group_, request_type, automation_project, responsibles_department, tag, overdue_indicator, weeks_closed_ago)) AS versions,
       count(DISTINCT source_file) AS files
FROM fact WHERE number IS NOT NULL GROUP BY number HAVING count(*) > 1
