-- Both weekly reports at every Wednesday noon of 2024-2026, by brute force.
WITH wide AS ({{combined_requests}}),
dates AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-03 12:00:00', TIMESTAMP '2026-12-30 12:00:00', INTERVAL 7 DAY)) AS as_of),
base AS (
    SELECT w.*, {{unit:w.responsibles_department}} AS unit_resp FROM wide w
    WHERE group_name IN ('#HelpDesk', 'ПОЛИТИКА ИНФОБЕЗА')
      AND responsible NOT LIKE '%esk%' AND responsible NOT LIKE '%Филип%' AND responsible NOT LIKE '%Прист%'
),
cal AS (
    SELECT d.as_of, 'calendar' AS mode, b.*
    FROM dates d JOIN base b
      ON year(b.creation_date) = year(d.as_of)
     AND date_diff('day', date_trunc('week', CAST(b.creation_date AS DATE)), date_trunc('week', CAST(d.as_of AS DATE))) // 7 BETWEEN 1 AND 8
    WHERE b.unit_resp NOT LIKE '%генераль%'
),
iso AS (
    SELECT d.as_of, 'iso' AS mode, b.*
    FROM dates d JOIN base b
      ON year(b.creation_date) = year(d.as_of)
     AND week(d.as_of) - week(b.creation_date) BETWEEN 1 AND 8
    WHERE b.responsibles_department NOT LIKE '%генераль%'
),
hits AS (SELECT * FROM cal UNION ALL SELECT * FROM iso),
counts AS (
    SELECT as_of, mode, count(*) AS report_rows,
           count(*) FILTER (WHERE date_diff('day', CAST(creation_date AS DATE), CAST(coalesce(closing_date, as_of) AS DATE)) > 1) AS overdue,
           count(*) FILTER (WHERE status_name IN ('Завершена', 'Условно завершена')) AS completed
    FROM hits GROUP BY as_of, mode
),
grid AS (SELECT as_of, mode FROM dates, (VALUES ('calendar'), ('iso')) m(mode))
SELECT g.as_of, g.mode, coalesce(c.report_rows, 0) AS report_rows, coalesce(c.overdue, 0) AS overdue, coalesce(c.completed, 0) AS completed
FROM grid g LEFT JOIN counts c USING (as_of, mode)
