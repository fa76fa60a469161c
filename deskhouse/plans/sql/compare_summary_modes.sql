-- Ticket numbers in either report variant, with their row counts in each.
WITH c AS (SELECT request_number, count(*) AS n FROM ({{request_summary_calendar}}) GROUP BY request_number),
i AS (SELECT request_number, count(*) AS n FROM ({{request_summary_iso}}) GROUP BY request_number)
SELECT coalesce(c.request_number, i.request_number) AS request_number,
       coalesce(c.n, 0) > 0 AS in_calendar, coalesce(i.n, 0) > 0 AS in_iso,
       coalesce(c.n, 0) AS calendar_rows, coalesce(i.n, 0) AS iso_rows
FROM c FULL OUTER JOIN i ON c.request_number IS NOT DISTINCT FROM i.request_number
