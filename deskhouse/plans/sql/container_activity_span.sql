-- First and last active month, active months and rows per container.
SELECT
    container,
    CAST(min(year * 100 + month) AS INTEGER) AS first_period,
    CAST(max(year * 100 + month) AS INTEGER) AS last_period,
    count(DISTINCT year * 100 + month) AS active_months,
    count(*) AS rows
FROM ({{normalized_containers}})
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
GROUP BY container
