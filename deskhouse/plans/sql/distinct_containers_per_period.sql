-- Exact distinct containers per year and month.
SELECT year, month, count(DISTINCT container) AS containers FROM ({{normalized_containers}}) GROUP BY year, month
