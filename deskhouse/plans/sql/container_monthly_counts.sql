-- Rows per normalised container, year and month.
SELECT container, year, month, count(*) AS rows FROM ({{normalized_containers}}) GROUP BY container, year, month
