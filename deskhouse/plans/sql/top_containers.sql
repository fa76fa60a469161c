-- The 100 containers with most rows, ties by code.
WITH totals AS (SELECT container, count(*) AS rows FROM ({{normalized_containers}}) GROUP BY container),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY rows DESC, container ASC) AS INTEGER) AS rank, container, rows,
           rows / sum(rows) OVER () AS share
    FROM totals
)
SELECT rank, container, rows, CAST(share AS DOUBLE) AS share FROM ranked WHERE rank <= 100
