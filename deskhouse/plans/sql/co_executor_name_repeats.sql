-- Names listed two or more times within one fact row's co-executor list.
WITH fact AS ({{accepted_rows}}),
fact_numbered AS (SELECT *, row_number() OVER () AS rid FROM fact),
pieces AS ({{co_executor_pieces}}),
per_row AS (SELECT number, rid, name, count(*) AS n FROM pieces WHERE number IS NOT NULL GROUP BY number, rid, name)
SELECT number, name, max(n) AS occurrences FROM per_row WHERE n >= 2 GROUP BY number, name
