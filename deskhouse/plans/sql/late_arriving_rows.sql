-- Accepted rows that arrived 30 or more whole days after creation.
WITH fact AS ({{accepted_rows}}),
keyed AS (SELECT * FROM fact WHERE number IS NOT NULL),
first AS (SELECT number, min(arrived_at) AS first_arrival FROM keyed GROUP BY number),
late AS (
    SELECT DISTINCT number, source_file, creation_date, arrived_at,
           CAST(floor(epoch_us(arrived_at - creation_date) / 86400000000.0) AS BIGINT) AS lag_days
    FROM keyed WHERE creation_date IS NOT NULL
)
SELECT l.number, l.source_file, l.creation_date, l.arrived_at, l.lag_days, f.first_arrival
FROM late l JOIN first f USING (number) WHERE l.lag_days >= 30
