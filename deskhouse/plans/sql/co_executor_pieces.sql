-- Co-executor pieces per fact row: split on ', ', trimmed, empty pieces dropped.
SELECT rid, number, trim(p, ' ') AS name FROM (
    SELECT rid, number, unnest(string_split(co_executors, ', ')) AS p FROM fact_numbered WHERE co_executors IS NOT NULL
) WHERE trim(p, ' ') <> ''
