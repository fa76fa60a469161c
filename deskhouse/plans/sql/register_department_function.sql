-- Each distinct department value of the fact, NULL included, with its unit.
WITH fact AS ({{accepted_rows}}),
names AS (
    SELECT initiators_department AS department FROM fact
    UNION SELECT responsibles_department FROM fact
)
SELECT department, {{unit:department}} AS unit FROM names
