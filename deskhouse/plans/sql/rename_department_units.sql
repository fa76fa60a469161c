-- Distinct department names of the fact with their units.
WITH fact AS ({{accepted_rows}}),
names AS (
    SELECT initiators_department AS department FROM fact
    UNION SELECT responsibles_department FROM fact
)
SELECT department, {{unit:department}} AS unit FROM names WHERE department IS NOT NULL
