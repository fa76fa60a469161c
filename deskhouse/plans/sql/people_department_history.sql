-- Departments each person was recorded in, with first and last creation time.
WITH fact AS ({{accepted_rows}}),
pairs AS (
    SELECT initiator AS person, initiators_department AS department, number, creation_date FROM fact
    UNION ALL
    SELECT responsible, responsibles_department, number, creation_date FROM fact
)
SELECT person, department, min(creation_date) AS first_seen, max(creation_date) AS last_seen, count(DISTINCT number) AS tickets
FROM pairs WHERE person IS NOT NULL AND department IS NOT NULL AND creation_date IS NOT NULL
GROUP BY person, department
