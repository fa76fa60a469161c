-- People recorded in two or more departments for the same ticket times.
WITH fact AS ({{accepted_rows}}),
roles AS (
    SELECT 'initiator' AS role, initiator AS person, creation_date, closing_date, initiators_department AS department FROM fact
    UNION ALL
    SELECT 'responsible', responsible, creation_date, closing_date, responsibles_department FROM fact
)
SELECT role, person, creation_date, closing_date, count(DISTINCT coalesce(department, chr(0)) ) AS departments
FROM roles WHERE person IS NOT NULL AND creation_date IS NOT NULL
GROUP BY role, person, creation_date, closing_date
HAVING count(DISTINCT coalesce(department, chr(0))) >= 2
