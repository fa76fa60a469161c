-- Most frequent spelling per tax number, ties to the smallest name.
WITH counts AS (
    SELECT company_inn, company_name_unified AS name, count(*) AS n FROM reference_inn
    WHERE company_inn IS NOT NULL AND company_name_unified IS NOT NULL GROUP BY 1, 2
)
SELECT company_inn, first(name ORDER BY n DESC, name ASC) AS canonical_name, count(*) AS variants, sum(n) AS rows
FROM counts GROUP BY company_inn
