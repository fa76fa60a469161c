-- Tax numbers with two or more name spellings.
SELECT company_inn, count(DISTINCT company_name_unified) AS name_count,
       list_sort(list(DISTINCT company_name_unified)) AS names, count(*) AS rows
FROM reference_inn
WHERE company_inn IS NOT NULL AND company_name_unified IS NOT NULL
GROUP BY company_inn
HAVING count(DISTINCT company_name_unified) >= 2
