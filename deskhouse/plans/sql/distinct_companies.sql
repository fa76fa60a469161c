-- Distinct tax number and name pairs.
SELECT DISTINCT company_inn, company_name_unified FROM reference_inn
