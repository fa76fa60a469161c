-- Distinct month and year pairs.
SELECT DISTINCT month, year FROM export_nw
