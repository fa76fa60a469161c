-- Row counts of the six published names.
SELECT 'combined_requests' AS view_name, count(*) AS row_count FROM ({{combined_requests}})
UNION ALL SELECT 'request_summary_calendar', count(*) FROM ({{request_summary_calendar}})
UNION ALL SELECT 'request_summary_iso', count(*) FROM ({{request_summary_iso}})
UNION ALL SELECT 'count_by_container', count(*) FROM ({{count_by_container}})
UNION ALL SELECT 'distinct_export_periods', count(*) FROM ({{distinct_export_periods}})
UNION ALL SELECT 'distinct_companies', count(*) FROM ({{distinct_companies}})
