-- The flat ticket fact: typed rows of accepted inbox files.
SELECT
    number, initiator, responsible, co_executors, creation_date, closing_date,
    initiators_department, status, group_, request_type, automation_project,
    responsibles_department, tag, overdue_indicator, weeks_closed_ago
FROM ({{accepted_rows}})
