-- Calendar report rolled up per creation week, label and assignee unit.
SELECT creation_week, week_period, responsibles_department, count(*) AS tickets,
       count(*) FILTER (WHERE is_completed) AS completed, count(*) FILTER (WHERE is_overdue) AS overdue,
       count(*) FILTER (WHERE NOT is_current_week) AS closed_this_week
FROM ({{request_summary_calendar}})
GROUP BY creation_week, week_period, responsibles_department
