-- Weekly report, Monday weeks, as of 2026-03-18 12:00:00.
WITH wide AS ({{combined_requests}}),
params AS (SELECT TIMESTAMP '2026-03-18 12:00:00' AS as_of),
derived AS (
    SELECT
        w.request_number, w.request_type, w.automation_project, w.creation_date, w.closing_date,
        w.status_name, w.group_name, w.tag_name, w.initiator,
        {{unit:w.initiators_department}} AS initiators_department,
        w.responsible,
        {{unit:w.responsibles_department}} AS responsibles_department,
        w.co_executors,
        coalesce(w.status_name IN ('Завершена', 'Условно завершена'), false) AS is_completed,
        date_diff('day', CAST(w.creation_date AS DATE), CAST(coalesce(w.closing_date, p.as_of) AS DATE)) > 1 AS is_overdue,
        CAST(hour(w.creation_date) AS INTEGER) AS creation_hour,
        CAST(hour(w.closing_date) AS INTEGER) AS closing_hour,
        CAST(w.creation_date AS DATE) AS creation_day,
        CAST(w.closing_date AS DATE) AS closing_day,
        CAST(date_diff('day', date_trunc('week', CAST(w.creation_date AS DATE)), date_trunc('week', CAST(p.as_of AS DATE))) // 7 AS INTEGER) AS weeks_since_creation,
        CAST(date_diff('day', date_trunc('week', CAST(w.closing_date AS DATE)), date_trunc('week', CAST(p.as_of AS DATE))) // 7 AS INTEGER) AS weeks_since_closing,
        CAST(isodow(w.creation_date) AS INTEGER) AS creation_weekday,
        CAST(date_diff('day', date_trunc('week', date_trunc('year', CAST(w.creation_date AS DATE))), date_trunc('week', CAST(w.creation_date AS DATE))) // 7 + 1 AS INTEGER) AS creation_week,
        CAST(date_diff('day', date_trunc('week', date_trunc('year', CAST(w.closing_date AS DATE))), date_trunc('week', CAST(w.closing_date AS DATE))) // 7 + 1 AS INTEGER) AS closing_week,
        ['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота', 'Воскресенье'][isodow(w.creation_date)] AS day_name,
        strftime(date_trunc('week', CAST(w.creation_date AS DATE)), '%d.%m') || '-' ||
            strftime(date_trunc('week', CAST(w.creation_date AS DATE)) + INTERVAL 6 DAY, '%d.%m') AS week_period,
        ((dayofyear(w.closing_date) + 6 - dayofweek(w.closing_date)) // 7) IS DISTINCT FROM
            ((dayofyear(p.as_of) + 6 - dayofweek(p.as_of)) // 7) AS is_current_week,
        year(p.as_of) AS as_of_year
    FROM wide w, params p
)
SELECT * EXCLUDE (as_of_year) FROM derived
WHERE group_name IN ('#HelpDesk', 'ПОЛИТИКА ИНФОБЕЗА')
  AND responsible NOT LIKE '%esk%' AND responsible NOT LIKE '%Филип%' AND responsible NOT LIKE '%Прист%'
  AND responsibles_department NOT LIKE '%генераль%'
  AND weeks_since_creation BETWEEN 1 AND 8
  AND year(creation_date) = as_of_year
