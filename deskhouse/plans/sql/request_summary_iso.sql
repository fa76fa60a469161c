-- Weekly report, ISO weeks, as of 2026-03-18 12:00:00.
WITH wide AS ({{combined_requests}}),
params AS (SELECT TIMESTAMP '2026-03-18 12:00:00' AS as_of),
derived AS (
    SELECT
        w.request_number, w.request_type, w.automation_project, w.creation_date, w.closing_date,
        w.status_name, w.group_name, w.tag_name, w.initiator,
        {{unit:w.initiators_department}} AS initiators_department,
        w.responsible,
        CASE
            WHEN w.responsibles_department IN ('Отдел запуска и сопровождения удаленных объектов', 'Отдел поддержки пользователей') THEN 'Управление эксплуатации'
            WHEN w.responsibles_department IN ('Управление сетевой и серверной инфраструктурой', 'Отдел системного администрирования', 'Отдел КСБ',
                'Отдел комплексной системы безопасности', 'Отдел мониторинга', 'Отдел сети передачи данных', 'Группа монтажа СПД', 'Отдел СПД')
                OR starts_with(w.responsibles_department, 'Отдел сети передачи данных') THEN 'УССИ'
            WHEN w.initiators_department = 'Административно-хозяйственный отдел' THEN 'АХО'
            WHEN w.initiators_department = 'Департамент информационных технологий' THEN 'ДИТ'
            WHEN w.initiators_department IN ('Департамент цифрового развития', 'Отдел управления данными',
                'Группа администрирования корпоративного портала', 'Отдел разработки', 'Проектный офис.', 'Проектный офис') THEN 'ДЦР'
            ELSE w.responsibles_department
        END AS responsibles_department,
        w.co_executors,
        coalesce(w.status_name IN ('Завершена', 'Условно завершена'), false) AS is_completed,
        date_diff('day', CAST(w.creation_date AS DATE), CAST(coalesce(w.closing_date, p.as_of) AS DATE)) > 1 AS is_overdue,
        CAST(hour(w.creation_date) AS INTEGER) AS creation_hour,
        CAST(hour(w.closing_date) AS INTEGER) AS closing_hour,
        CAST(w.creation_date AS DATE) AS creation_day,
        CAST(w.closing_date AS DATE) AS closing_day,
        CAST(week(p.as_of) - week(w.creation_date) AS INTEGER) AS weeks_since_creation,
        CAST(week(p.as_of) - week(w.closing_date) AS INTEGER) AS weeks_since_closing,
        CAST(dayofweek(w.creation_date) AS INTEGER) AS creation_weekday,
        CAST(week(w.creation_date) AS INTEGER) AS creation_week,
        CAST(week(w.closing_date) AS INTEGER) AS closing_week,
        ['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота', 'Воскресенье'][isodow(w.creation_date)] AS day_name,
        strftime(date_trunc('week', CAST(w.creation_date AS DATE)), '%d.%m') || '-' ||
            strftime(date_trunc('week', CAST(w.creation_date AS DATE)) + INTERVAL 6 DAY, '%d.%m') AS week_period,
        week(w.closing_date) IS DISTINCT FROM week(p.as_of) AS is_current_week,
        w.responsibles_department AS raw_responsibles_department,
        year(p.as_of) AS as_of_year
    FROM wide w, params p
)
SELECT * EXCLUDE (as_of_year, raw_responsibles_department) FROM derived
WHERE group_name IN ('#HelpDesk', 'ПОЛИТИКА ИНФОБЕЗА')
  AND responsible NOT LIKE '%esk%' AND responsible NOT LIKE '%Филип%' AND responsible NOT LIKE '%Прист%'
  AND raw_responsibles_department NOT LIKE '%генераль%'
  AND weeks_since_creation BETWEEN 1 AND 8
  AND year(creation_date) = as_of_year
