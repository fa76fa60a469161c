-- Cleaned lines of accepted inbox files, with source_file and arrived_at.
WITH verdicts AS ({{file_verdicts}}),
accepted AS (SELECT file_name, arrived_at FROM verdicts WHERE reason IS NULL),
cells AS (
    SELECT
        t.source_file,
        a.arrived_at,
        {{missing:number}} AS c_number,
        {{missing:postanovshik}} AS initiator,
        {{missing:otvetstvennij}} AS responsible,
        {{missing:soispolniteli}} AS co_executors,
        {{missing:date_sozdaniya}} AS c_created,
        {{missing:date_zakritiya}} AS c_closed,
        {{missing:podrazdelenie_postanovshika}} AS initiators_department,
        {{missing:sostoyanie}} AS status,
        {{missing:gruppa}} AS group_,
        {{missing:tip_obrasheniya}} AS request_type,
        {{missing:proekt_avtomatizacii}} AS automation_project,
        {{missing:podrazdelenie_otvetstvennogo}} AS responsibles_department,
        {{missing:teg}} AS tag,
        {{missing:priznak_prosrochki}} AS c_overdue,
        {{missing:nedel_nazad_zakrito}} AS c_weeks
    FROM ticket_export t
    JOIN accepted a ON a.file_name = t.source_file
)
SELECT
    {{integer:c_number}} AS number,
    initiator,
    responsible,
    co_executors,
    {{timestamp:c_created}} AS creation_date,
    {{timestamp:c_closed}} AS closing_date,
    initiators_department,
    status,
    group_,
    request_type,
    automation_project,
    responsibles_department,
    tag,
    CASE
        WHEN lower(c_overdue) = 'false' THEN false
        WHEN try_cast(c_overdue AS DOUBLE) = 0 THEN false
        ELSE true
    END AS overdue_indicator,
    {{integer:c_weeks}} AS weeks_closed_ago,
    source_file,
    arrived_at
FROM cells
