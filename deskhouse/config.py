"""Business literals of the help-desk warehouse, kept in one place.

Every operator takes its literals from a :class:`ReportConfig` (or the module
constants below), so a deployment with other groups, statuses or department
rules changes configuration, not code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Default report date for the weekly reports and the "still open" cut-off.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 18, 12, 0, 0)

# CSV export header -> English fact column, in fact column order.
HEADER_TO_FACT = (
    ("number", "number"),
    ("postanovshik", "initiator"),
    ("otvetstvennij", "responsible"),
    ("soispolniteli", "co_executors"),
    ("date_sozdaniya", "creation_date"),
    ("date_zakritiya", "closing_date"),
    ("podrazdelenie_postanovshika", "initiators_department"),
    ("sostoyanie", "status"),
    ("gruppa", "group_"),
    ("tip_obrasheniya", "request_type"),
    ("proekt_avtomatizacii", "automation_project"),
    ("podrazdelenie_otvetstvennogo", "responsibles_department"),
    ("teg", "tag"),
    ("priznak_prosrochki", "overdue_indicator"),
    ("nedel_nazad_zakrito", "weeks_closed_ago"),
)

# Header columns an export file must carry, in the order rejects are reported.
REQUIRED_HEADERS = (
    "number",
    "date_sozdaniya",
    "date_zakritiya",
    "priznak_prosrochki",
    "nedel_nazad_zakrito",
)

# Required headers whose cells must be whole numbers / readable times.
INTEGER_HEADERS = ("number", "nedel_nazad_zakrito")
TIMESTAMP_HEADERS = ("date_sozdaniya", "date_zakritiya")

# Cell texts read as missing (the pandas default missing-value tokens).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Work groups the weekly reports keep.
REPORT_GROUPS = ("ПОЛИТИКА ИНФОБЕЗА", "#HelpDesk")

# Assignee name fragments the weekly reports drop (service and test accounts).
EXCLUDED_RESPONSIBLE_FRAGMENTS = ("esk", "Филип", "Прист")

# Assignee department fragment the weekly reports drop.
EXCLUDED_DEPARTMENT_FRAGMENT = "генераль"

# Statuses that count as completed.
COMPLETED_STATUSES = ("Завершена", "Условно завершена")

# Weekday names, Monday first.
DAY_NAMES = ("Понедельник", "Вторник", "Среда", "Четверг", "Пятница", "Суббота", "Воскресенье")

# Department -> organisational unit folding rules, first match wins.
# Each rule is (unit, exact names, name prefix or None).
UNIT_EXPLOITATION = "Управление эксплуатации"
UNIT_NETWORK = "УССИ"
UNIT_ADMIN = "АХО"
UNIT_IT = "ДИТ"
UNIT_DIGITAL = "ДЦР"

DEPARTMENT_RULES = (
    (UNIT_EXPLOITATION, ("Отдел запуска и сопровождения удаленных объектов", "Отдел поддержки пользователей"), None),
    (
        UNIT_NETWORK,
        (
            "Управление сетевой и серверной инфраструктурой",
            "Отдел системного администрирования",
            "Отдел КСБ",
            "Отдел комплексной системы безопасности",
            "Отдел мониторинга",
            "Отдел сети передачи данных",
            "Группа монтажа СПД",
        ),
        "Отдел сети передачи данных",
    ),
    (UNIT_ADMIN, ("Административно-хозяйственный отдел",), None),
    (UNIT_IT, ("Департамент информационных технологий",), None),
    (
        UNIT_DIGITAL,
        (
            "Департамент цифрового развития",
            "Отдел управления данными",
            "Группа администрирования корпоративного портала",
            "Отдел разработки",
            "Проектный офис.",
            "Проектный офис",
        ),
        None,
    ),
)

# The ISO-week report also folds this name into the network unit for assignees.
ISO_EXTRA_NETWORK_NAMES = ("Отдел СПД",)

# Units whose ISO-week assignee rules test the assignee's own department;
# the remaining units are tested on the initiator's department in that report.
ISO_ASSIGNEE_TESTED_UNITS = (UNIT_EXPLOITATION, UNIT_NETWORK)


@dataclass(frozen=True)
class ReportConfig:
    """Literals used by the weekly reports and the ticket rules."""

    groups: tuple[str, ...] = REPORT_GROUPS
    excluded_responsible_fragments: tuple[str, ...] = EXCLUDED_RESPONSIBLE_FRAGMENTS
    excluded_department_fragment: str = EXCLUDED_DEPARTMENT_FRAGMENT
    completed_statuses: tuple[str, ...] = COMPLETED_STATUSES
    day_names: tuple[str, ...] = DAY_NAMES
    department_rules: tuple = DEPARTMENT_RULES
    iso_extra_network_names: tuple[str, ...] = ISO_EXTRA_NETWORK_NAMES
    min_weeks: int = 1
    max_weeks: int = 8
    extra: dict = field(default_factory=dict)


DEFAULT_CONFIG = ReportConfig()
