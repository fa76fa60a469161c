"""Text helpers: co-executor lists, container codes and company-name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CO_EXECUTOR_SEPARATOR = ", "
#: Runs of any white space, no-break spaces included.
WHITE_SPACE = r"(?U)\s+"


def co_executor_names(c: Column) -> Column:
    """Array of co-executor names: split on exactly ``', '``, each piece
    trimmed of spaces, empty pieces dropped.  NULL input gives an empty array."""
    pieces = F.split(F.coalesce(c, F.lit("")), CO_EXECUTOR_SEPARATOR)
    trimmed = F.transform(pieces, lambda p: F.trim(p))
    return F.filter(trimmed, lambda p: p != F.lit(""))


def normalize_container(c: Column) -> Column:
    """Container code without any white space, upper-cased; NULL when empty."""
    code = F.upper(F.regexp_replace(c, WHITE_SPACE, ""))
    return F.when(code != F.lit(""), code)


# ISO 6346 letter values: A=10 upward, skipping multiples of 11.
ISO6346_LETTER_VALUES = {
    "A": 10, "B": 12, "C": 13, "D": 14, "E": 15, "F": 16, "G": 17, "H": 18, "I": 19,
    "J": 20, "K": 21, "L": 23, "M": 24, "N": 25, "O": 26, "P": 27, "Q": 28, "R": 29,
    "S": 30, "T": 31, "U": 32, "V": 34, "W": 35, "X": 36, "Y": 37, "Z": 38,
}
CONTAINER_PATTERN = r"^[A-Z]{3}[UJZ][0-9]{7}$"


def container_check_digit_ok(code: Column) -> Column:
    """True when ``code`` (already normalised) has the ISO 6346 owner and
    category form and its last digit is the check digit of the first ten."""
    letters = F.create_map(*[x for k, v in ISO6346_LETTER_VALUES.items() for x in (F.lit(k), F.lit(v))])
    total = F.lit(0)
    for i in range(10):
        ch = F.substring(code, i + 1, 1)
        value = F.try_element_at(letters, ch) if i < 4 else ch.try_cast("int")
        total = total + value * F.lit(2**i)
    check = F.pmod(F.pmod(total, F.lit(11)), F.lit(10))
    shaped = F.coalesce(code.rlike(CONTAINER_PATTERN), F.lit(False))
    return shaped & F.coalesce(check == F.substring(code, 11, 1).try_cast("int"), F.lit(False))


def company_name_key(c: Column) -> Column:
    """Matching key of a company name: upper case, without « » " ' characters,
    runs of white space as one space, ends trimmed."""
    upper = F.upper(c)
    stripped = F.regexp_replace(upper, "[«»\"']", "")
    spaced = F.regexp_replace(stripped, WHITE_SPACE, " ")
    return F.trim(spaced)
