"""Row-level column expressions used across the claim jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "days_between",
    "age_years",
    "age_group",
    "code_rollup",
    "code_numeric",
    "NUMBER_PATTERN",
    "is_yes",
    "recode",
    "first_digit",
    "col_or",
]

# A decimal number after code clean-up: digits with an optional fraction.
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# Age brackets (lower bound exclusive except the first, upper inclusive); the rest is the catch-all.
AGE_BRACKETS = [("Young", 1.0, 40.0), ("Mid", 40.0, 60.0), ("Old", 60.0, 80.0)]
AGE_CATCH_ALL = "Very Old"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end precedes start)."""
    return F.datediff(col_or(end), col_or(start))


def age_years(dob: str | Column, at: str | Column) -> Column:
    """Age in years to one decimal: days / 365, ties to the even digit."""
    return F.bround(days_between(at, dob).cast("double") / F.lit(365.0), 1)


def age_group(age: str | Column) -> Column:
    """Bracket an age: Young [1, 40], Mid (40, 60], Old (60, 80], else Very Old (nulls included)."""
    a = col_or(age)
    expr = None
    for i, (name, lo, hi) in enumerate(AGE_BRACKETS):
        cond = (a >= lo) & (a <= hi) if i == 0 else (a > lo) & (a <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(AGE_CATCH_ALL)


def code_rollup(code: str | Column) -> Column:
    """Group code of a diagnosis code: 4 characters when it starts with 'E', else 3."""
    c = col_or(code)
    return F.when(c.startswith("E"), F.substring(c, 1, 4)).otherwise(F.substring(c, 1, 3))


def _drop_first(c: Column, letter: str) -> Column:
    return F.regexp_replace(c, f"^([^{letter}]*){letter}", "$1")


def code_numeric(code: str | Column) -> Column:
    """Numeric value of a code after removing its first 'V' and then its first 'E'.

    Leading zeros vanish; anything that is not a plain decimal number afterwards
    (empty text, letters left, signs) gives null.
    """
    rest = _drop_first(_drop_first(col_or(code), "V"), "E")
    return F.when(rest.rlike(NUMBER_PATTERN), rest.cast("double"))


def is_yes(c: str | Column, yes: str = "Y") -> Column:
    """1 when the value is exactly ``yes``, else 0 (nulls included)."""
    return F.when(col_or(c) == yes, 1).otherwise(0).cast("int")


def recode(c: str | Column, old, new) -> Column:
    """Replace one value by another and keep every other value (nulls stay null)."""
    x = col_or(c)
    return F.when(x == old, F.lit(new)).otherwise(x)


def first_digit(x: str | Column) -> Column:
    """Leading decimal digit of a positive number."""
    v = F.abs(col_or(x))
    return F.substring(F.regexp_replace(F.format_string("%.15e", v), r"[^0-9]", ""), 1, 1).cast("int")
