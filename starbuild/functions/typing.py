"""Column expressions that turn landed feed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. The strict forms raise under ANSI mode (Spark's default), so
a batch with an unreadable value fails instead of loading NULLs; the ``try_``
forms return NULL and are used by audits that list such values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates land as month/day/year with one- or two-digit month and day.
US_DATE_FORMAT = "M/d/yyyy"
US_DATE_FORM = r"^\d{1,2}/\d{1,2}/\d{4}$"
# A cast alone would also read hexadecimal numbers and type suffixes such as 10d.
NUMBER_FORM = r"(?i)^\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Outer spaces removed (spaces only, not tabs); NULL stays NULL."""
    return F.trim(col_(c))


def _strictly(text: Column, form: str, typed: Column) -> Column:
    """``typed``, or an error naming the text that does not have the form; NULL stays NULL."""
    return F.when(~text.rlike(form), F.raise_error(F.concat(F.lit("unreadable value: "), text))).otherwise(typed)


def us_date(c: str | Column) -> Column:
    """Trimmed text read as M/d/yyyy; raises on an unreadable value (ANSI)."""
    return _strictly(trimmed(c), US_DATE_FORM, F.to_date(trimmed(c), US_DATE_FORMAT))


def try_us_date(c: str | Column) -> Column:
    """Trimmed text read as M/d/yyyy; NULL when it is not a real date."""
    return F.when(trimmed(c).rlike(US_DATE_FORM), F.try_to_date(trimmed(c), US_DATE_FORMAT))


def to_double(c: str | Column) -> Column:
    """Trimmed text as a double; raises on an unreadable value (ANSI)."""
    return _strictly(trimmed(c), NUMBER_FORM, trimmed(c).cast("double"))


def try_double(c: str | Column) -> Column:
    """Trimmed text as a double; NULL when it is not a number."""
    return F.when(trimmed(c).rlike(NUMBER_FORM), trimmed(c).try_cast("double"))


def to_rounded_long(c: str | Column) -> Column:
    """Trimmed text as a whole number, rounded half away from zero (2.5 -> 3)."""
    return F.round(to_double(c), 0).cast("long")


def try_rounded_long(c: str | Column) -> Column:
    """The same whole number; NULL when the text is not a number or does not fit, as NaN and 1e30."""
    return F.round(try_double(c), 0).try_cast("long")


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyymmdd."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: str | Column) -> Column:
    """The integer yyyymmdd back to a date."""
    k = col_(k)
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100).cast("int") % 100).cast("int"), (k % 100).cast("int")
    )


def differs(a: Column, b: Column) -> Column:
    """``a <> b`` in SQL three-valued logic: NULL on either side is not a difference."""
    return F.coalesce(a != b, F.lit(False))
