"""Tolerant date reading and month keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def read_date(c: Column | str) -> Column:
    """Read raw text as a date, or null when it cannot be read.

    Outer white space is ignored; a 4-digit year, optionally '-M' and '-d' (missing parts are
    1) must form a real date, and a full year-month-day may be followed by a space or 'T' and
    anything. This is Spark's own string-to-date cast in its non-failing form, which alone would also
    take signed years and longer ones."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(col).rlike(r"^\s*[0-9]{4}(?:-|\s*$)"), F.trim(col).try_cast("date"))


def month_key(c: Column | str) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")
