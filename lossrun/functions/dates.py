"""Day counts, exposure fractions and period codes.

Exposure is a ratio of day counts held in DECIMAL(7,4), so a span of 1,000 days
or more raises an error (Spark's ANSI mode) instead of giving a wrong value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_c(end), _c(start))


def year_days(term_start: str | Column) -> Column:
    """Days from the term start to the same date a year later (365 or 366).

    29 February maps to 28 February of the next year.
    """
    start = _c(term_start)
    return F.datediff(F.add_months(start, 12), start)


def day_fraction(days: Column, term_start: str | Column, scale: int) -> Column:
    """days / year_days(term_start) as DECIMAL(7, scale), rounded half up.

    Both counts pass through DECIMAL(7,4) first, so an overlong span fails.
    """
    num = days.cast("decimal(7,4)")
    den = F.nullif(year_days(term_start).cast("decimal(7,4)"), F.lit(0).cast("decimal(7,4)"))
    return (num / den).cast(f"decimal(7,{scale})")


def accident_quarter(acc_mo: str) -> Column:
    """yyyymm -> yyyyqt, e.g. 201903 -> 201901 (year * 100 + quarter).

    Integer division truncates, as SQL's ``div`` does.
    """
    return F.expr(f"({acc_mo} div 100) * 100 + (({acc_mo} % 100) - 1) div 3 + 1").cast("int")


def month_index(d: str | Column) -> Column:
    """Months since year 0 of a date: year * 12 + month - 1."""
    d = _c(d)
    return F.year(d) * 12 + F.month(d) - 1


def quarter_index(d: str | Column) -> Column:
    """Quarters since year 0 of a date: year * 4 + quarter - 1."""
    d = _c(d)
    return F.year(d) * 4 + F.quarter(d) - 1
