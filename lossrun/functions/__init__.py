"""Column expressions shared by the operators: ordered recodes, day counts, periods; and how to join large tables."""

from lossrun.functions.dates import (
    accident_quarter,
    day_fraction,
    days_between,
    month_index,
    quarter_index,
    year_days,
)
from lossrun.functions.joins import shuffled
from lossrun.functions.recode import first_match, lookup

__all__ = [
    "accident_quarter", "day_fraction", "days_between", "first_match", "lookup", "month_index",
    "quarter_index", "shuffled", "year_days",
]
