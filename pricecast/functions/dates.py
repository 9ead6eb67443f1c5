"""Calendar arithmetic used by the monthly and daily series."""
from __future__ import annotations

from pyspark.sql import Column, functions as F

# Proleptic Gregorian ordinal of 1970-01-01 when 0001-01-01 is day 1.
EPOCH_ORDINAL = 719163


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(c) -> Column:
    """Months since year 0: year*12 + month - 1 (consecutive months differ by 1)."""
    c = _c(c)
    return F.year(c) * 12 + F.month(c) - 1


def period_index(c, every: str = "month") -> Column:
    """Number of the month or week (``every``) of a date; consecutive ones differ by 1, weeks start on Monday."""
    if every == "month":
        return month_index(c)
    return F.floor(F.datediff(F.to_date(_c(c)), F.lit("1970-01-05").cast("date")) / 7).cast("int")


def add_periods(c, n, every: str = "month") -> Column:
    """The date ``n`` months or weeks later."""
    return F.add_months(_c(c), n) if every == "month" else F.date_add(_c(c), _c(n) * 7 if isinstance(n, (str, Column)) else 7 * n)


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(c)), "month")


def ordinal_day(c) -> Column:
    """Day number counted from 0001-01-01 as day 1."""
    return F.datediff(F.to_date(_c(c)), F.lit("1970-01-01").cast("date")) + EPOCH_ORDINAL


def season_of_month(c) -> Column:
    """Meteorological season name of a month number 1-12."""
    m = _c(c)
    return (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
             .when(m.isin(6, 7, 8), "summer").otherwise("autumn"))
