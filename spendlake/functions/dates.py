"""Date building that returns NULL instead of failing under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def real_date(year: Column, month: Column, day: Column) -> Column:
    """make_date(year, month, day) when the parts form a real calendar date, else NULL.

    `make_date` throws on 30 February under ANSI mode, so the month is checked
    first and the day against the month's last day; CASE only evaluates the
    branch it takes.
    """
    month_ok = year.between(1, 9999) & month.between(1, 12)
    first = F.make_date(year, month, F.lit(1))
    last_day = F.dayofmonth(F.last_day(first))
    return F.when(
        month_ok,
        F.when(day.between(F.lit(1), last_day), F.make_date(year, month, day)),
    )
