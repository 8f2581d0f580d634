"""Calendar arithmetic on date columns.

Two month counts exist and differ: *calendar* months ignore the day of the
month (Jan 31 -> Feb 1 is one month), while *completed* months subtract one
when the end day falls before the start day (Jan 31 -> Feb 28 is zero).
Both are plain integer expressions, so they stay inside codegen and do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """12 * (year difference) + (month difference), days ignored; NULL if either side is NULL."""
    start, end = _col(start), _col(end)
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def completed_months(start: Column | str, end: Column | str) -> Column:
    """Whole months elapsed: calendar months, minus one when the end day is before the start day."""
    start, end = _col(start), _col(end)
    return calendar_months(start, end) - F.when(
        F.dayofmonth(end) < F.dayofmonth(start), F.lit(1)
    ).otherwise(F.lit(0))


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years elapsed: year difference, minus one before the anniversary in the end year."""
    start, end = _col(start), _col(end)
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start)) - F.when(before_anniversary, F.lit(1)).otherwise(F.lit(0))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """end - start in days (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start))
