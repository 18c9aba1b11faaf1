"""Date arithmetic helpers. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    dayofmonth,
    make_date,
    month,
    trunc,
    year,
)


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return month_key(day) * 100 + dayofmonth(day)


def month_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return year(day) * 100 + month(day)


def year_from_date_key(key: str) -> Column:
    """Extract the year from a yyyyMMdd key."""
    return (col(key) / 10000).cast("int")


def month_from_date_key(key: str) -> Column:
    """Extract the month (1 to 12) from a yyyyMMdd key."""
    return (col(key) / 100).cast("int") % 100


def key_date(key: str) -> Column:
    """Convert a yyyyMMdd key to a date."""
    return make_date(year_from_date_key(key), month_from_date_key(key), col(key) % 100)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return year(day) * 12 + month(day) - 1


def years_before(day: Column | str, years: int) -> Column:
    """Subtract `years` calendar years from a date; 29 February becomes the 28th in non-leap years."""
    return add_months(day, -12 * years)
