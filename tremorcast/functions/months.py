"""Calendar months as consecutive integers, so that ranges and gaps work across year boundaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorcast.schema import FIRST_YEAR, HORIZON


def month_number(year: str = "year", month: str = "month") -> Column:
    """Compute the number of months since January of year 0 from year and month columns."""
    return F.col(year).cast("bigint") * 12 + F.col(month) - 1


def to_month_number(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to a month number."""
    return F.year(timestamp).cast("bigint") * 12 + F.month(timestamp) - 1


def split_month_number(month_num: Column) -> tuple[Column, Column]:
    """Split a month number into `year` and `month` columns."""
    year = F.floor(month_num / 12)
    month = F.pmod(month_num, F.lit(12)) + 1
    return year.cast("int").alias("year"), month.cast("int").alias("month")


def extract_year_and_month(timestamp: Column | str) -> tuple[Column, Column]:
    """Extract `year` and `month` columns from a date or timestamp."""
    return F.year(timestamp).alias("year"), F.month(timestamp).alias("month")


def first_day(month_num: Column) -> Column:
    """Return the date of the first day of the month for a month number."""
    return F.make_date(*split_month_number(month_num), F.lit(1))


def in_period(first_year: int = FIRST_YEAR, last_year: int = HORIZON) -> Column:
    """Check that `year` is within the inclusive range and `month` is a valid calendar month."""
    return F.col("year").between(first_year, last_year) & F.col("month").between(1, 12)


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer from `start` through `end`, or no rows if `end < start`.

    Without the guard, `sequence` would produce a descending range in that case.
    """
    return F.explode(F.when(start <= end, F.sequence(start, end)))
