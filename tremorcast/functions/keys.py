"""Column expressions for area codes and row keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "#"


def state_of(area: Column | str = "area") -> Column:
    """Extract an area's state: the text before the first hyphen, or the whole code if none."""
    return F.substring_index(area, "-", 1)


def row_key(
    area: Column | str = "area",
    year: Column | str = "year",
    month: Column | str = "month",
) -> Column:
    """Build a row key such as `CA#2015#03`, or return null if any component is null.

    Year and month may be numbers or strings. The month is zero-padded but never truncated, so
    month 123 cannot collide with December.
    """
    year, month = _as_text(year), _as_text(month)
    padding = F.when(F.length(month) == 1, "0").otherwise("")
    return F.concat(area, F.lit(SEPARATOR), year, F.lit(SEPARATOR), padding, month)


def key_area(rowkey: Column | str = "rowkey") -> Column:
    """Extract the area prefix from a row key."""
    return F.substring_index(rowkey, SEPARATOR, 1)


def key_period(rowkey: Column | str = "rowkey") -> Column:
    """Extract the year and month suffix from a row key, such as `2015#03`."""
    return F.substring_index(rowkey, SEPARATOR, -2)


def _as_text(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("string")
