"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
MICROS_PER_SECOND = 1_000_000

_ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_strict_date(col_name: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd. Invalid dates and other formats yield null."""
    date_str = F.col(col_name)
    return F.when(date_str.rlike(_ISO_DATE), date_str.try_cast("date"))


def floor_timestamp(col_name: str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the Unix epoch (UTC)."""
    micros = F.unix_micros(col_name)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds between two timestamp columns; negative if `end_col` is earlier."""
    return F.unix_micros(end_col) - F.unix_micros(start_col)


def minutes(count: int) -> Column:
    """Return an interval of `count` minutes for timestamp arithmetic."""
    return F.expr(f"INTERVAL {int(count)} MINUTES")


def month_index(col_name: str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return F.year(col_name) * 12 + F.month(col_name) - 1
