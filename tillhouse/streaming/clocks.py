"""A processing-time clock, and watermark helpers that support timestamps of any year."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import HOUR, MICROS_PER_SECOND
from tillhouse.plans.layers import ALLOWED_LATENESS_MINUTES

# Spark's watermark starts at the Unix epoch. Adding 2,000 years in whole days moves any date past it.
_SHIFT_MICROS = 730_485 * 24 * HOUR * MICROS_PER_SECOND


class WallClock:
    """A processing-time clock backed by the system time."""

    def now(self) -> Column:
        """Return the current micro-batch's timestamp."""
        return F.current_timestamp()

    def wait_until(self, epoch_seconds: float) -> None:
        """Block until the clock reaches `epoch_seconds`."""
        while (remaining_seconds := epoch_seconds - time.time()) > 0:
            time.sleep(remaining_seconds)


WALL_CLOCK = WallClock()


def with_shifted_watermark(df: DataFrame, time_col: str) -> DataFrame:
    """Shift `time_col` forward past the Unix epoch and apply a ten-minute watermark to it."""
    shifted = df.withColumn(
        time_col, F.timestamp_micros(F.unix_micros(time_col) + _SHIFT_MICROS)
    )
    return shifted.withWatermark(time_col, f"{ALLOWED_LATENESS_MINUTES} minutes")


def unshift_timestamp(time_col: str) -> Column:
    """Undo the `with_shifted_watermark` shift to recover a window bound's actual timestamp."""
    return F.timestamp_micros(F.unix_micros(time_col) - _SHIFT_MICROS)
