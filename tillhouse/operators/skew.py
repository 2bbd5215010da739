"""Hot key detection for skewed data."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, float]:
    """Return the non-null keys that would skew a shuffle, mapped to their fraction of the rows.

    A key is hot if its row count reaches both `spark.tillhouse.hotKeyRows` and half an average
    shuffle partition, so there are at most two per partition. Counts are estimated from a sample.
    They only affect how work is distributed, and never change a result.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    max_keys = 2 * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sampled = df.select(key).filter(F.col(key).isNotNull()).sample(fraction, seed=0)
    counts = dict(
        sampled.rollup(key).count().orderBy(F.desc("count")).take(max_keys + 1)
    )
    total = counts.pop(None, 0)
    threshold = max(min_rows * fraction, total / max_keys)
    return {
        value: count / total for value, count in counts.items() if count >= threshold
    }
