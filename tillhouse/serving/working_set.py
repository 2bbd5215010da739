"""The dashboard's working set: the latest 1,000 gold rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import MINUTE, floor_timestamp
from tillhouse.plans.layers import WINDOW_MINUTES, gold_from_history, passes_silver
from tillhouse.schemas import GOLD_DIMENSIONS
from tillhouse.sources.inputs import read_bronze_history

WORKING_SET_ROWS = 1000
_INITIAL_LOOKBACK_WINDOWS = 20


def get_latest_rows(gold_df: DataFrame, limit: int = WORKING_SET_ROWS) -> DataFrame:
    """Return the latest gold rows with units per order added, breaking ties by dimension."""
    sort_keys = [F.desc("window_start"), *map(F.asc_nulls_last, GOLD_DIMENSIONS)]
    avg_quantity = F.try_divide("total_quantity", "total_orders")
    return (
        gold_df.orderBy(*sort_keys)
        .limit(limit)
        .withColumn("avg_quantity", avg_quantity)
    )


def get_recent_history(
    bronze_df: DataFrame, min_rows: int = WORKING_SET_ROWS
) -> DataFrame:
    """Filter bronze to enough recent whole windows to compute the latest `min_rows` gold rows.

    The lookback grows until it covers that many groups, falling back to the full history. The time
    predicate is pushed down to the scan, so older row groups are skipped rather than aggregated.
    """
    window_seconds = WINDOW_MINUTES * MINUTE
    window_start = F.unix_seconds(
        floor_timestamp("ingestion_timestamp", window_seconds)
    )
    bounds_df = bronze_df.selectExpr(
        "min(ingestion_timestamp) AS old", "max(ingestion_timestamp) AS new"
    )
    bounds = [
        F.unix_seconds(floor_timestamp(name, window_seconds))
        for name in bounds_df.columns
    ]
    earliest, latest = bounds_df.select(bounds).first()
    lookback_seconds = _INITIAL_LOOKBACK_WINDOWS * window_seconds
    while latest is not None and latest - lookback_seconds > earliest:
        cutoff = F.timestamp_seconds(F.lit(latest - lookback_seconds))
        recent_df = bronze_df.filter(F.col("ingestion_timestamp") >= cutoff)
        groups_df = (
            recent_df.filter(passes_silver())
            .select(window_start, *GOLD_DIMENSIONS)
            .distinct()
        )
        if groups_df.count() >= min_rows:
            return recent_df
        lookback_seconds *= 8
    return bronze_df


def gold_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's working set from the bronze history, without a stored gold table."""
    return get_latest_rows(
        gold_from_history(get_recent_history(read_bronze_history(spark, data_dir)))
    )
