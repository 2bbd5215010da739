"""Exact quantiles per group, without collecting or sorting a group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Adjacent buckets differ by about 0.4%, and roughly 360,000 buckets cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 256


def quantile_position(quantile: Fraction, size: str) -> Column:
    """Return the 1-based rank of a quantile among `size` values: ceil(quantile * size)."""
    return F.expr(
        f"({size} * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator}"
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return `value_count` and each named nearest-rank quantile of `column` per group.

    Values must be finite. Rows are counted per distinct value, and the counts are summed into
    narrow log-scale buckets. The totals identify the bucket containing each quantile, and only
    those buckets are sorted.
    """
    bucket = (
        F.signum(column) * F.floor(F.log1p(F.abs(column)) * _BUCKETS_PER_LOG_UNIT)
    ).cast("int")
    value_counts = (
        df.groupBy(*keys, column)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", bucket)
    )
    ranks = {
        name: quantile_position(quantile, "value_count")
        for name, quantile in quantiles.items()
    }

    running_window = Window.partitionBy(*keys).orderBy("_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(running_window) - F.col("_size"),
                "value_count": F.sum("_size").over(full_window),
            }
        )
    )
    contains_rank = [
        (rank - F.col("_below")).between(1, F.col("_size")) for rank in ranks.values()
    ]
    target_buckets = buckets.filter(F.array_contains(F.array(*contains_rank), True))

    # A struct join key is null-safe and lets both sides reuse the shuffle of the counts.
    join_key = F.struct(*keys, "_band").alias("_place")
    bucket_window = Window.partitionBy("_place").orderBy(column)
    return (
        value_counts.select(join_key, column, "_rows")
        .join(target_buckets.select(join_key, *keys, "_below", "value_count"), "_place")
        .withColumn("_reached", F.col("_below") + F.sum("_rows").over(bucket_window))
        .groupBy(*keys, "value_count")
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(column))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
