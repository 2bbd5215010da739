"""Exact counts of late data dropped from gold. The streaming log counts only dropped groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import minutes
from tillhouse.plans.layers import ALLOWED_LATENESS_MINUTES, as_gold_view, to_gold
from tillhouse.sources.lake import Lake
from tillhouse.streaming.layers import SENDER_CLOCK


def report_late_losses(
    silver: DataFrame, lake: Lake, time_column: str = SENDER_CLOCK
) -> DataFrame:
    """Write and return the order and unit counts in silver but missing from gold, per closed window.

    Gold must have caught up with `silver`, or its backlog counts as lost.
    """
    max_timestamp = F.timestamp_micros(
        F.lit(silver.agg(F.max(F.unix_micros(time_column))).first()[0] or 0)
    )
    expected = to_gold(silver, time_column).withColumn("sign", F.lit(1))
    actual = as_gold_view(lake.gold.read()).withColumn("sign", F.lit(-1))
    losses = (
        expected.unionByName(actual)
        .filter(
            F.col("window_end") + minutes(ALLOWED_LATENESS_MINUTES) <= max_timestamp
        )
        .groupBy("window_start")
        .agg(
            F.expr("sum(sign * total_orders) AS lost_orders"),
            F.expr("sum(sign * total_quantity) AS lost_units"),
        )
        .filter("lost_units <> 0")
    )
    report = lake.table("reports/late_losses", losses.schema)
    report.replace(losses)
    return report.read()
