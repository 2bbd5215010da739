"""Transforms between the bronze, silver and gold layers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_strict_date
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.plans.messages import decode_orders
from tillhouse.schemas import (
    ENVELOPE_COLUMNS,
    GOLD_DIMENSIONS,
    GOLD_FIELDS,
    ORDER_COLUMNS,
)

WINDOW_MINUTES = 1
ALLOWED_LATENESS_MINUTES = 10


def to_bronze(messages: DataFrame) -> DataFrame:
    """Decode messages and add an ingestion timestamp. Malformed messages are kept, with nulls."""
    return decode_orders(messages).selectExpr(
        *ENVELOPE_COLUMNS, *ORDER_COLUMNS, "current_timestamp() AS ingestion_timestamp"
    )


def passes_silver() -> Column:
    """Check silver's quality rule: quantity and total are positive. Null fails and NaN passes."""
    return F.expr("quantity > 0 AND total_amount > 0")


def to_silver(
    bronze: DataFrame, now: Callable[[], Column] = F.current_timestamp
) -> DataFrame:
    """Keep valid rows and add calendar and revenue columns. Unparseable dates become null."""
    valid_orders = bronze.filter(passes_silver()).withColumn(
        "order_date", parse_strict_date("order_date")
    )
    return valid_orders.selectExpr(
        "*",
        "year(order_date) AS year",
        "month(order_date) AS month",
        "quarter(order_date) AS quarter",
        "dayofweek(order_date) AS day_of_week",
        "quantity * unit_price AS revenue",
        "revenue * discount AS discount_amount",
        "revenue - discount_amount AS net_revenue",
    ).withColumn("processing_timestamp", now())


def to_gold_input(
    messages: DataFrame, now: Callable[[], Column] = F.current_timestamp
) -> DataFrame:
    """Build silver rows directly from messages, decoding only the fields needed for gold."""
    numeric_columns = "quantity", "unit_price", "discount", "total_amount"
    columns = [
        "order_id",
        "order_date",
        "customer_id",
        *numeric_columns,
        *GOLD_DIMENSIONS,
    ]
    return to_silver(decode_orders(messages, columns), now)


def to_gold(silver: DataFrame, time_column: str) -> DataFrame:
    """Aggregate sales by one-minute window of `time_column`, category, country and payment method.

    Revenue is what customers paid, the sum of `total_amount`. Distinct customers use an HLL sketch,
    so every metric is partially aggregated before the shuffle and per-group state stays bounded.
    """
    window = F.window(time_column, f"{WINDOW_MINUTES} minutes")
    metrics = {
        "total_orders": F.count("order_id"),
        "total_quantity": F.sum("quantity"),
        "total_revenue": F.sum("total_amount"),
        "total_net_revenue": F.sum("net_revenue"),
        "avg_order_value": F.avg("total_amount"),
        "unique_customers": F.hll_sketch_estimate(distinct_sketch("customer_id")),
    }
    return (
        silver.groupBy(window, *GOLD_DIMENSIONS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            *GOLD_DIMENSIONS,
            *metrics,
        )
    )


def gold_from_history(bronze: DataFrame) -> DataFrame:
    """Rebuild gold from bronze, windowing by ingestion time to match a live job."""
    return to_gold(to_silver(bronze), "ingestion_timestamp")


def as_stored_gold(gold: DataFrame) -> DataFrame:
    """Rename gold columns to match the stored table's schema."""
    return gold.withColumnsRenamed(
        {view_name: stored_name for stored_name, view_name, _ in GOLD_FIELDS}
    )


def as_gold_view(stored_gold: DataFrame) -> DataFrame:
    """Rename stored gold columns to the lower-case names used by all readers."""
    return stored_gold.withColumnsRenamed(
        {stored_name: view_name for stored_name, view_name, _ in GOLD_FIELDS}
    )
