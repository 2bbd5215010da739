"""Streaming upserts from the topic into the order, customer and daily sales tables.

Each table defines a merge function for rows with the same key. A batch is reduced to one row per
key before it is written. Merges are order-independent, so late messages need no special handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import parse_strict_date
from tillhouse.functions.values import hash_prefixed_keys, is_non_empty
from tillhouse.plans.layers import passes_silver
from tillhouse.plans.messages import decode_orders
from tillhouse.plans.sales import sales, decode_sales
from tillhouse.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    schema_of,
    extend_schema,
)
from tillhouse.sources.inputs import read_bronze_history, read_order_stream
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import KeyedTable
from tillhouse.streaming.runtime import start_upsert_stream

# Structs compare field by field, so putting these fields first makes later messages sort higher.
_KAFKA_METADATA_SCHEMA = schema_of(
    kafka_timestamp=TIMESTAMP, kafka_partition=LONG, kafka_offset=LONG
)
_ORDER_VALUE_TYPES = dict(
    customer_id=TEXT, order_status=TEXT, quantity=INT, total_amount=DOUBLE
)
_ORDER_VERSION_SCHEMA = extend_schema(
    _KAFKA_METADATA_SCHEMA, from_history=BOOLEAN, **_ORDER_VALUE_TYPES
)
_LAST_SALE_SCHEMA = extend_schema(
    _KAFKA_METADATA_SCHEMA, order_id=TEXT, order_status=TEXT
)


def order_state(lake: Lake) -> KeyedTable:
    """Return the table of latest order versions. Ties on Kafka metadata keep the historical row."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*hash_prefixed_keys("order_id")).agg(
            F.max("version").alias("version"),
            F.bool_or("in_history").alias("in_history"),
        )

    schema = schema_of(order_id=TEXT, version=_ORDER_VERSION_SCHEMA, in_history=BOOLEAN)
    return lake.keyed_table("order_state", schema, ["order_id"], merge)


def build_order_changes(orders_df: DataFrame, *, from_history: bool) -> DataFrame:
    """Convert valid rows with a non-empty order ID into change records for the order table."""
    valid_df = orders_df.filter(is_non_empty("order_id") & passes_silver())
    return valid_df.withColumn("from_history", F.lit(from_history)).select(
        "order_id",
        F.struct(*_ORDER_VERSION_SCHEMA.names).alias("version"),
        F.col("from_history").alias("in_history"),
    )


def start_order_state(
    messages: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert a message stream into the order table, backfilling from `history` on the first run."""
    if history is not None:
        order_state(lake).upsert(
            build_order_changes(history, from_history=True), "history"
        )
    orders_df = decode_orders(messages, ["order_id", *_ORDER_VALUE_TYPES])
    changes_df = build_order_changes(orders_df, from_history=False)
    return start_upsert_stream(
        changes_df, order_state(lake), lake.checkpoint("order_state"), interval
    )


def current_orders(lake: Lake) -> DataFrame:
    """Return each order's latest values, marked as inserted, updated or unchanged by the stream."""
    change_kind = F.when(F.col("version.from_history"), "unchanged").when(
        F.col("in_history"), "updated"
    )
    value_columns = [
        f"version.{name}" for name in (*_ORDER_VALUE_TYPES, "kafka_timestamp")
    ]
    state_df = order_state(lake).read()
    return state_df.select(
        "order_id",
        *value_columns,
        change_kind.otherwise("inserted").alias("change_kind"),
    )


def order_state_upsert(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill the order table from history, upsert the topic and return the current orders."""
    lake = Lake.for_job(spark, "order_state_upsert", lake_root)
    messages = read_order_stream(spark, data_dir)
    history = read_bronze_history(spark, data_dir)
    start_order_state(messages, lake, history=history).awaitTermination()
    return current_orders(lake)


def customer_state(lake: Lake) -> KeyedTable:
    """Return the table holding each customer's running totals and latest sale."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*hash_prefixed_keys("customer_id")).agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("total_revenue").alias("total_revenue"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_sale").alias("last_sale"),
        )

    schema = schema_of(
        customer_id=TEXT,
        sale_count=LONG,
        total_revenue=DOUBLE,
        first_seen=TIMESTAMP,
        last_sale=_LAST_SALE_SCHEMA,
    )
    return lake.keyed_table("customer_state", schema, ["customer_id"], merge)


def start_customer_totals(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of sales into the per-customer running totals."""
    sales_df = decode_sales(messages, "customer_id", "order_id", "order_status")
    changes_df = sales_df.filter(is_non_empty("customer_id")).select(
        "customer_id",
        F.lit(1).alias("sale_count"),
        F.col("total_amount").alias("total_revenue"),
        F.col("kafka_timestamp").alias("first_seen"),
        F.struct(*_LAST_SALE_SCHEMA.names).alias("last_sale"),
    )
    return start_upsert_stream(
        changes_df, customer_state(lake), lake.checkpoint("customers"), interval
    )


def customer_totals(lake: Lake) -> DataFrame:
    """Return each customer's totals with the time, order ID and status of their latest sale."""
    state_df = customer_state(lake).read()
    return state_df.selectExpr(
        "* EXCEPT (last_sale)",
        "last_sale.kafka_timestamp AS last_seen",
        "last_sale.order_id AS last_order_id",
        "last_sale.order_status AS last_status",
    )


def stream_customer_totals(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the topic into the customer table and return the customer totals."""
    lake = Lake.for_job(spark, "stream_customer_totals", lake_root)
    start_customer_totals(read_order_stream(spark, data_dir), lake).awaitTermination()
    return customer_totals(lake)


def daily_sales_table(lake: Lake) -> KeyedTable:
    """Return the sales table by order date and category; `merged_count` counts streamed sales."""
    metric_types = dict(
        sale_count=LONG, merged_count=LONG, total_quantity=LONG, total_revenue=DOUBLE
    )
    key_types = dict(order_date=DATE, category=TEXT)

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_types).agg(
            *(F.sum(name).alias(name) for name in metric_types)
        )

    return lake.keyed_table(
        "daily_sales", schema_of(**key_types, **metric_types), list(key_types), merge
    )


def build_daily_changes(sales_df: DataFrame, *, from_history: bool) -> DataFrame:
    """Convert sales into increments for the daily sales table."""
    return sales_df.select(
        parse_strict_date("order_date").alias("order_date"),
        "category",
        F.lit(1).alias("sale_count"),
        F.lit(0 if from_history else 1).alias("merged_count"),
        F.col("quantity").alias("total_quantity"),
        F.col("total_amount").alias("total_revenue"),
    )


def start_daily_sales(
    messages: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Merge streamed sales into the daily table, backfilling from `history` on the first run."""
    if history is not None:
        daily_sales_table(lake).upsert(
            build_daily_changes(sales(history), from_history=True), "history"
        )
    changes_df = build_daily_changes(
        decode_sales(messages, "order_date", "category"), from_history=False
    )
    return start_upsert_stream(
        changes_df, daily_sales_table(lake), lake.checkpoint("daily_sales"), interval
    )


def daily_sales(lake: Lake) -> DataFrame:
    """Return daily sales with the average order value for each date and category."""
    avg_order_value = F.col("total_revenue") / F.col("sale_count")
    return daily_sales_table(lake).read().withColumn("avg_order_value", avg_order_value)


def daily_gold_merge(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill the daily table from history, merge in the topic's sales and return the result."""
    lake = Lake.for_job(spark, "daily_gold_merge", lake_root)
    messages = read_order_stream(spark, data_dir)
    history = read_bronze_history(spark, data_dir)
    start_daily_sales(messages, lake, history=history).awaitTermination()
    return daily_sales(lake)
