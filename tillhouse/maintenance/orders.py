"""Order-level tables derived from bronze: deduplication, status history and delivery enrichment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_strict_date
from tillhouse.functions.values import hash_prefixed_keys, is_non_empty
from tillhouse.operators.ordered import (
    KEY_HASH,
    Scan,
    following,
    apply_over_groups,
    previous,
    rows_before,
    with_key_hash,
    deduplicate_within_groups,
)
from tillhouse.operators.ranking import greatest_per_group
from tillhouse.operators.skew import find_hot_keys
from tillhouse.schemas import (
    BRONZE,
    DELIVERY,
    MESSAGE_ID,
    ORDER_COLUMNS,
    SEND_ORDER,
    schema_of,
)
from tillhouse.sources.inputs import read_bronze_history, read_delivery_reports
from tillhouse.sources.lake import Lake

DELIVERY_COLUMNS = tuple(name for name in DELIVERY.names if name not in ORDER_COLUMNS)
WIDE_BRONZE = schema_of(
    **{name: BRONZE[name].dataType for name in (*MESSAGE_ID, *ORDER_COLUMNS)},
    **{name: DELIVERY[name].dataType for name in DELIVERY_COLUMNS},
)
_ORDER_KEY = [KEY_HASH, "order_key"]


def deduplicate_orders(bronze: DataFrame) -> DataFrame:
    """Deduplicate on all order fields, keeping the earliest-sent row and adding `copy_count`.

    Rows with a different status or amount are not duplicates, so order updates are preserved.
    """
    message_metadata = F.struct(*SEND_ORDER, "topic", "ingestion_timestamp")
    return (
        bronze.groupBy(*hash_prefixed_keys(*ORDER_COLUMNS))
        .agg(F.min(message_metadata).alias("first"), F.count("*").alias("copy_count"))
        .selectExpr("first.*", *ORDER_COLUMNS, "copy_count")
        .selectExpr(*BRONZE.names, "copy_count")
    )


def resend_dedup(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the deduplicated bronze history to a separate table and return its rows."""
    deduplicated_df = deduplicate_orders(read_bronze_history(spark, data_dir))
    lake = Lake.for_job(spark, "resend_dedup", lake_root)
    table = lake.table("bronze_deduplicated", deduplicated_df.schema)
    table.replace(deduplicated_df)
    output_columns = (
        "kafka_timestamp",
        "order_id",
        "order_status",
        "quantity",
        "total_amount",
        "copy_count",
    )
    return table.read().select(*MESSAGE_ID, *output_columns)


def build_status_periods(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and period of unchanged status."""

    def compute_periods(events_df: DataFrame, scan: Scan) -> DataFrame:
        status = F.col("order_status")
        changes_df = scan(events_df, before=previous(status)).filter(
            ~status.eqNullSafe(F.col("before"))
        )
        lead_columns = dict(
            valid_to=following(F.col("kafka_timestamp")), next_status=following(status)
        )
        return scan(changes_df, earlier=rows_before(), **lead_columns)

    events_df = bronze.filter(
        is_non_empty("order_id") & F.col("order_status").isNotNull()
    )
    events_df = events_df.select("order_id", "order_status", *SEND_ORDER)
    return apply_over_groups(events_df, "order_id", SEND_ORDER, compute_periods).select(
        "order_id",
        (F.col("earlier") + 1).cast("int").alias("period_no"),
        "order_status",
        F.col("kafka_timestamp").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "next_status",
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status periods of every order in the bronze history."""
    return build_status_periods(read_bronze_history(spark, data_dir)).drop(
        "next_status"
    )


def _get_latest_delivery_reports(deliveries: DataFrame) -> DataFrame:
    """Return each order's latest report, preferring valid dates; other fields break ties."""
    order_by = [
        parse_strict_date("delivery_date").isNotNull(),
        "delivery_date",
        "shipment_provider",
        "feedback_score",
        "customer_email",
        "phone_number",
    ]
    reports_df = _with_order_key(
        deliveries.filter(is_non_empty("order_id")), DELIVERY_COLUMNS
    )
    return greatest_per_group(reports_df, _ORDER_KEY, order_by)


def _with_order_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    keyed_df = df.selectExpr(*columns, "coalesce(order_id, '') AS order_key")
    return with_key_hash(keyed_df, "order_key")


def with_delivery(bronze: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deduplicate messages and left join the five fields of each order's latest delivery report.

    Deduplication and the join share one shuffle on the order key. Hot keys bypass that shuffle,
    including the empty key when many messages lack an order ID. There are at most two hot keys per
    shuffle partition and one report per key, so those reports are broadcast.
    """
    messages_df = _with_order_key(bronze, [*MESSAGE_ID, *ORDER_COLUMNS])
    hot_keys = list(find_hot_keys(messages_df, "order_key"))
    is_hot_key = F.col("order_key").isin(hot_keys)
    non_skewed_df = deduplicate_within_groups(
        messages_df.filter(~is_hot_key), _ORDER_KEY, MESSAGE_ID
    )
    enriched_df = non_skewed_df.join(
        _get_latest_delivery_reports(deliveries).hint("merge"), _ORDER_KEY, "left"
    )
    if hot_keys:
        hot_reports_df = F.broadcast(
            _get_latest_delivery_reports(
                deliveries.filter(F.col("order_id").isin(hot_keys))
            )
        )
        skewed_df = messages_df.filter(is_hot_key).distinct()
        enriched_df = enriched_df.unionByName(
            skewed_df.join(hot_reports_df, _ORDER_KEY, "left")
        )
    return enriched_df.selectExpr(*WIDE_BRONZE.names)


def wide_bronze_table(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return bronze enriched with carrier, delivery, feedback and contact fields."""
    lake = Lake.for_job(spark, "wide_bronze_table", lake_root)
    table = lake.table("bronze_wide", WIDE_BRONZE)
    table.replace(
        with_delivery(
            read_bronze_history(spark, data_dir), read_delivery_reports(spark, data_dir)
        )
    )
    return table.read()
