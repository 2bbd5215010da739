"""Streaming views of recent activity: sliding-window revenue and producer sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MINUTE, floor_timestamp, minutes
from tillhouse.plans.messages import payload_bytes
from tillhouse.plans.sales import decode_sales
from tillhouse.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, schema_of
from tillhouse.sources.inputs import read_order_stream
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import KeyedTable, Table
from tillhouse.streaming.clocks import unshift_timestamp, with_shifted_watermark
from tillhouse.streaming.runtime import start_append_stream, start_upsert_stream

INACTIVITY_MINUTES = 5


def sliding_revenue(lake: Lake) -> Table:
    """Return the table of sales per country in five-minute windows that slide every minute."""
    schema = schema_of(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        country=TEXT,
        sale_count=LONG,
        total_revenue=DOUBLE,
        avg_order_value=DOUBLE,
    )
    return lake.table("sliding_revenue", schema)


def start_sliding_revenue(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each window once the ten-minute watermark passes its end."""
    windows = (
        with_shifted_watermark(decode_sales(messages, "country"), "kafka_timestamp")
        .groupBy(F.window("kafka_timestamp", "5 minutes", "1 minute"), "country")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").alias("avg_order_value"),
        )
        .withColumns(
            {
                f"window_{edge}": unshift_timestamp(f"window.{edge}")
                for edge in ("start", "end")
            }
        )
    )
    return start_append_stream(
        windows, sliding_revenue(lake), lake.checkpoint("sliding"), interval
    )


def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Aggregate the topic's revenue per country and return the finalized five-minute windows."""
    lake = Lake.for_job(spark, "stream_sliding_revenue", lake_root)
    start_sliding_revenue(read_order_stream(spark, data_dir), lake).awaitTermination()
    return sliding_revenue(lake).read()


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge sessions in each Kafka partition that overlap or are at most five minutes apart.

    Sessions that start in the same five-minute bucket always merge. Pre-aggregating them limits the
    window function's input to twelve rows per partition per hour, regardless of message volume.
    """
    aggregations = [
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.sum("message_count").alias("message_count"),
        F.sum("payload_bytes").alias("payload_bytes"),
    ]
    time_bucket = floor_timestamp("first_sent", INACTIVITY_MINUTES * MINUTE).alias(
        "slot"
    )
    window_spec = Window.partitionBy("kafka_partition").orderBy("slot")
    prev_end = F.max("last_sent").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.groupBy("kafka_partition", time_bucket)
        .agg(*aggregations)
        .withColumn(
            "after_silence",
            F.col("first_sent") > prev_end + minutes(INACTIVITY_MINUTES),
        )
        .withColumn("session", F.count_if("after_silence").over(window_spec))
        .groupBy("kafka_partition", "session")
        .agg(*aggregations)
        .drop("session")
    )


def feed_sessions(lake: Lake) -> KeyedTable:
    """Return the table of sessions per Kafka partition, including sessions still open."""
    schema = schema_of(
        kafka_partition=LONG,
        first_sent=TIMESTAMP,
        last_sent=TIMESTAMP,
        message_count=LONG,
        payload_bytes=LONG,
    )
    return lake.keyed_table("feed_sessions", schema, ["kafka_partition"], join_spells)


def start_feed_sessions(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start upserting sessions. A message, however late, can extend a session or merge two."""
    updates = messages.select(
        "kafka_partition",
        F.col("kafka_timestamp").alias("first_sent"),
        F.col("kafka_timestamp").alias("last_sent"),
        F.lit(1).alias("message_count"),
        payload_bytes().alias("payload_bytes"),
    )
    return start_upsert_stream(
        updates, feed_sessions(lake), lake.checkpoint("feed_sessions"), interval
    )


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Sessionize each Kafka partition's messages. Gaps show when a producer stopped sending."""
    lake = Lake.for_job(spark, "stream_feed_sessions", lake_root)
    start_feed_sessions(read_order_stream(spark, data_dir), lake).awaitTermination()
    return feed_sessions(lake).read()
