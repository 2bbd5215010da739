"""Deduplicate producer retries in the live stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.messages import decode_orders
from tillhouse.schemas import MESSAGE, MESSAGE_ID
from tillhouse.sources.inputs import read_order_stream
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.streaming.runtime import await_streams, start_append_stream

HORIZON = "6 hours"
_NUM_BUCKETS = 4096


def deduplicate_stream(
    messages: DataFrame, key_columns: list[str], horizon: str
) -> DataFrame:
    """Deduplicate a stream on `key_columns`, retaining each key for `horizon` after its arrival.

    The watermark uses processing time, added as `arrived`, so producer clock skew cannot make a
    message late. Streaming deduplication has no map-side combine, so a producer stuck in a retry
    loop would overload one task. To avoid this skew, a first pass salts the key by message offset.
    """
    salt = F.pmod(F.hash(*MESSAGE_ID), F.lit(_NUM_BUCKETS))
    return (
        messages.withColumns({"lane": salt, "arrived": F.current_timestamp()})
        .withWatermark("arrived", horizon)
        .dropDuplicatesWithinWatermark([*key_columns, "lane"])
        .dropDuplicatesWithinWatermark(key_columns)
        .drop("lane")
    )


def drop_producer_retries(messages: DataFrame, horizon: str) -> DataFrame:
    """Deduplicate messages on timestamp and payload, across all Kafka partitions.

    State stores a hash of the payload and is retained for `horizon` after the first arrival.
    """
    hashed_df = messages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    return deduplicate_stream(hashed_df, ["kafka_timestamp", "digest"], horizon).select(
        *messages.columns
    )


def deduplicated_messages(lake: Lake) -> Table:
    """Return the deduplicated message table. Any streaming job can use its path as a source."""
    return lake.table("deduplicated_messages", MESSAGE)


def start_resend_dedup(
    messages: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    horizon: str = HORIZON
) -> StreamingQuery:
    """Start a query that drops producer retries and appends to the deduplicated message table."""
    table = deduplicated_messages(lake)
    checkpoint = lake.checkpoint("resend_dedup")
    deduplicated_df = drop_producer_retries(messages, horizon)
    return start_append_stream(
        deduplicated_df, table, checkpoint, interval, remembers_messages=True
    )


def stream_resend_dedup(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    horizon: str = HORIZON,
) -> DataFrame:
    """Deduplicate the topic and return the timestamp and main order fields of each message."""
    lake = Lake.for_job(spark, "stream_resend_dedup", lake_root)
    messages = read_order_stream(spark, data_dir)
    await_streams([("dedup", start_resend_dedup(messages, lake, horizon=horizon))])
    columns = ["order_id", "order_status", "quantity", "total_amount"]
    orders_df = decode_orders(deduplicated_messages(lake).read(), columns)
    return orders_df.select("kafka_timestamp", *columns)
