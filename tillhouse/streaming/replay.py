"""Replay a topic in rate-limited batches for consumers that cannot process it all at once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.messages import payload_bytes
from tillhouse.schemas import MESSAGE
from tillhouse.sources.inputs import open_order_topic
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.sources.topics import Topic
from tillhouse.streaming.pacing import (
    PROGRESS_SCHEMA,
    append_counted,
    get_default_batch_size,
    start_rate_limited_stream,
)
from tillhouse.streaming.runtime import await_streams


def replay_table(lake: Lake) -> Table:
    """Return the replay table, one directory per batch. Any streaming job can read from it."""
    return lake.table("replay", MESSAGE)


def replay_progress(lake: Lake) -> Table:
    """Return the progress table, with the message count and running total of each replay batch."""
    return lake.table("replay_progress", PROGRESS_SCHEMA, format="json")


def start_replay(
    topic: Topic, lake: Lake, max_per_batch: int, interval: str | None = None
) -> StreamingQuery:
    """Replay the topic from the earliest offset, at most `max_per_batch` messages per batch."""
    write_batch = partial(
        append_counted, table=replay_table(lake), progress=replay_progress(lake)
    )
    return start_rate_limited_stream(
        lake.spark,
        topic,
        max_per_batch,
        write_batch,
        lake.checkpoint("replay"),
        interval,
    )


def replay(topic: Topic, lake: Lake, max_per_batch: int | None = None) -> None:
    """Replay all unprocessed messages, by default at most one million per batch."""
    batch_size = max_per_batch or get_default_batch_size(lake.spark, topic)
    await_streams([("replay", start_replay(topic, lake, batch_size))])


def topic_paced_replay(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_per_batch: int | None = None,
) -> DataFrame:
    """Replay the topic and return each partition's message count, offset range and payload size."""
    lake = Lake.for_job(spark, "topic_paced_replay", lake_root)
    replay(open_order_topic(spark, data_dir), lake, max_per_batch)
    replayed_df = replay_table(lake).read()
    return replayed_df.groupBy("kafka_partition").agg(
        F.count("*").alias("message_count"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.sum(payload_bytes()).alias("payload_bytes"),
    )


def topic_replay_progress(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_per_batch: int | None = None,
) -> DataFrame:
    """Replay the topic and return each batch's message count and running total."""
    lake = Lake.for_job(spark, "topic_replay_progress", lake_root)
    replay(open_order_topic(spark, data_dir), lake, max_per_batch)
    return replay_progress(lake).read()
