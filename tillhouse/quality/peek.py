"""Previews of the first rows in the topic and the bronze table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.json_text import decode_utf8
from tillhouse.operators.ranking import filter_to_lowest, rank_top_rows
from tillhouse.schemas import ENVELOPE_COLUMNS
from tillhouse.sources.inputs import read_bronze_history, open_order_topic
from tillhouse.sources.lake import Lake

_OLDEST_FIRST = ("kafka_offset", "kafka_partition")


def peek_messages(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the messages with the lowest offsets. Invalid UTF-8 payloads appear as null."""
    oldest = filter_to_lowest(messages, "kafka_offset", limit)
    return rank_top_rows(oldest, _OLDEST_FIRST, limit, "peek_no").selectExpr(
        "peek_no", *ENVELOPE_COLUMNS, f"{decode_utf8('payload')} AS payload_text"
    )


def peek_bronze_rows(lake: Lake, limit: int = 5) -> DataFrame:
    """Return the stored bronze rows with the lowest offsets."""
    return rank_top_rows(lake.bronze.read(), _OLDEST_FIRST, limit, "peek_no")


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's first ten messages as text, to check what producers send."""
    return peek_messages(open_order_topic(spark, data_dir).read(spark))


def bronze_json_peek(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the history to a bronze JSON directory and return its first five records."""
    lake = Lake.for_job(spark, "bronze_json_peek", lake_root)
    lake.bronze.replace(read_bronze_history(spark, data_dir))
    return peek_bronze_rows(lake)
