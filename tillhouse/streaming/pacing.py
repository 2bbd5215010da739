"""Rate limiting: consume a topic in batches of bounded size.

The Kafka source limits batch size natively. A file stream delivers whole files, so each file batch
is split into offset ranges, which are pushed down to the scan to skip other row groups. This does
not sort or copy messages, and since progress is tracked by file, offsets may arrive out of order.
"""

import json
from collections.abc import Callable
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.ordered import SLICE, rows_before, scan_slices
from tillhouse.schemas import LONG, MESSAGE, schema_of
from tillhouse.sources import storage
from tillhouse.sources.tables import Table
from tillhouse.sources.topics import KafkaTopic, Topic
from tillhouse.streaming.runtime import MAX_FILES_PER_TRIGGER, start, start_file_stream

MOST_PER_BATCH = 1_000_000
MIN_BATCHES = 3
PROGRESS_SCHEMA = schema_of(batch_no=LONG, message_count=LONG, running_total=LONG)
_SORT_COLUMNS = "kafka_offset", "kafka_partition"
_SLICE_BITS = 14


def get_default_batch_size(spark: SparkSession, topic: Topic) -> int:
    """Return one million, or a third of the messages in a directory's first 1,000 files if less."""
    if isinstance(topic, KafkaTopic):
        return MOST_PER_BATCH
    files = topic.read(spark).inputFiles()[:MAX_FILES_PER_TRIGGER]
    patterns = [storage.escape_glob(unquote(file)) for file in files]
    backlog_count = spark.read.schema(MESSAGE).parquet(*patterns).count()
    return min(MOST_PER_BATCH, max(1, -(-backlog_count // MIN_BATCHES)))


def start_rate_limited_stream(
    spark: SparkSession,
    topic: Topic,
    max_per_batch: int,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `handle(messages, batch_no)` for consecutive batches of at most `max_per_batch`.

    A restart may replay batches. They keep the same number and messages even if the limit changes.
    """
    if max_per_batch < 1:
        raise ValueError(f"a batch needs room for a message, not {max_per_batch}")
    if isinstance(topic, KafkaTopic):
        writer = topic.stream(spark, max_per_batch).writeStream.foreachBatch(handle)
        return start(spark, writer, checkpoint, interval)

    def read_batch_plan(file_batch_no: int) -> dict:
        return json.loads(
            storage.read_text(spark, f"{checkpoint}/ranges/{file_batch_no}.json")
        )

    def process_file_batch(patterns: list[str], file_batch_no: int) -> None:
        messages = spark.read.schema(MESSAGE).parquet(*patterns)
        if not storage.exists(
            spark, plan_path := f"{checkpoint}/ranges/{file_batch_no}.json"
        ):
            first_batch_no = (
                read_batch_plan(file_batch_no - 1)["next"] if file_batch_no else 0
            )
            start_offsets = _get_batch_start_offsets(messages, max_per_batch)
            plan = {
                "first": first_batch_no,
                "next": first_batch_no + len(start_offsets),
                "starts": start_offsets,
            }
            storage.create_text(spark, plan_path, json.dumps(plan))
        plan = read_batch_plan(file_batch_no)
        boundary_filters = [
            *(_from(*position) for position in plan["starts"]),
            F.lit(False),
        ]
        for batch_no, (at_or_after_start, at_or_after_end) in enumerate(
            pairwise(boundary_filters), plan["first"]
        ):
            handle(messages.filter(at_or_after_start & ~at_or_after_end), batch_no)

    return start_file_stream(
        spark, topic.stream_path(spark), process_file_batch, checkpoint, interval
    )


def append_counted(
    rows: DataFrame, batch_no: int, table: Table, progress: Table
) -> None:
    """Idempotently write a batch and its `PROGRESS_SCHEMA` record, adding only what is missing."""
    spark = table.spark
    record_path = f"{progress.path}/{batch_no}.json"
    if storage.exists(spark, record_path):
        return
    message_count = running_total = table.append_once(rows, batch_no).read().count()
    if batch_no:
        previous_record = storage.read_text(
            spark, f"{progress.path}/{batch_no - 1}.json"
        )
        running_total += json.loads(previous_record)["running_total"]
    record = {
        "batch_no": batch_no,
        "message_count": message_count,
        "running_total": running_total,
    }
    storage.create_text(spark, record_path, json.dumps(record))


def _get_batch_start_offsets(
    messages: DataFrame, max_per_batch: int
) -> list[tuple[int, int]]:
    """Return the offset and partition of each batch's first message, reading only those columns."""
    offsets_df = messages.select(
        *_SORT_COLUMNS, F.shiftright("kafka_offset", _SLICE_BITS).alias(SLICE)
    )
    ranked_df = scan_slices(offsets_df, [], _SORT_COLUMNS, before=rows_before())
    return sorted(
        ranked_df.filter(F.col("before") % max_per_batch == 0)
        .select(*_SORT_COLUMNS)
        .collect()
    )


def _from(offset: int, partition: int) -> Column:
    same_offset_sql = f"kafka_offset = {offset} AND kafka_partition >= {partition}"
    return F.expr(f"kafka_offset > {offset} OR ({same_offset_sql})")
