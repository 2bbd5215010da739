"""Start, monitor and stop streaming queries.

Every query takes a trigger `interval`. With a value such as "10 seconds", it runs until stopped.
With None, it uses the `availableNow` trigger to process the available data and terminate, which
suits backfills and scheduled runs. Both modes resume from the same checkpoint.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from threading import Lock
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import SHUFFLE_SETTING, is_local_mode, settings
from tillhouse.sources import storage
from tillhouse.sources.tables import KeyedTable, Table

log = logging.getLogger(__name__)

MAX_FILES_PER_TRIGGER = 1000
_POLL_SECONDS = 0.02
_REPORT_SECONDS = 10
_START_LOCK = Lock()
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# On a local file system, the default manager spawns several processes for each file rename.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}
# When a watermark evicts state but emits no rows, eviction can wait for the next batch with data.
_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# Per-message state outgrows the heap. RocksDB spills it to disk and checkpoints only the changelog.
_MESSAGE_STATE_CONF = _NO_EMPTY_BATCHES_CONF | {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamFailed(RuntimeError):
    """Raised when one of several concurrent queries fails; `name` identifies the query."""

    def __init__(self, name: str):
        super().__init__(f"the {name} stream failed")
        self.name = name


@dataclass
class StreamProgress:
    """Cumulative metrics for a streaming query since it started.

    Aggregations pre-aggregate rows before the stateful operator, so for them `late` counts groups
    of late input rather than individual rows. `expired` counts evicted state rows.
    """

    name: str
    last_batch: int = -1
    rows: int = 0
    late: int = 0
    expired: int = 0

    def report(self, query: StreamingQuery) -> bool:
        """Accumulate and log metrics for newly completed batches. Return whether there were any."""
        previous_batch_no = self.last_batch
        for batch in query.recentProgress:
            if batch.batchId > self.last_batch and "addBatch" in batch.durationMs:
                late_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in batch.stateOperators
                )
                expired_count = sum(
                    operator.numRowsRemoved for operator in batch.stateOperators
                )
                self.last_batch = batch.batchId
                self.rows += batch.numInputRows
                self.late += late_count
                self.expired += expired_count
                log.info(
                    "%s: %d rows read, %d so far",
                    self.name,
                    batch.numInputRows,
                    self.rows,
                )
                if late_count:
                    log.warning(
                        "%s: %d rows or groups dropped as late", self.name, late_count
                    )
                if expired_count:
                    log.info(
                        "%s: %d rows of state have expired", self.name, expired_count
                    )
        return self.last_batch > previous_batch_no


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    defaults: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query from its checkpoint, applying `defaults` to configs unset in the session."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    conf = dict(defaults or {})
    if storage.is_local(spark, checkpoint):
        conf |= _CHECKPOINT_MANAGER_CONF
    if is_local_mode(spark):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        conf[SHUFFLE_SETTING] = str(spark.sparkContext.defaultParallelism)
    with _START_LOCK, settings(spark, _filter_unset_conf(spark, conf)):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def _filter_unset_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in values.items()
        if spark.conf.get(name, None) is None
    }


def start_append_stream(
    df: DataFrame,
    table: Table,
    checkpoint: str,
    interval: str | None,
    *,
    remembers_messages: bool = False,
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics across restarts."""
    writer = table.sink(df)
    defaults = _MESSAGE_STATE_CONF if remembers_messages else None
    return start(
        df.sparkSession, writer.outputMode("append"), checkpoint, interval, defaults
    )


def start_upsert_stream(
    changes_df: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Upsert each micro-batch of a stream. The table detects batches replayed after a restart."""
    writer = changes_df.writeStream.foreachBatch(
        lambda batch_df, batch_no: table.upsert(batch_df, "topic", batch_no)
    )
    return start(changes_df.sparkSession, writer, checkpoint, interval)


def await_streams(
    streams: Iterable[tuple[str, StreamingQuery]],
    on_progress: Callable[[str], None] = lambda name: None,
) -> dict[str, StreamProgress]:
    """Wait for named queries to terminate, logging their progress, and return their metrics.

    An interrupt stops all queries. As soon as one fails, the others are stopped and
    `StreamFailed` is raised. If `streams` is a generator that starts the queries, earlier ones
    are also stopped when a later one fails to start. An interrupted batch is replayed on restart.
    `on_progress` is called with the name of a query that has completed new batches.
    """
    active_queries = {}
    try:
        active_queries.update(streams)
        progress = {name: StreamProgress(name) for name in active_queries}
        last_reported_at = dict.fromkeys(active_queries, monotonic())
        while active_queries:
            sleep(_POLL_SECONDS)
            for name, query in list(active_queries.items()):
                is_terminated = not query.isActive
                if (
                    is_terminated
                    or monotonic() > last_reported_at[name] + _REPORT_SECONDS
                ):
                    if progress[name].report(query):
                        on_progress(name)
                    last_reported_at[name] = monotonic()
                if is_terminated:
                    if error := query.exception():
                        raise StreamFailed(name) from error
                    active_queries.pop(name).awaitTermination()
        return progress
    finally:
        for query in active_queries.values():
            query.stop()


def start_file_stream(
    spark: SparkSession,
    path: str,
    handle: Callable[[list[str], int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `handle(patterns, batch_no)` for new files under `path`, oldest first.

    Each micro-batch holds a bounded number of file paths. File contents are never read.
    """

    def process_batch(files_df: DataFrame, batch_no: int) -> None:
        handle(
            [storage.escape_glob(file.path) for file in files_df.collect()], batch_no
        )

    # Without a large maxFileAge, files copied in with an old modification time would be skipped.
    reader = spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_TRIGGER, maxFileAge="36500d"
    )
    files_df = reader.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    writer = files_df.select("path").writeStream.foreachBatch(process_batch)
    return start(spark, writer, checkpoint, interval)
