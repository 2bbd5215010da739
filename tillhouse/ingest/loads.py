"""Resumable loads: parse CSV records once into an outbox, then publish them in batches.

The `parcel` column holds the batch ID. Each batch is logged after it is sent. A failed send retries
only that batch, and an interrupted load resumes from the first batch missing from its log.
"""

import logging
import time
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.operators.ordered import SLICE, following, scan_slices, sum_before
from tillhouse.plans.messages import encode_orders
from tillhouse.plans.records import is_accepted, is_rejected, validate_records
from tillhouse.schemas import BINARY, LONG, RECORD_ID, TEXT, TIMESTAMP, schema_of
from tillhouse.session import run_concurrently, written
from tillhouse.sources import storage
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.sources.topics import SEND_RETRIES, Topic

log = logging.getLogger(__name__)

RECORDS_PER_BATCH = 20_000_000
PROGRESS_EVERY = 100
_SLICE_BITS = 18
_FILE_SLICES = 1024
_POSITION_FIELDS = dict(file_id=LONG, record_no=LONG, line_no=LONG)
_OUTBOX_SCHEMA = schema_of(
    **_POSITION_FIELDS,
    outcome=TEXT,
    bad_field=TEXT,
    record_text=TEXT,
    payload=BINARY,
    parcel=LONG,
)


class PublishReport(NamedTuple):
    """Sent and rejected record counts for a load, across all its runs."""

    sent: int
    rejected: int


def get_rejected_records_table(lake: Lake) -> Table:
    """Return the table of rejected CSV records with reason and raw text, one folder per load."""
    schema = schema_of(
        **_POSITION_FIELDS, reason=TEXT, bad_field=TEXT, record_text=TEXT
    )
    return lake.table("quarantine/csv_records", schema)


def select_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, as rows for the quarantine table."""
    return validated_df.filter(is_rejected()).withColumnRenamed("outcome", "reason")


def publish_log(lake: Lake) -> Table:
    """Return the log table: per file, a 'progress' row every 100 sent records, then 'finished'."""
    count_fields = dict(sent_count=LONG, record_no=LONG, rejected_count=LONG)
    schema = schema_of(
        load=TEXT, file_id=LONG, event=TEXT, **count_fields, logged_at=TIMESTAMP
    )
    return lake.table("publish_log", schema)


@dataclass(frozen=True)
class Load:
    """A named, resumable load in a lake."""

    lake: Lake
    name: str

    @property
    def folder(self) -> str:
        """Path to this load's outbox."""
        return self.lake.folder(f"outbox/{self.name}")

    def outbox(self) -> DataFrame:
        """Read each record's position, `outcome`, `parcel` and `payload` (raw text if rejected)."""
        return self.lake.spark.read.schema(_OUTBOX_SCHEMA).parquet(self.folder)

    def progress(self) -> DataFrame:
        """Return the publish log rows for this load."""
        return (
            publish_log(self.lake)
            .read()
            .filter(F.col("load") == self.name)
            .drop("load")
        )

    def send(self, topic: Topic, *, retry_seconds: float = 5) -> PublishReport:
        """Quarantine rejected records and send accepted ones, skipping completed work.

        Messages have no key. Their headers identify the source file and record. Each batch is
        retried up to three times, so delivery is at-least-once and duplicates are possible.
        """
        outbox = self.outbox()
        log_table = publish_log(self.lake)
        counts = F.count_if(is_accepted()).alias("sent"), F.count_if(
            is_rejected()
        ).alias("bad")
        setup_tasks = (
            lambda: sorted(outbox.groupBy("parcel").agg(*counts).collect()),
            lambda: written(
                _build_log_events(outbox).withColumn("load", F.lit(self.name))
            ),
            lambda: get_rejected_records_table(self.lake).append_once(
                select_rejected_records(outbox), self.name
            ),
        )
        batches, events, quarantine = run_concurrently(self.lake.spark, setup_tasks)
        report = PublishReport(
            sum(row.sent for row in batches), sum(row.bad for row in batches)
        )
        if report.rejected:
            log.warning("rejected %d records, see %s", report.rejected, quarantine.path)

        sent_count = 0
        for batch in batches:
            in_batch = F.col("parcel") == batch.parcel
            batch_key = f"{self.name}-{batch.parcel}"
            sent_count += batch.sent
            if not log_table.batch(batch_key).exists():
                _send_with_retries(
                    outbox.filter(in_batch & is_accepted()), topic, retry_seconds
                )
                log_table.append_once(
                    events.filter(in_batch).withColumn("logged_at", F.now()), batch_key
                )
                log.info(
                    "sent %d of %d records to %s", sent_count, report.sent, topic.name
                )
        log.info(
            "load %s is complete: %d records sent, %d rejected", self.name, *report
        )
        return report


def prepare_load(
    records: DataFrame,
    lake: Lake,
    name: str | None = None,
    *,
    destination: str = "",
    parcel_records: int = RECORDS_PER_BATCH,
    least_parcels: int = 1,
) -> Load:
    """Parse records into an outbox, unless the load already exists in the lake.

    The default name is a hash of the contents and `destination`, so the same records and topic map
    to the same load. Records are numbered consecutively across files and split into batches of at
    most `parcel_records`, without shuffling the records.
    """
    content_hash = F.bit_xor(
        F.xxhash64(F.lit(destination), *RECORD_ID, "record_text")
    ).alias("content")
    record_count = (F.max("record_no") + 1).alias("length")
    file_stats = written(records.groupBy("file_id").agg(content_hash, record_count))
    digest, total_records = file_stats.agg(
        F.hex(F.bit_xor("content")), F.sum("length")
    ).first()
    load = Load(lake, name or f"load-{digest or 0}")
    if storage.exists(lake.spark, load.folder):
        return load

    batch_size = min(parcel_records, -(-(total_records or 1) // least_parcels))
    sliced_df = file_stats.withColumn(SLICE, F.pmod("file_id", F.lit(_FILE_SLICES)))
    file_offsets = scan_slices(
        sliced_df, [], ["file_id"], before=sum_before(F.col("length"))
    )
    records_with_offsets = Lookup(
        file_offsets.select("file_id", "before"), "file_id"
    ).join(records)
    outbox = encode_orders(validate_records(records_with_offsets)).withColumns(
        {
            "parcel": F.expr(f"(before + record_no) div {batch_size}"),
            "record_text": F.when(is_rejected(), F.col("record_text")),
            "payload": F.when(is_accepted(), F.col("payload")),
        }
    )
    with storage.drafting(lake.spark, load.folder) as staging_path:
        outbox.select(*_OUTBOX_SCHEMA.names).write.partitionBy("parcel").parquet(
            staging_path
        )
    return load


def _build_log_events(outbox: DataFrame) -> DataFrame:
    """Build the publish log events, each tagged with the batch to send before logging it."""
    sent_flag = is_accepted().cast("bigint")
    rejected_flag = is_rejected().cast("bigint")
    slice_id = F.shiftright("record_no", _SLICE_BITS).alias(SLICE)
    running_counts = scan_slices(
        outbox.select(*RECORD_ID, "parcel", "outcome", slice_id),
        ["file_id"],
        ["record_no"],
        sent_before=sum_before(sent_flag),
        rejected_before=sum_before(rejected_flag),
        next_record=following(F.col("record_no")),
    )
    sent_count = F.col("sent_before") + sent_flag
    progress_event = F.when(
        is_accepted() & (sent_count % PROGRESS_EVERY == 0), "progress"
    )
    finished_event = F.when(F.col("next_record").isNull(), "finished")
    return running_counts.select(
        *RECORD_ID,
        "parcel",
        F.explode(F.array_compact(F.array(progress_event, finished_event))).alias(
            "event"
        ),
        sent_count.alias("sent_count"),
        (F.col("rejected_before") + rejected_flag).alias("rejected_count"),
    )


def _send_with_retries(batch_df: DataFrame, topic: Topic, retry_seconds: float) -> None:
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in RECORD_ID
    ]
    for retries_left in range(SEND_RETRIES, -1, -1):
        try:
            return topic.send(
                batch_df.select("payload", F.array(headers).alias("headers"))
            )
        except (Py4JJavaError, PySparkException, OSError) as error:
            if not retries_left or isinstance(error, AnalysisException):
                raise
            log.warning("sending failed, %d retries left: %s", retries_left, error)
            time.sleep(retry_seconds)
