"""Publish CSV order exports as messages and report on the records that are not sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.loads import (
    RECORDS_PER_BATCH,
    PublishReport,
    prepare_load,
    get_rejected_records_table,
    select_rejected_records,
)
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.records import (
    BLANK,
    HEADER,
    is_accepted,
    is_rejected,
    validate_records,
)
from tillhouse.schemas import (
    INT,
    LONG,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    RECORD_ID,
    schema_of,
)
from tillhouse.sources import storage
from tillhouse.sources.csv_files import list_csv_files, read_csv_records
from tillhouse.sources.inputs import export_records
from tillhouse.sources.lake import Lake
from tillhouse.sources.topics import FolderTopic, Topic
from tillhouse.streaming.runtime import start_file_stream

_STREAM_LOAD_BATCHES = 3


def get_lake_topic(lake: Lake) -> FolderTopic:
    """Return the lake's folder-backed topic, creating an empty folder if needed."""
    storage.make_folder(lake.spark, lake.folder("topic"))
    return FolderTopic(lake.folder("topic"))


def publish(
    records: DataFrame, topic: Topic, lake: Lake, load_name: str | None = None
) -> PublishReport:
    """Send each valid record as one message and quarantine rejected records in the lake.

    Republishing the same records only resumes unfinished work from an earlier run, unless a new
    `load_name` is given.
    """
    return prepare_load(records, lake, load_name, destination=repr(topic)).send(topic)


def start_publishing(
    folder: str, topic: Topic, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Publish each CSV file that appears in a folder. Files must be complete when they appear."""

    def publish_files(patterns: list[str], batch_id: int) -> None:
        if patterns:
            publish(read_csv_records(lake.spark, patterns), topic, lake)

    checkpoint = lake.checkpoint("publish")
    return start_file_stream(
        lake.spark, folder, publish_files, checkpoint, trigger_interval
    )


def publish_folder(folder: str, topic: Topic, lake: Lake) -> DataFrame:
    """Publish the CSV files under a folder and report the outcome of each data record.

    Returns `file_path`, the `line_no` where the record starts, its `outcome` ('sent' or the
    rejection reason), and the order columns parsed from its message payload.
    """
    if not storage.exists(lake.spark, folder):
        raise FileNotFoundError(
            f"the folder of CSV files is missing: nothing at {folder}"
        )
    load = prepare_load(
        read_csv_records(lake.spark, folder), lake, destination=repr(topic)
    )
    load.send(topic)
    records = load.outbox().filter(is_accepted() | is_rejected())
    records_with_paths = Lookup(list_csv_files(lake.spark, folder), "file_id").join(
        records
    )
    outcome = F.when(is_accepted(), "sent").otherwise(F.col("outcome")).alias("outcome")
    return _with_payload_columns(records_with_paths).select(
        "file_path", "line_no", outcome, *ORDER_COLUMNS
    )


def read_published_orders(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read the order columns of each published message, with its source file and record number."""
    messages = _with_payload_columns(topic.read(spark, with_headers=True))
    lineage_exprs = (
        f"bigint(string(map_from_entries(headers).{name})) AS {name}"
        for name in RECORD_ID
    )
    return messages.selectExpr(*lineage_exprs, *ORDER_COLUMNS)


def _with_payload_columns(messages: DataFrame) -> DataFrame:
    payload_schema = schema_of(
        **{f.wire: LONG if f.kind == INT else f.kind for f in ORDER_FIELDS}
    )
    parsed_payload = F.from_json(F.col("payload").cast("string"), payload_schema)
    return messages.select("*", F.inline(F.array(parsed_payload)).alias(*ORDER_COLUMNS))


def csv_to_topic_publish(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the exports to the lake's folder topic and return the published orders."""
    lake = Lake.for_job(spark, "csv_to_topic_publish", lake_root)
    topic = get_lake_topic(lake)
    publish(export_records(spark, data_dir), topic, lake)
    return read_published_orders(spark, topic)


def csv_publish_progress(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    parcel_records: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Publish the exports in several batches and return the resulting progress log."""
    lake = Lake.for_job(spark, "csv_publish_progress", lake_root)
    batch_options = {
        "parcel_records": parcel_records,
        "least_parcels": _STREAM_LOAD_BATCHES,
    }
    load = prepare_load(export_records(spark, data_dir), lake, **batch_options)
    load.send(get_lake_topic(lake))
    return load.progress()


def csv_rejected_records(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the rejected export records and return them."""
    lake = Lake.for_job(spark, "csv_rejected_records", lake_root)
    get_rejected_records_table(lake).replace(
        select_rejected_records(validate_records(export_records(spark, data_dir)))
    )
    return get_rejected_records_table(lake).read().drop("line_no")


def count_records_per_file(records: DataFrame) -> DataFrame:
    """Return each file's header validity and its total, blank, sent and rejected record counts."""
    outcome = F.col("outcome")
    return (
        validate_records(records)
        .groupBy("file_id", "header_ok")
        .agg(
            F.count_if(outcome != HEADER).alias("record_count"),
            F.count_if(outcome == BLANK).alias("blank_count"),
            F.count_if(is_accepted()).alias("sent_count"),
            F.count_if(is_rejected()).alias("rejected_count"),
        )
    )


def csv_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts by outcome for each export file."""
    return count_records_per_file(export_records(spark, data_dir))
