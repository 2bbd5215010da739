"""Tests for publishing CSV exports to folder-backed and Kafka topics."""

import pickle
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import datasource

from tests.rows import (
    at,
    make_csv_line,
    make_export_records,
    df_from_rows,
    df_from_columns,
)
from tests.support import collect_tuples
from tillhouse.ingest.loads import prepare_load, get_rejected_records_table
from tillhouse.ingest.publish import (
    csv_to_topic_publish,
    publish,
    publish_folder,
    read_published_orders,
)
from tillhouse.plans.layers import to_bronze
from tillhouse.schemas import EXPORT_RECORD, MESSAGE, MESSAGE_ID, WIRE_NAMES
from tillhouse.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)


class FlakyTopic:
    """Topic wrapper that fails the given zero-based send attempts and delegates the rest."""

    name = "flaky"

    def __init__(self, topic: FolderTopic, failing_attempts):
        self.topic = topic
        self.refused = failing_attempts
        self.attempts = 0

    def send(self, messages):
        self.attempts += 1
        if self.attempts - 1 in self.refused:
            raise ConnectionError("no broker")
        self.topic.send(messages)


@pytest.fixture
def records(spark):
    lines = (
        make_csv_line(),
        make_csv_line(),
        make_csv_line(tax="n/a"),
        make_csv_line(quantity=2**31),
    )
    return df_from_rows(
        spark, make_export_records(1, ",".join(WIRE_NAMES), *lines), EXPORT_RECORD
    )


@pytest.fixture
def topic(lake):
    return FolderTopic(lake.folder("topic"))


def test_publish_sends_valid_records_and_quarantines_invalid(
    spark, records, topic, lake
):
    assert publish(records, topic, lake) == (3, 1)
    assert topic.read(spark).count() == 3
    quarantined = collect_tuples(get_rejected_records_table(lake).read())
    assert quarantined == [(1, 3, None, "bad_number", "Tax", make_csv_line(tax="n/a"))]


def test_partition_offsets_are_contiguous_across_loads(spark, records, topic, lake):
    publish(records, topic, lake)
    publish(records, topic, lake, "again")
    message_ids = collect_tuples(topic.read(spark), *MESSAGE_ID)
    assert len(set(message_ids)) == 6
    assert all(
        offset == 0 or (partition, offset - 1) in message_ids
        for partition, offset in message_ids
    )


def test_send_succeeds_on_third_retry(spark, records, topic, lake):
    assert (
        prepare_load(records, lake)
        .send(FlakyTopic(topic, range(3)), retry_seconds=0)
        .sent
        == 3
    )
    assert topic.read(spark).count() == 3


def test_send_raises_after_three_retries(records, topic, lake):
    flaky_topic = FlakyTopic(topic, range(9))
    with pytest.raises(ConnectionError):
        prepare_load(records, lake).send(flaky_topic, retry_seconds=0)
    assert flaky_topic.attempts == 4


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="export_records"):
        csv_to_topic_publish(spark, str(tmp_path))


def test_failed_load_resumes_without_duplicates(spark, topic, lake):
    lines = [make_csv_line(tax="n/a" if n == 50 else 1) for n in range(1, 252)]
    records = df_from_rows(
        spark, make_export_records(1, ",".join(WIRE_NAMES), *lines), EXPORT_RECORD
    )
    load = prepare_load(records, lake, parcel_records=110)
    progress_cols = "event", "sent_count", "record_no"
    with pytest.raises(ConnectionError):
        load.send(FlakyTopic(topic, range(1, 9)), retry_seconds=0)
    assert collect_tuples(load.progress(), *progress_cols) == [("progress", 100, 101)]

    for _ in range(2):
        assert prepare_load(records, lake).send(
            FlakyTopic(topic, [1]), retry_seconds=0
        ) == (250, 1)
    sent = collect_tuples(read_published_orders(spark, topic), "record_no")
    assert sent == [(n,) for n in range(1, 252) if n != 50]
    assert collect_tuples(get_rejected_records_table(lake).read(), "record_no") == [
        (50,)
    ]
    events_by_time = [
        row[1:] for row in collect_tuples(load.progress(), "logged_at", *progress_cols)
    ]
    assert events_by_time == [
        ("progress", 100, 101),
        ("progress", 200, 201),
        ("finished", 250, 251),
    ]


def test_unclosed_quote_rejects_one_record_and_reports_line_number(
    topic, lake, tmp_path
):
    (folder := tmp_path / "exports").mkdir()
    lines = [
        make_csv_line(city='"Upper\r\nArl"'),
        "",
        make_csv_line(city='"Arl'),
        make_csv_line(city='""'),
        "x",
    ]
    (folder / "a.csv").write_bytes("\r\n".join([",".join(WIRE_NAMES), *lines]).encode())
    assert collect_tuples(
        publish_folder(str(folder), topic, lake), "line_no", "outcome", "city"
    ) == [
        (2, "sent", "Upper\nArl"),
        (5, "unclosed_quote", None),
        (6, "sent", ""),
        (7, "bad_number", None),
    ]
    quarantined = collect_tuples(
        get_rejected_records_table(lake).read(), "line_no", "record_text"
    )
    assert quarantined == [(5, lines[2]), (7, "x")]
    with pytest.raises(FileNotFoundError, match="nowhere"):
        publish_folder(f"{tmp_path}/nowhere", topic, lake)


def test_kafka_read_options_start_at_earliest_and_tolerate_data_loss():
    topic = open_topic("kafka://a:9092,b:9092", "orders")
    assert topic == KafkaTopic("a:9092,b:9092", "orders")
    assert topic.read_options(tasks=64, max_per_batch=100) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "100",
    }


def test_kafka_write_options_set_acks_all_and_retries():
    expected = {"topic": "orders", "kafka.acks": "all", "kafka.retries": "3"}
    assert expected.items() <= KafkaTopic("a:9092", "orders").write_options().items()


def test_kafka_records_are_converted_to_message_schema(spark):
    columns = dict(
        key=b"", value=b"{}", topic="orders", partition=2, offset=7, timestamp=at(0)
    )
    records = df_from_columns(
        spark, **{name: [value] for name, value in columns.items()}
    )
    messages = from_kafka_records(
        records.withColumn("partition", records.partition.cast("int"))
    )
    assert messages.schema == MESSAGE
    assert collect_tuples(messages) == [(at(0), "orders", 2, 7, b"{}")]


def test_messages_round_trip_through_connector_with_kafka_schema(
    spark, records, lake, tmp_path
):
    sent_at = at(0)

    class FakeKafkaReaderWriter(
        datasource.DataSourceReader, datasource.DataSourceWriter
    ):
        def __init__(self, folder: str, topic: str):
            self.folder = Path(folder, topic)

        def write(self, rows):
            self.folder.mkdir(exist_ok=True)
            values = [
                row.value for row in rows if row.__fields__ == ["value", "headers"]
            ]
            (self.folder / str(TaskContext.get().partitionId())).write_bytes(
                pickle.dumps(values)
            )
            return datasource.WriterCommitMessage()

        def read(self, partition):
            for file in self.folder.iterdir():
                for offset, value in enumerate(pickle.loads(file.read_bytes())):
                    yield value, self.folder.name, int(file.name), offset, sent_at

    class Recorder(datasource.DataSource):
        def schema(self):
            return "value binary, topic string, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return FakeKafkaReaderWriter(
                self.options["kafka.bootstrap.servers"], self.options["subscribe"]
            )

        def writer(self, schema, overwrite):
            return FakeKafkaReaderWriter(
                self.options["kafka.bootstrap.servers"], self.options["topic"]
            )

    spark.dataSource.register(Recorder)
    topic = KafkaTopic(str(tmp_path), "orders", connector="Recorder")
    publish(records, topic, lake)
    received = collect_tuples(to_bronze(topic.read(spark)), "topic", "quantity")
    assert received == [("orders", None), ("orders", 2), ("orders", 2)]
