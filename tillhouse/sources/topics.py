"""The order topic, backed by Kafka or by a Parquet directory when no broker is available.

Both backends return the `schemas.MESSAGE` columns and accept rows with `payload` and `headers`.
"""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.sources import storage

DEFAULT_TOPIC = "retail-orders"
KAFKA_SCHEME = "kafka://"
SEND_RETRIES = 3
_APPEND, _ENDS = "append-", "_end_offsets.json"

# Producer settings: wait for all replicas, retry, and allow requests of up to 500 MB.
_KAFKA_DELIVERY = {
    "kafka.acks": "all",
    "kafka.retries": str(SEND_RETRIES),
    "kafka.request.timeout.ms": "10000",
    "kafka.max.request.size": "500000000",
    "kafka.buffer.memory": "500000000",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package."""

    brokers: str
    name: str = DEFAULT_TOPIC
    connector: str = "kafka"

    def read_options(
        self, tasks: int, max_per_batch: int | None = None
    ) -> dict[str, str]:
        """Return options to start at the earliest offsets, skip expired ones and split partitions."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(tasks),
        }
        return options | (
            {"maxOffsetsPerTrigger": str(max_per_batch)} if max_per_batch else {}
        )

    def write_options(self) -> dict[str, str]:
        """Return producer options for the brokers, topic and delivery guarantees."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **_KAFKA_DELIVERY,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(spark.read.load(format=self.connector, **options))

    def stream(
        self, spark: SparkSession, max_per_batch: int | None = None
    ) -> DataFrame:
        """Stream all messages, with at most `max_per_batch` per micro-batch."""
        options = self.read_options(
            spark.sparkContext.defaultParallelism, max_per_batch
        )
        return from_kafka_records(
            spark.readStream.load(format=self.connector, **options)
        )

    def send(self, messages: DataFrame) -> None:
        """Publish unkeyed messages with at-least-once delivery."""
        records = messages.select(F.col("payload").alias("value"), "headers")
        records.write.save(format=self.connector, mode="append", **self.write_options())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the lake's message schema."""
    return records.select(
        F.col("timestamp").alias("kafka_timestamp"),
        "topic",
        F.col("partition").cast("bigint").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each append atomically adds a numbered directory."""

    path: str
    name: str = DEFAULT_TOPIC

    def read(self, spark: SparkSession, *, with_headers: bool = False) -> DataFrame:
        """Read the topic's current messages as a batch."""
        schema = schemas.MESSAGE_WITH_HEADERS if with_headers else schemas.MESSAGE
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages in whole files. Use `streaming.pacing` for smaller micro-batches."""
        reader = spark.readStream.schema(schemas.MESSAGE)
        return reader.parquet(self.stream_path(spark), recursiveFileLookup=True)

    def stream_path(self, spark: SparkSession) -> str:
        """Return a directory or glob for the file stream source, which rejects single-file paths."""
        is_file = storage.is_file(spark, self.path)
        return re.sub(r"[^/]+$", r"{\g<0>}", self.path) if is_file else self.path

    def send(self, messages: DataFrame) -> None:
        """Append messages. Each task writes to its own partition, starting at its end offset."""
        append_id, offsets = self._ends(messages.sparkSession)
        partition = F.spark_partition_id().cast("bigint")
        end = F.from_json(F.lit(json.dumps(offsets)), "map<string, bigint>")[
            partition.cast("string")
        ]
        envelope = {
            "kafka_timestamp": F.current_timestamp(),
            "topic": F.lit(self.name),
            "kafka_partition": partition,
            "kafka_offset": F.coalesce(end, F.lit(0))
            + F.monotonically_increasing_id() % (1 << 33),
        }
        records = messages.withColumns(envelope).select(
            *schemas.MESSAGE_WITH_HEADERS.names
        )
        self._append(records, append_id, offsets)

    def store(self, messages: DataFrame) -> None:
        """Append messages that already have envelope columns."""
        self._append(messages, *self._ends(messages.sparkSession))

    def _append(
        self, messages: DataFrame, append_id: int, offsets: dict[str, int]
    ) -> None:
        spark = messages.sparkSession
        with storage.drafting(
            spark, f"{self.path}/{_APPEND}{append_id:010d}"
        ) as staging_path:
            messages.write.parquet(f"{staging_path}/messages")
            updates = FolderTopic(f"{staging_path}/messages")._scanned_ends(spark)
            offsets = offsets | {
                key: max(end, offsets.get(key, end)) for key, end in updates.items()
            }
            storage.create_text(spark, f"{staging_path}/{_ENDS}", json.dumps(offsets))

    def _ends(self, spark: SparkSession) -> tuple[int, dict[str, int]]:
        """Return the next append ID and the partition end offsets saved by the last append."""
        names = storage.list_folder(spark, self.path)
        last_append = max(
            (name for name in names if name.startswith(_APPEND)), default=None
        )
        if last_append is None:
            return 0, self._scanned_ends(spark) if names else {}
        offsets_json = storage.read_text(spark, f"{self.path}/{last_append}/{_ENDS}")
        return int(last_append.removeprefix(_APPEND)) + 1, json.loads(offsets_json)

    def _scanned_ends(self, spark: SparkSession) -> dict[str, int]:
        partitions = self.read(spark).groupBy(F.col("kafka_partition").cast("string"))
        return dict(partitions.agg(F.max("kafka_offset") + 1).collect())


Topic = KafkaTopic | FolderTopic


def open_topic(source: str, name: str = DEFAULT_TOPIC) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]`, otherwise a `FolderTopic`."""
    if source.startswith(KAFKA_SCHEME):
        return KafkaTopic(source.removeprefix(KAFKA_SCHEME), name)
    return FolderTopic(source, name)
