"""Table and checkpoint layout under a data lake's root directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.session import get_run_folder
from tillhouse.sources.tables import KeyedTable, Table

BRONZE_COMPRESSION_SETTING = "spark.tillhouse.bronzeCompression"

_BRONZE_JSON = {
    # Spark's JSON writer truncates timestamps to milliseconds by default.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    # Limit file size because compressed files are not splittable.
    "maxRecordsPerFile": "1000000",
}


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers, other named tables and per-stream checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, root: str | None = None
    ) -> "Lake":
        """Return the lake at `root` to resume a job, or a new one in the shared directory."""
        return cls(spark, root or get_run_folder(spark, job_name))

    def folder(self, name: str) -> str:
        """Return the path of `name` under the lake root."""
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return self.folder(f"checkpoints/{stream_name}")

    def table(self, name: str, schema: StructType, **table_options) -> Table:
        """Return the named table, as unpartitioned Parquet unless `table_options` overrides it."""
        return Table(self.spark, self.folder(name), schema, **table_options)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ) -> KeyedTable:
        """Return the named keyed table, which uses `merge` to keep one row per key."""
        return KeyedTable(self.spark, self.folder(name), schema, keys, merge)

    @property
    def bronze(self) -> Table:
        """All messages with their envelope and decoded fields, stored as JSON Lines."""
        codec = self.spark.conf.get(BRONZE_COMPRESSION_SETTING, "lz4")
        options = _BRONZE_JSON | {"compression": codec}
        return self.table(
            "bronze", schemas.BRONZE, format="json", write_options=options
        )

    @property
    def silver(self) -> Table:
        """Valid, enriched orders, partitioned by year and month of the order date."""
        return self.table(
            "silver", schemas.SILVER, partition_by=schemas.SILVER_PARTITIONS
        )

    @property
    def gold(self) -> Table:
        """Sales metrics aggregated by minute, category, country and payment method."""
        return self.table("gold", schemas.GOLD)
