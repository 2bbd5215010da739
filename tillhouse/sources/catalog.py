"""Registration of lake tables in the session's SQL catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.sql_text import identifier, literal
from tillhouse.schemas import GOLD_FIELDS
from tillhouse.sources import storage
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import NULL_PARTITION, Table

DEFAULT_DATABASE = "datalake"
BRONZE_TABLE = "bronze_sales"
SILVER_TABLE = "silver_sales"
GOLD_TABLE = "gold_sales"
GOLD_VIEW = "gold_sales_view"


@dataclass(frozen=True)
class Catalog:
    """A database of external tables over a lake. All methods are idempotent."""

    lake: Lake
    database: str = DEFAULT_DATABASE

    def set_up(self) -> None:
        """Register the tables for all three layers, the silver partitions and the gold view."""
        self._declare(BRONZE_TABLE, self.lake.bronze)
        self.declare_silver()
        self.declare_gold()

    def declare_silver(self) -> list[str]:
        """Register the silver table, recover its partitions and return the new partition names.

        Overwrites and the three-layer job keep the catalog in sync. Rerun this after an append.
        """
        self._declare(SILVER_TABLE, self.lake.silver)
        table_name = self._qualified(SILVER_TABLE)
        existing_partitions = self._partitions(table_name)
        self._sql(f"ALTER TABLE {table_name} RECOVER PARTITIONS")
        return sorted(self._partitions(table_name) - existing_partitions)

    def declare_gold(self) -> None:
        """Register the gold table and a view that exposes it with snake_case column names."""
        self._declare(GOLD_TABLE, self.lake.gold)
        columns = ", ".join(
            f"{stored_name} AS {alias}" for stored_name, alias, _ in GOLD_FIELDS
        )
        self._sql(
            f"CREATE OR REPLACE VIEW {self._qualified(GOLD_VIEW)} "
            f"AS SELECT {columns} FROM {self._qualified(GOLD_TABLE)}"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name, refreshing it first to pick up new files."""
        self.lake.spark.catalog.refreshTable(self._qualified(name))
        return self.lake.spark.table(self._qualified(name))

    def _declare(self, name: str, table: Table) -> None:
        spark = self.lake.spark
        name = self._qualified(name)
        description = f"Lake folder {table.path}"
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)} "
            f"LOCATION {literal(self.lake.folder('database'))}"
        )
        table.declared_as(name)
        if spark.catalog.tableExists(name):
            existing_table = spark.catalog.getTable(name)
            if existing_table.description == description:
                return
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and owns its data; choose another database"
                )
            # Dropping an external table removes its metadata but keeps its data files.
            self._sql(f"DROP TABLE {name}")
        # Create the table over an empty directory, then set its location. Creating it directly
        # over a streaming sink's directory would discard its declared schema and partitioning.
        empty_dir = self.lake.folder("database/blank")
        storage.make_folder(spark, empty_dir)
        options = ", ".join(
            f"{key} {literal(value)}" for key, value in table.read_options.items()
        )
        partition_cols = ", ".join(table.partition_by)
        clause = (
            f"PARTITIONED BY ({partition_cols})"
            if partition_cols
            else f"OPTIONS ({options})"
        )
        self._sql(
            f"CREATE TABLE {name} ({table.schema.toDDL()}) USING {table.format} {clause} "
            f"LOCATION {literal(empty_dir)}"
        )
        self._sql(f"ALTER TABLE {name} SET LOCATION {literal(table.path)}")
        self._sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = {literal(description)})"
        )

    def _qualified(self, name: str) -> str:
        return f"{identifier(self.database)}.{identifier(name)}"

    def _partitions(self, name: str) -> set[str]:
        partition_rows = self._sql(f"SHOW PARTITIONS {name}").collect()
        return {
            row.partition.replace("=null", f"={NULL_PARTITION}")
            for row in partition_rows
        }

    def _sql(self, statement: str) -> DataFrame:
        return self.lake.spark.sql(statement)
