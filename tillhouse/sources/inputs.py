"""Readers for the four raw input tables. Each is a file or directory at DATA_DIR/NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.sources import storage
from tillhouse.sources.topics import FolderTopic


def read_bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical messages, which are decoded but not cleaned or filtered."""
    return spark.read.schema(schemas.BRONZE).parquet(
        _resolve_input_path(spark, data_dir, "bronze_orders")
    )


def read_delivery_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read carrier, delivery date, feedback and contact details, one row per delivery report."""
    return spark.read.schema(schemas.DELIVERY).parquet(
        _resolve_input_path(spark, data_dir, "order_deliveries")
    )


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unparsed CSV export records. Record 0 is each file's header."""
    path = _resolve_input_path(spark, data_dir, "export_records")
    return spark.read.schema(schemas.EXPORT_RECORD).parquet(path)


def open_order_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the topic of order messages not yet ingested into the lake."""
    return FolderTopic(_resolve_input_path(spark, data_dir, "order_messages"))


def read_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order topic as a stream, starting from the earliest message."""
    return open_order_topic(spark, data_dir).stream(spark)


def _resolve_input_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    path = f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
    if not storage.exists(spark, path):
        raise FileNotFoundError(
            f"input table {table_name} is missing: nothing at {path}"
        )
    return path
