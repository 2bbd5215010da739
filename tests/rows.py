"""Builders for small test inputs. All names, addresses and numbers are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming.clocks import WallClock

NAN, INFINITY = float("nan"), float("inf")
BASE_TIME = datetime(2022, 1, 10, 8, tzinfo=UTC)
RAW_TABLES = {
    "bronze_orders": schemas.BRONZE,
    "order_messages": schemas.MESSAGE,
    "export_records": schemas.EXPORT_RECORD,
    "order_deliveries": schemas.DELIVERY,
}
DEFAULT_ORDER = {
    "order_id": "O-1",
    "order_date": "2020-01-15",
    "customer_id": "C-1",
    "customer_name": "Ona Vesk",
    "product_id": "P-1",
    "product_name": "Lamp",
    "category": "Home",
    "brand": "Lumo",
    "quantity": 2,
    "unit_price": 10.0,
    "discount": 0.25,
    "tax": 1.5,
    "shipping_cost": 3.5,
    "total_amount": 20.0,
    "payment_method": "Card",
    "order_status": "Pending",
    "city": "Arl",
    "state": "North",
    "country": "Veland",
    "seller_id": "S-1",
}

_offsets = count(2**32)


def at(minute: float) -> datetime:
    """Return the timestamp `minute` minutes after `BASE_TIME`."""
    return BASE_TIME + timedelta(minutes=minute)


def make_envelope(
    minute: float = 0, partition: int = 0, offset: int | None = None
) -> dict:
    """Build the Kafka metadata for a message, with a unique offset by default."""
    return {
        "kafka_timestamp": at(minute),
        "topic": "orders",
        "kafka_partition": partition,
        "kafka_offset": next(_offsets) if offset is None else offset,
    }


def payload(**overrides) -> bytes:
    """Encode the default order as a JSON payload, applying any column overrides."""
    values = DEFAULT_ORDER | overrides
    return json.dumps(
        {field.wire: values[field.column] for field in schemas.ORDER_FIELDS}
    ).encode()


def make_message(minute: float = 0, partition: int = 0, **overrides) -> dict:
    """Build a topic message from the default order."""
    return make_envelope(minute, partition) | {"payload": payload(**overrides)}


def make_bronze_row(minute: float = 0, **overrides) -> dict:
    """Build a bronze row from the default order, with ingestion time equal to its Kafka timestamp."""
    return (
        make_envelope(minute)
        | DEFAULT_ORDER
        | {"ingestion_timestamp": at(minute)}
        | overrides
    )


def make_csv_line(**overrides) -> str:
    """Format the default order as a CSV record with fields in wire order."""
    return ",".join(map(str, (DEFAULT_ORDER | overrides).values()))


def make_export_records(file_id: int, *lines: str) -> list[dict]:
    """Build the numbered records for one export file."""
    return [
        dict(file_id=file_id, record_no=n, record_text=text)
        for n, text in enumerate(lines)
    ]


def arrow(rows, schema) -> pa.Table:
    """Convert row dictionaries to an Arrow table using a Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def df_from_rows(spark, rows, schema=schemas.BRONZE):
    """Create a multi-partition DataFrame from row dictionaries."""
    return spark.createDataFrame(arrow(rows, schema), schema).repartition(3)


def df_from_columns(spark, **columns):
    """Create a multi-partition DataFrame from lists of column values."""
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def write_raw_tables(folder: Path, **rows_by_table) -> str:
    """Write the raw tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in RAW_TABLES.items():
        table = arrow(rows_by_table.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=400)
    return str(folder)


class TopicFeeder:
    """Test producer that writes to a `FolderTopic` one batch at a time."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self._files = count()

    def deliver(self, *messages: dict):
        """Write the messages, if any, to a new file and return the topic as a streaming DataFrame."""
        if messages:
            file_path = f"{self.path}/{next(self._files)}.parquet"
            pq.write_table(arrow(messages, schemas.MESSAGE), file_path)
        return FolderTopic(self.path).stream(self.spark)


class FakeClock(WallClock):
    """Test clock controlled through `minute`. Waiting advances the time instead of sleeping."""

    def __init__(self, minute: float = 0):
        self.minute = minute

    def now(self):
        return F.lit(at(self.minute))

    def wait_until(self, epoch_seconds: float) -> None:
        self.minute = max(self.minute, (epoch_seconds - BASE_TIME.timestamp()) / 60)
