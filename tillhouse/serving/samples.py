"""Silver extracts for manual inspection: monthly CSV exports and samples stratified by month."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.maintenance.partitions import rebuild_month
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.layers import to_silver
from tillhouse.plans.sales import deduplicate_messages
from tillhouse.schemas import MESSAGE_ID, SEND_ORDER, SILVER, SILVER_PARTITIONS
from tillhouse.sources.catalog import SILVER_TABLE, Catalog
from tillhouse.sources.inputs import read_bronze_history
from tillhouse.sources.lake import Lake

EXPORT_ROWS = 1000
SAMPLE_ROWS = 100

# Columns of the CSV export, in output order.
EXPORT_COLUMNS = """
    order_id order_date year month quarter day_of_week customer_id customer_name product_id
    product_name category brand quantity unit_price discount tax shipping_cost total_amount revenue
    payment_method order_status city state country seller_id
""".split()

# Standard CSV with doubled quotes. By default, Spark escapes with backslashes and trims whitespace.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_month_records(
    silver_df: DataFrame, year: int, month: int, limit: int = EXPORT_ROWS
) -> DataFrame:
    """Return a month's first `limit` records in send order, scanning only its partition."""
    month_df = silver_df.filter((F.col("year") == year) & (F.col("month") == month))
    return month_df.orderBy(*SEND_ORDER).limit(limit).select(*EXPORT_COLUMNS)


def export_month(
    silver_df: DataFrame, path: str, year: int, month: int, limit: int = EXPORT_ROWS
) -> None:
    """Write the result of `get_month_records` to a new directory as one CSV file with a header."""
    get_month_records(silver_df, year, month, limit).write.options(**_CSV_DIALECT).csv(
        path
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export. Empty strings are read as null because CSV cannot distinguish the two."""
    schema = StructType([SILVER[name] for name in EXPORT_COLUMNS])
    return spark.read.schema(schema).options(**_CSV_DIALECT, multiLine="true").csv(path)


def silver_month_csv_export(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    year: int = 2020,
    month: int = 1,
    limit: int = EXPORT_ROWS,
) -> DataFrame:
    """Rebuild the month's silver partition, export its first records to CSV and read them back."""
    lake = Lake.for_job(spark, "silver_month_csv_export", lake_root)
    rebuild_month(read_bronze_history(spark, data_dir), lake, year, month)
    export_dir = lake.folder(f"exports/{year}-{month:02d}-{uuid.uuid4().hex[:8]}")
    export_month(lake.silver.read(), export_dir, year, month, limit)
    return read_export(spark, export_dir)


def silver_month_detail(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    year: int = 2020,
    month: int = 1,
    limit: int = EXPORT_ROWS,
) -> DataFrame:
    """Rebuild the month's silver partition and query the dashboard detail rows via the catalog."""
    lake = Lake.for_job(spark, "silver_month_detail", lake_root)
    catalog = Catalog(lake, "datalake_detail")
    rebuild_month(read_bronze_history(spark, data_dir), lake, year, month)
    catalog.declare_silver()
    return get_month_records(catalog.read(SILVER_TABLE), year, month, limit)


def sample_by_month(
    silver_df: DataFrame, size: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Uniformly sample `size` distinct messages per month, with undated ones as their own stratum.

    Selects the messages with the lowest hash of Kafka partition and offset, so the sample is
    deterministic regardless of input order.
    """
    deduped_df = deduplicate_messages(
        silver_df, *SILVER_PARTITIONS, "order_id", "total_amount"
    )
    sort_keys = [F.xxhash64(F.lit(seed), *MESSAGE_ID), *MESSAGE_ID]
    sampled_df = top_per_group(
        deduped_df, SILVER_PARTITIONS, sort_keys, size, "sample_no"
    )
    # Use a struct as a null-safe join key: the undated stratum has a null year and month.
    stratum = F.struct(*SILVER_PARTITIONS).alias("stratum")
    counts_df = deduped_df.groupBy(*SILVER_PARTITIONS).agg(
        F.count("*").alias("stratum_rows")
    )
    return (
        sampled_df.select("*", stratum)
        .join(counts_df.select(stratum, "stratum_rows"), "stratum")
        .select(
            *SILVER_PARTITIONS,
            "sample_no",
            "stratum_rows",
            *MESSAGE_ID,
            "order_id",
            "total_amount",
        )
    )


def silver_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 silver records per month of the history."""
    return sample_by_month(to_silver(read_bronze_history(spark, data_dir)))
