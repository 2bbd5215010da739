"""Data quality checks for orders: silver rejects, mismatched totals and export reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import HOUR, floor_timestamp, parse_strict_date
from tillhouse.functions.values import first_matching_label, is_non_empty, is_finite
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.layers import passes_silver
from tillhouse.plans.records import accepted, validate_records
from tillhouse.plans.sales import deduplicate_messages, sales
from tillhouse.schemas import BRONZE, TEXT, extend_schema
from tillhouse.session import materialize
from tillhouse.sources.inputs import read_bronze_history, export_records
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table

TOTAL_TOLERANCE = 0.015
MATCH_TOLERANCE = 0.005
# The bucket width for totals is greater than MATCH_TOLERANCE and less than twice that value.
_BUCKETS_PER_UNIT = 128


def silver_outcome() -> Column:
    """Label a bronze row with the first silver rule it fails, or as "kept" or "kept_undated"."""
    return first_matching_label(
        {
            "total_missing": F.col("total_amount").isNull(),
            "total_not_positive": F.col("total_amount") <= 0,
            "quantity_missing": F.col("quantity").isNull(),
            "quantity_not_positive": F.col("quantity") <= 0,
            "kept_undated": parse_strict_date("order_date").isNull(),
            "kept": F.lit(True),
        }
    )


def silver_rejects(lake: Lake) -> Table:
    """Return the quarantine table for bronze rows rejected by silver, with their outcomes."""
    return lake.table("quarantine/silver_rejects", extend_schema(BRONZE, outcome=TEXT))


def audit_silver_rules(bronze_df: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine rows rejected by silver and return each outcome's hourly count and share."""
    labeled_df = bronze_df.withColumn("outcome", silver_outcome())
    silver_rejects(lake).replace(labeled_df.filter(~passes_silver().eqNullSafe(True)))
    hourly_total = F.sum("row_count").over(Window.partitionBy("hour_start"))
    return (
        labeled_df.groupBy(
            floor_timestamp("ingestion_timestamp", HOUR).alias("hour_start"), "outcome"
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / hourly_total)
    )


def silver_reject_audit(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Audit the bronze history against the silver rules and report the outcomes by hour."""
    lake = Lake.for_job(spark, "silver_reject_audit", lake_root)
    return audit_silver_rules(read_bronze_history(spark, data_dir), lake)


def find_mismatched_totals(bronze_df: DataFrame) -> DataFrame:
    """Find messages whose total differs from net revenue + tax + shipping by over 1.5 cents."""
    sales_df = sales(bronze_df)
    for amount_col in ("unit_price", "discount", "tax", "shipping_cost"):
        sales_df = sales_df.filter(is_finite(amount_col))
    expected = F.expr("quantity * unit_price * (1 - discount) + tax + shipping_cost")
    mismatched_df = sales_df.withColumns(
        {"expected_total": expected, "difference": F.col("total_amount") - expected}
    ).filter(F.abs("difference") > TOTAL_TOLERANCE)
    return deduplicate_messages(
        mismatched_df,
        "order_id",
        "seller_id",
        "total_amount",
        "expected_total",
        "difference",
    )


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages in the bronze history whose stated total differs from the expected total."""
    return find_mismatched_totals(read_bronze_history(spark, data_dir))


def reconcile(export_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Label each exported order "missing" from bronze, "matched" on all records, or "different".

    A record matches a bronze row with the same order ID and quantity if their totals differ by
    less than half a cent. Totals are bucketed so that a match can only be in the record's bucket
    or an adjacent one, and if a bucket contains a match, its min or max total also matches. Each
    record therefore joins to at most three aggregated rows, regardless of duplicate order IDs on
    either side.

    Bronze is first filtered to the exported orders, so a small load can be reconciled against a
    large history without shuffling that history.
    """
    total = F.col("total_amount")
    bucket = F.rint(F.col("total_amount") * _BUCKETS_PER_UNIT)
    match_cols = ["order_id", "quantity", "total_amount"]
    records_df = materialize(
        export_df.filter(is_non_empty("order_id")).groupBy(*match_cols).count()
    )
    order_lookup = Lookup(records_df.select("order_id").distinct(), "order_id")
    buckets_df = materialize(
        order_lookup.join(bronze_df.select(*match_cols))
        .groupBy("order_id", "quantity", bucket.alias("cell"))
        .agg(
            F.count("*").alias("rows"),
            F.min(total).alias("low"),
            F.max(total).alias("high"),
        )
    )
    distance = F.least(F.abs(total - F.col("low")), F.abs(total - F.col("high")))
    match_results_df = (
        records_df.withColumn(
            "cell", F.explode(F.array(bucket - 1, bucket, bucket + 1))
        )
        .join(buckets_df, ["order_id", "quantity", "cell"], "left")
        .groupBy(*match_cols, "count")
        .agg((F.count_if(distance < MATCH_TOLERANCE) > 0).alias("found"))
    )
    status = F.when(F.count("rows") == 0, "missing").when(
        F.bool_and("found"), "matched"
    )
    return (
        match_results_df.unionByName(
            buckets_df.select("order_id", "rows"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("export_count"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("bronze_count"),
            status.otherwise("different").alias("verdict"),
        )
    )


def csv_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile CSV exports against bronze to find missing orders and mismatched amounts."""
    export_df = accepted(validate_records(export_records(spark, data_dir)))
    return reconcile(export_df, read_bronze_history(spark, data_dir))
