"""Approximate distinct counts and quantiles, computed with bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import HOUR, MINUTE, floor_timestamp
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.plans.sales import filter_customer_purchases, sales
from tillhouse.schemas import BINARY, LONG, TEXT, TIMESTAMP, schema_of
from tillhouse.sources.inputs import read_bronze_history
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000

ACTIVE_WINDOW_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _customer_sketch() -> Column:
    return distinct_sketch("customer_id").alias("customers")


def customer_sketches(lake: Lake) -> Table:
    """Return the table of sale counts and customer sketches per ingestion minute and category."""
    schema = schema_of(
        minute_start=TIMESTAMP, category=TEXT, sale_count=LONG, customers=BINARY
    )
    return lake.table("customer_sketches", schema)


def build_customer_sketches(bronze_df: DataFrame) -> DataFrame:
    """Aggregate sales into a count and a customer HLL sketch per ingestion minute and category."""
    return (
        sales(bronze_df)
        .groupBy(
            floor_timestamp("ingestion_timestamp", MINUTE).alias("minute_start"),
            "category",
        )
        .agg(F.count("*").alias("sale_count"), _customer_sketch())
    )


def roll_up_customers(sketches_df: DataFrame) -> DataFrame:
    """Roll up sale counts and approximate distinct customers by hour, category, both and overall."""
    grains = F.lit(["hour_category", "hour", "category", "all"])
    return (
        sketches_df.groupBy(
            floor_timestamp("minute_start", HOUR).alias("hour_start"), "category"
        )
        .agg(
            F.sum("sale_count").alias("sales"),
            F.hll_union_agg("customers").alias("customers"),
        )
        .cube("hour_start", "category")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("sales").alias("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
        .select("grain", "hour_start", "category", "sale_count", "unique_customers")
    )


def unique_customers_rollup(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the customer sketch table from bronze, then roll it up to each coarser grain."""
    lake = Lake.for_job(spark, "unique_customers_rollup", lake_root)
    sketch_table = customer_sketches(lake)
    sketch_table.replace(build_customer_sketches(read_bronze_history(spark, data_dir)))
    return roll_up_customers(sketch_table.read())


def active_customers(orders_df: DataFrame) -> DataFrame:
    """Compute the sale count and approximate 1-, 7- and 30-day active customers per order date.

    Each day's sketch is built once, then merged into every trailing window that includes that day.
    """
    age_days = F.col("age")

    def estimate_active_customers(window_days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(age_days < window_days, F.col("customers"))
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{window_days}d")

    return (
        filter_customer_purchases(orders_df)
        .groupBy("order_date")
        .agg(F.count("*").alias("sales"), _customer_sketch())
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOW_DAYS) - 1)))
        )
        .groupBy(F.date_add("order_date", age_days).alias("order_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("sales"))).alias("sale_count"),
            *map(estimate_active_customers, ACTIVE_WINDOW_DAYS),
        )
        .filter(F.col("sale_count").isNotNull())
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, weekly and monthly active customers for every order date."""
    return active_customers(read_bronze_history(spark, data_dir))


def compute_order_value_quantiles(orders_df: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of order totals per category and country."""
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sales(orders_df)
        .groupBy("category", "country")
        .agg(
            F.count("*").alias("sale_count"),
            F.min("total_amount").alias("min_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("total_amount").alias("max_amount"),
        )
    )


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of order values per category and country."""
    return compute_order_value_quantiles(read_bronze_history(spark, data_dir))
