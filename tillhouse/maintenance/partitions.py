"""Load and backfill partitions of the silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.maintenance.rebuild import rebuild_silver
from tillhouse.plans.layers import to_silver
from tillhouse.schemas import SILVER_PARTITIONS
from tillhouse.session import materialize
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.inputs import read_bronze_history
from tillhouse.sources.lake import Lake


def load_silver(df: DataFrame, catalog: Catalog) -> list[str]:
    """Append rows to silver, register new partitions in the catalog and return their names."""
    catalog.lake.silver.append(df)
    return catalog.declare_silver()


def compute_partition_totals(silver: DataFrame) -> DataFrame:
    """Count rows and sum units by year and month; undated rows have a null year and month."""
    aggregations = F.count("*").alias("row_count"), F.sum("quantity").alias("units")
    return silver.groupBy(*SILVER_PARTITIONS).agg(*aggregations)


def rebuild_month(bronze: DataFrame, lake: Lake, year: int, month: int) -> None:
    """Overwrite one silver partition by applying the current transformations to `bronze`."""
    _replace_months(bronze, lake, year, range(month, month + 1))


def _replace_months(bronze: DataFrame, lake: Lake, year: int, months: range) -> None:
    # Filter on the raw date string so the scan can skip other months before any date is parsed.
    start_date = f"{year:04d}-{months[0]:02d}-01"
    end_date = f"{year:04d}-{months[-1]:02d}-31"
    silver = to_silver(bronze.filter(F.col("order_date").between(start_date, end_date)))
    with lake.silver.replacing(
        [lake.silver.partition_name(year, m) for m in months]
    ) as staging:
        staging.append(silver.filter("order_date IS NOT NULL"))


def backfill_year(bronze: DataFrame, lake: Lake, year: int) -> DataFrame:
    """Backfill one year of silver from deduplicated bronze and return counts before and after.

    All twelve months are replaced in one step, including those with no remaining bronze rows.
    """
    before_df = materialize(compute_partition_totals(lake.silver.read()))
    _replace_months(bronze.distinct(), lake, year, range(1, 13))
    after_df = compute_partition_totals(lake.silver.read())
    return (
        before_df.select(*SILVER_PARTITIONS, F.col("row_count").alias("earlier"))
        .unionByName(after_df, allowMissingColumns=True)
        .groupBy(*SILVER_PARTITIONS)
        .agg(
            F.expr("coalesce(sum(earlier), 0) AS rows_before"),
            F.expr("coalesce(sum(row_count), 0) AS rows_after"),
            F.sum("units").alias("units_after"),
        )
    )


def silver_year_backfill(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, year: int = 2020
) -> DataFrame:
    """Build silver from the bronze history, backfill one year and report changes per partition."""
    lake = Lake.for_job(spark, "silver_year_backfill", lake_root)
    bronze = read_bronze_history(spark, data_dir)
    rebuild_silver(bronze, lake)
    return backfill_year(bronze, lake, year)
