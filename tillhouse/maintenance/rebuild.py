"""Rebuild silver and gold from the bronze history and register lake tables in the catalog."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.layers import (
    as_gold_view,
    as_stored_gold,
    gold_from_history,
    to_silver,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import (
    BRONZE_TABLE,
    GOLD_TABLE,
    GOLD_VIEW,
    SILVER_TABLE,
    Catalog,
)
from tillhouse.sources.inputs import read_bronze_history
from tillhouse.sources.lake import Lake


def rebuild_silver(bronze: DataFrame, lake: Lake) -> None:
    """Overwrite the silver table by applying the current transformations to `bronze`."""
    lake.silver.replace(to_silver(bronze))


def rebuild_gold(bronze: DataFrame, lake: Lake) -> None:
    """Overwrite the gold table, windowing on the timestamps recorded in bronze."""
    lake.gold.replace(as_stored_gold(gold_from_history(bronze)))


def rebuild_layers(bronze: DataFrame, lake: Lake) -> None:
    """Rebuild silver and gold concurrently."""
    tasks = (
        partial(rebuild, bronze, lake) for rebuild in (rebuild_silver, rebuild_gold)
    )
    run_concurrently(lake.spark, tasks)


def silver_rebuild(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild silver from the bronze history and return the stored rows."""
    lake = Lake.for_job(spark, "silver_rebuild", lake_root)
    rebuild_silver(read_bronze_history(spark, data_dir), lake)
    return lake.silver.read()


def gold_rebuild(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild gold from the bronze history and return its rows, including the latest windows."""
    lake = Lake.for_job(spark, "gold_rebuild", lake_root)
    rebuild_gold(read_bronze_history(spark, data_dir), lake)
    return as_gold_view(lake.gold.read())


def compute_catalog_totals(catalog: Catalog) -> DataFrame:
    """Count rows and sum units by country for each table and the view, read by catalog name."""
    columns_by_object = {
        BRONZE_TABLE: ("country", "quantity"),
        SILVER_TABLE: ("country", "quantity"),
        GOLD_TABLE: ("Country", "TotalQuantity"),
        GOLD_VIEW: ("country", "total_quantity"),
    }
    dfs = (
        catalog.read(name).select(F.lit(name), *columns)
        for name, columns in columns_by_object.items()
    )
    return (
        reduce(DataFrame.union, dfs)
        .toDF("object_name", "country", "units")
        .groupBy("object_name", "country")
        .agg(F.count("*").alias("row_count"), F.sum("units").alias("units"))
    )


def lake_catalog_setup(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write all three layers, register them in the `datalake` database and return their totals."""
    lake = Lake.for_job(spark, "lake_catalog_setup", lake_root)
    bronze = read_bronze_history(spark, data_dir)
    write_bronze = partial(lake.bronze.replace, bronze)
    run_concurrently(spark, [write_bronze, partial(rebuild_layers, bronze, lake)])
    catalog = Catalog(lake)
    catalog.set_up()
    return compute_catalog_totals(catalog)
