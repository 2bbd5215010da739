"""End-to-end load: CSV records to topic, bronze, silver, gold and the gold view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest.loads import PublishReport
from tillhouse.ingest.publish import get_lake_topic, publish
from tillhouse.schemas import GOLD_DIMENSIONS
from tillhouse.sources.catalog import GOLD_VIEW, Catalog
from tillhouse.sources.inputs import export_records
from tillhouse.sources.lake import Lake
from tillhouse.streaming.medallion import MedallionJob


def load_exports(records: DataFrame, lake: Lake) -> PublishReport:
    """Publish records to the lake's folder topic and process them into finalized gold windows."""
    topic = get_lake_topic(lake)
    report = publish(records, topic, lake)
    job = MedallionJob(lake.spark, topic.path, lake.root)
    job.catch_up()
    job.close_out()
    return report


def csv_to_gold_run(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the exports into the lake and return the gold view's totals over all windows."""
    lake = Lake.for_job(spark, "csv_to_gold_run", lake_root)
    load_exports(export_records(spark, data_dir), lake)
    catalog = Catalog(lake, "datalake_csv_load")
    catalog.declare_gold()
    metric_cols = (
        "total_orders",
        "total_quantity",
        "total_revenue",
        "total_net_revenue",
    )
    totals = (F.sum(name).alias(name) for name in metric_cols)
    return catalog.read(GOLD_VIEW).groupBy(*GOLD_DIMENSIONS).agg(*totals)
