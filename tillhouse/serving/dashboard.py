"""Dashboard jobs: a full refresh from the gold table, or individual panels from bronze history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.maintenance.rebuild import rebuild_gold
from tillhouse.plans.layers import gold_from_history
from tillhouse.serving import panels
from tillhouse.serving.working_set import gold_latest_rows, get_latest_rows
from tillhouse.session import materialize
from tillhouse.sources.catalog import GOLD_VIEW, Catalog
from tillhouse.sources.inputs import read_bronze_history
from tillhouse.sources.lake import Lake

CHART_POINTS = "dashboard/chart_points"


def refresh(catalog: Catalog) -> DataFrame:
    """Write the chart points and return the other panels' metrics by `panel` and `label`.

    The working set is read from the gold view once, so panels stay consistent during concurrent
    writes to gold. The approximate customer count is in `estimate`; all other metrics are in
    `figure`. Returns no rows if gold is empty.
    """
    latest_df = materialize(get_latest_rows(catalog.read(GOLD_VIEW)))
    points_df = panels.chart_points(latest_df)
    catalog.lake.table(CHART_POINTS, points_df.schema).replace(points_df)

    panel_dfs = [
        panels.compute_kpis(latest_df).selectExpr(
            "'kpi'",
            """stack(4,
                'total_orders', double(total_orders), NULL,
                'total_revenue', total_revenue, NULL,
                'avg_order_value', avg_order_value, NULL,
                'unique_customers', NULL, unique_customers)""",
        ),
        panels.rank_categories(latest_df).selectExpr(
            "'category'", "category", "gold_rows", "NULL"
        ),
        panels.compute_payment_mix(latest_df).selectExpr(
            "'payment'", "payment_method", "gold_rows", "NULL"
        ),
        panels.fit_trend_line(latest_df)
        .filter(F.lit(not latest_df.isEmpty()))
        .selectExpr(
            "'trend'", "stack(2, 'slope', slope, 'intercept', intercept)", "NULL"
        ),
    ]
    return reduce(DataFrame.union, panel_dfs).toDF(
        "panel", "label", "figure", "estimate"
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild gold from the bronze history, register its view and refresh the dashboard once."""
    lake = Lake.for_job(spark, "dashboard_refresh", lake_root)
    catalog = Catalog(lake, "datalake_dashboard")
    rebuild_gold(read_bronze_history(spark, data_dir), lake)
    catalog.declare_gold()
    return refresh(catalog)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for the latest gold rows."""
    return panels.compute_kpis(gold_latest_rows(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for the latest gold rows, formatted for display."""
    return panels.format_kpis(gold_latest_rows(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent categories in the latest gold rows."""
    return panels.rank_categories(gold_latest_rows(spark, data_dir))


def payment_method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the latest gold rows by payment method."""
    return panels.compute_payment_mix(gold_latest_rows(spark, data_dir))


def gold_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one chart point for each of the latest gold rows, sorted by window start."""
    return panels.chart_points(gold_latest_rows(spark, data_dir)).orderBy(
        "window_start"
    )


def window_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and units per order by minute over the full history."""
    return panels.compute_sales_series(
        gold_from_history(read_bronze_history(spark, data_dir))
    )


def customers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the customer counts of the latest gold rows by minute."""
    return panels.compute_customers_per_window(gold_latest_rows(spark, data_dir))


def revenue_orders_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of revenue on order count over the latest gold rows."""
    return panels.fit_trend_line(gold_latest_rows(spark, data_dir))


def gold_formatted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the latest gold rows with currency signs, thousands separators and fixed decimals."""
    return panels.format_display_table(gold_latest_rows(spark, data_dir))
