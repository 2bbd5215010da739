"""Dashboard panel queries. Each takes gold rows, either the working set or the full table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.display import (
    PLAIN_DECIMAL_FORMAT,
    format_currency,
    format_number,
)
from tillhouse.functions.values import is_finite, nan_to_null
from tillhouse.operators.ranking import rank_top_rows
from tillhouse.schemas import GOLD_DIMENSIONS

TOP_CATEGORIES = 10


def compute_kpis(gold_df: DataFrame) -> DataFrame:
    """Return the four KPIs as one row, or no rows if gold is empty. NaN values are ignored.

    The KPIs aggregate gold rows: the average is an unweighted mean of per-row averages, and a
    customer is counted once per row they appear in. See `tillhouse.analytics.orders` for metrics
    that count each order once.
    """
    return gold_df.agg(
        F.count("*").alias("gold_rows"),
        F.sum("total_orders").alias("total_orders"),
        F.coalesce(F.sum(nan_to_null("total_revenue")), F.lit(0.0)).alias(
            "total_revenue"
        ),
        F.avg(nan_to_null("avg_order_value")).alias("avg_order_value"),
        F.sum("unique_customers").alias("unique_customers"),
    ).filter(F.col("gold_rows") > 0)


def format_kpis(gold_df: DataFrame) -> DataFrame:
    """Compute the KPIs and format them for the dashboard cards."""
    return compute_kpis(gold_df).select(
        format_number("total_orders").alias("total_orders"),
        format_currency("total_revenue").alias("total_revenue"),
        format_currency("avg_order_value", PLAIN_DECIMAL_FORMAT).alias(
            "avg_order_value"
        ),
        format_number("unique_customers").alias("unique_customers"),
    )


def rank_categories(gold_df: DataFrame, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top `limit` categories by gold row count."""
    sort_keys = [F.desc("gold_rows"), "category"]
    return rank_top_rows(
        _count_rows_by("category", gold_df), sort_keys, limit, "rank_no"
    )


def compute_payment_mix(gold_df: DataFrame) -> DataFrame:
    """Return the count and share of gold rows per payment method, excluding nulls."""
    share = F.col("gold_rows") / F.sum("gold_rows").over(Window.partitionBy())
    return _count_rows_by("payment_method", gold_df).withColumn("share", share)


def chart_points(gold_df: DataFrame) -> DataFrame:
    """Return a point per gold row for the revenue, order, quantity, customer and scatter charts."""
    return gold_df.select(
        "window_start",
        *GOLD_DIMENSIONS,
        "total_revenue",
        "total_orders",
        F.try_divide("total_quantity", "total_orders").alias("avg_quantity"),
        "unique_customers",
    )


def compute_sales_series(gold_df: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and units per order by window, treating NaN revenue as zero."""
    return (
        gold_df.groupBy("window_start")
        .agg(
            F.count("*").alias("gold_rows"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_quantity").alias("total_quantity"),
            F.sum(F.nanvl("total_revenue", F.lit(0.0))).alias("total_revenue"),
        )
        .withColumn("avg_quantity", F.try_divide("total_quantity", "total_orders"))
    )


def compute_customers_per_window(gold_df: DataFrame) -> DataFrame:
    """Sum the per-row customer counts by window, giving the totals for the stacked bar chart."""
    return gold_df.groupBy("window_start").agg(
        F.count("*").alias("gold_rows"),
        F.sum("unique_customers").alias("unique_customers"),
    )


def fit_trend_line(gold_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of revenue on order count. Undefined statistics are null."""
    x = F.col("total_orders")
    y = F.col("total_revenue")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return gold_df.filter(is_finite("total_revenue")).agg(
        F.count("*").alias("point_count"),
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r_squared"),
    )


def format_display_table(working_set_df: DataFrame) -> DataFrame:
    """Format the working set's metrics as display strings."""
    return working_set_df.select(
        "window_start",
        "window_end",
        *GOLD_DIMENSIONS,
        format_number("total_orders").alias("total_orders"),
        format_number("total_quantity").alias("total_quantity"),
        format_currency("total_revenue").alias("total_revenue"),
        format_currency("total_net_revenue").alias("total_net_revenue"),
        format_currency("avg_order_value", PLAIN_DECIMAL_FORMAT).alias(
            "avg_order_value"
        ),
        format_number("avg_quantity", PLAIN_DECIMAL_FORMAT).alias("avg_quantity"),
        format_number("unique_customers").alias("unique_customers"),
    )


def _count_rows_by(dimension: str, gold_df: DataFrame) -> DataFrame:
    non_null_df = gold_df.filter(F.col(dimension).isNotNull())
    return non_null_df.groupBy(dimension).agg(F.count("*").alias("gold_rows"))
