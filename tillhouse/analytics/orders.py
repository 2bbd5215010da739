"""Order-level reports: totals, seller metrics, status transitions and carrier performance."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import micros_between, parse_strict_date
from tillhouse.functions.values import is_non_empty
from tillhouse.maintenance.orders import build_status_periods
from tillhouse.operators.quantiles import quantile_position
from tillhouse.plans.sales import filter_dated_orders, get_latest_versions, sales
from tillhouse.sources.inputs import read_bronze_history, read_delivery_reports


def _count_distinct_customers() -> Column:
    return F.count_distinct(F.when(is_non_empty("customer_id"), F.col("customer_id")))


def compute_all_time_totals(orders_df: DataFrame) -> DataFrame:
    """Return one row of orders, units, revenue, average order value and exact customer count."""
    return get_latest_versions(
        sales(orders_df), "customer_id", "quantity", "total_amount"
    ).agg(
        F.count("*").alias("total_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        _count_distinct_customers().alias("unique_customers"),
    )


def kpi_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all-time KPIs, with orders and customers deduplicated."""
    return compute_all_time_totals(read_bronze_history(spark, data_dir))


def compute_seller_metrics(orders_df: DataFrame) -> DataFrame:
    """Compute orders, customers, cancellation and return rates, and retained revenue per seller."""
    is_cancelled, is_returned = (
        F.lower("order_status") == status for status in ("cancelled", "returned")
    )
    retained_revenue = F.when(is_cancelled | is_returned, 0.0).otherwise(
        F.col("total_amount")
    )
    return (
        get_latest_versions(
            sales(orders_df), "seller_id", "customer_id", "order_status", "total_amount"
        )
        .dropna(subset=["seller_id"])
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            _count_distinct_customers().alias("customer_count"),
            (F.count_if(is_cancelled) / F.count("*")).alias("cancel_rate"),
            (F.count_if(is_returned) / F.count("*")).alias("return_rate"),
            F.sum(retained_revenue).alias("kept_revenue"),
        )
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for every seller in the bronze history."""
    return compute_seller_metrics(read_bronze_history(spark, data_dir))


def compute_status_transitions(orders_df: DataFrame) -> DataFrame:
    """Compute each status transition's count, mean wait and share of exits from its source status.

    Statuses are case-insensitive. Transitions such as delivered to pending indicate clock skew.
    """
    periods_df = build_status_periods(
        orders_df.withColumn("order_status", F.lower("order_status"))
    )
    exit_count = F.sum("change_count").over(Window.partitionBy("order_status"))
    return (
        periods_df.filter(~F.col("is_current"))
        .groupBy("order_status", "next_status")
        .agg(
            F.count("*").alias("change_count"),
            F.avg(micros_between("valid_from", "valid_to")).alias("mean_wait_micros"),
        )
        .withColumn("share", F.col("change_count") / exit_count)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transitions across the bronze history."""
    return compute_status_transitions(read_bronze_history(spark, data_dir))


def compute_carrier_performance(
    orders_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Compute mean and p90 days to delivery, and mean feedback score, per carrier and country.

    Reports are pre-aggregated by order, carrier and day to limit join skew from orders with many
    reports. The percentile is derived from a histogram of days to delivery.
    """
    valid_score = F.when(F.col("feedback_score").between(1, 5), F.col("feedback_score"))
    reports_df = (
        deliveries_df.filter(is_non_empty("order_id"))
        .distinct()
        .groupBy(
            "order_id",
            "shipment_provider",
            parse_strict_date("delivery_date").alias("delivered"),
        )
        .agg(
            F.count("*").alias("reports"),
            F.count(valid_score).alias("scores"),
            F.sum(valid_score).alias("stars"),
        )
    )
    dated_orders_df = filter_dated_orders(
        get_latest_versions(orders_df, "country", "order_date")
    )
    group_keys = ("shipment_provider", "country")
    histogram_df = (
        reports_df.join(dated_orders_df, "order_id")
        .filter(F.col("delivered") >= F.col("order_date"))
        .groupBy(*group_keys, F.date_diff("delivered", "order_date").alias("days"))
        .agg(*(F.sum(name).alias(name) for name in ("reports", "scores", "stars")))
    )
    group_window = Window.partitionBy(*group_keys)
    reaches_p90 = F.col("reached") >= quantile_position(Fraction(9, 10), "report_count")
    return (
        histogram_df.withColumns(
            {
                "report_count": F.sum("reports").over(group_window),
                "reached": F.sum("reports").over(group_window.orderBy("days")),
            }
        )
        .groupBy(*group_keys, "report_count")
        .agg(
            (F.sum(F.col("days") * F.col("reports")) / F.sum("reports")).alias(
                "mean_days"
            ),
            F.min(F.when(reaches_p90, F.col("days"))).alias("p90_days"),
            F.try_divide(F.sum("stars"), F.sum("scores")).alias("mean_feedback"),
        )
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers in each country by delivery time and customer feedback."""
    return compute_carrier_performance(
        read_bronze_history(spark, data_dir), read_delivery_reports(spark, data_dir)
    )
