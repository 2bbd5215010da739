"""Revenue reports by time, gold-layer dimensions, location and discount band.

Each report aggregates sales before applying window functions, so the window input is bounded by
the cardinality of the date and catalog dimensions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import first_matching_label, is_finite
from tillhouse.plans.sales import filter_dated_sales, sales
from tillhouse.schemas import GOLD_DIMENSIONS
from tillhouse.sources.inputs import read_bronze_history

WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def compute_monthly_growth(orders_df: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year ratios."""
    month_window = Window.partitionBy("category").orderBy(
        F.col("year") * 12 + F.col("month")
    )

    def compute_ratio(months_ago: int) -> Column:
        prior_revenue = F.max("total_revenue").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )
        return F.col("total_revenue") / prior_revenue

    return (
        filter_dated_sales(orders_df)
        .withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
        .groupBy("category", "year", "month")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("total_amount").alias("total_revenue"),
        )
        .withColumns({"month_ratio": compute_ratio(1), "year_ratio": compute_ratio(12)})
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year revenue growth per category."""
    return compute_monthly_growth(read_bronze_history(spark, data_dir))


def compute_daily_revenue_series(
    orders_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily, 7-day, 28-day and year-to-date revenue per country for each date in range."""
    daily_revenue_df = (
        filter_dated_sales(orders_df)
        .groupBy("country", "order_date")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    # Explode the date spine from each country's first row, so sales are scanned only once.
    is_first = (
        F.row_number().over(Window.partitionBy("country").orderBy("order_date")) == 1
    )
    row_date = F.array("order_date")
    date_spine = F.sequence(F.lit(first_day), F.lit(last_day))
    dates = F.when(F.col("is_first"), F.array_union(row_date, date_spine)).otherwise(
        row_date
    )
    revenue = F.when(
        F.col("sale_day") == F.col("order_date"), F.col("revenue")
    ).otherwise(0.0)
    day_window = Window.partitionBy("country").orderBy(F.unix_date("sale_day"))
    ytd_window = Window.partitionBy("country", F.year("sale_day")).orderBy("sale_day")
    return (
        daily_revenue_df.withColumn("is_first", is_first)
        .withColumn("sale_day", F.explode(dates))
        .groupBy("country", "sale_day")
        .agg(F.sum(revenue).alias("day_revenue"))
        .withColumns(
            {
                "revenue_7d": F.sum("day_revenue").over(day_window.rangeBetween(-6, 0)),
                "revenue_28d": F.sum("day_revenue").over(
                    day_window.rangeBetween(-27, 0)
                ),
                "revenue_ytd": F.sum("day_revenue").over(ytd_window),
            }
        )
        .filter(F.col("sale_day").between(first_day, last_day))
    )


def rolling_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 1, 1),
    last_day: date = date(2021, 12, 31),
) -> DataFrame:
    """Report gap-filled daily revenue per country, with trailing and year-to-date totals."""
    return compute_daily_revenue_series(
        read_bronze_history(spark, data_dir), first_day, last_day
    )


def pivot_units_by_weekday(orders_df: DataFrame) -> DataFrame:
    """Pivot units sold by weekday for each category and quarter; `peak_day` is 1 for Sunday."""
    weekday_cols = [f"{day}_units" for day in WEEKDAYS]
    unit_sums = [
        F.sum(
            F.when(F.col("weekday") == weekday, F.col("quantity")).otherwise(0)
        ).alias(name)
        for weekday, name in enumerate(weekday_cols, start=1)
    ]
    peak_day = F.array_position(F.array(*weekday_cols), F.greatest(*weekday_cols))
    return (
        filter_dated_sales(orders_df)
        .withColumn("weekday", F.dayofweek("order_date"))
        .groupBy("category", F.quarter("order_date").alias("quarter"))
        .agg(*unit_sums)
        .withColumn("peak_day", peak_day.cast("int"))
    )


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold by day of the week for each category and quarter."""
    return pivot_units_by_weekday(read_bronze_history(spark, data_dir))


def build_sales_cube(orders_df: DataFrame) -> DataFrame:
    """Compute sales and exact customer counts for all eight grouping sets of the gold dimensions.

    `rolled_up` is a bitmask of the rolled-up dimensions: category (4), country (2) and payment
    method (1).
    """
    metric_sums = [
        F.sum(c).alias(c) for c in ("total_orders", "total_quantity", "total_revenue")
    ]
    customer_totals_df = (
        sales(orders_df)
        .groupBy(*GOLD_DIMENSIONS, "customer_id")
        .agg(
            F.count("*").alias("sales"),
            F.count("order_id").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in zip(GOLD_DIMENSIONS, (4, 2, 1))
    }
    # Each customer now has at most one row per cell. Repartitioning by customer lets every grouping
    # set be deduplicated without another shuffle; `cube` would shuffle eight times as many rows.
    return (
        customer_totals_df.repartition("customer_id")
        .withColumn("rolled_up", F.explode(F.lit(list(range(8)))))
        .withColumns(masked_dimensions)
        .groupBy("customer_id", "rolled_up", *GOLD_DIMENSIONS)
        .agg(*metric_sums, F.sum("sales").alias("sales"))
        .groupBy("rolled_up", *GOLD_DIMENSIONS)
        .agg(
            *metric_sums,
            (F.sum("total_revenue") / F.sum("sales")).alias("avg_order_value"),
            F.count("customer_id").alias("unique_customers"),
        )
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by category, country and payment method, with all subtotals."""
    return build_sales_cube(read_bronze_history(spark, data_dir))


def roll_up_revenue_by_location(orders_df: DataFrame) -> DataFrame:
    """Roll up revenue by country, state and city, with each location's share of its parent."""
    geo_cols = ("country", "state", "city")
    level = F.col("geo_level")
    finest_level = first_matching_label(
        {c: F.grouping(c) == 0 for c in reversed(geo_cols)}
    )
    parent_window = Window.partitionBy(
        level,
        F.when(level != "country", F.col("country")),
        F.when(level == "city", F.col("state")),
    )
    return (
        sales(orders_df)
        .groupBy(*geo_cols)
        .agg(F.count("*").alias("sales"), F.sum("total_amount").alias("revenue"))
        .rollup(*geo_cols)
        .agg(
            finest_level.alias("geo_level"),
            F.sum("sales").alias("sale_count"),
            F.sum("revenue").alias("total_revenue"),
        )
        .filter(level.isNotNull())
        .select(level, *geo_cols, "sale_count", "total_revenue")
        .withColumn(
            "parent_share",
            F.col("total_revenue") / F.sum("total_revenue").over(parent_window),
        )
    )


def geo_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue at the country, state and city levels."""
    return roll_up_revenue_by_location(read_bronze_history(spark, data_dir))


def aggregate_by_discount_band(orders_df: DataFrame) -> DataFrame:
    """Compute gross revenue, discount amount and net revenue per category and discount band.

    Discounts that are null or outside [0, 1] fall in the "invalid" band, with a null amount.
    """
    discount = F.when(F.col("discount").between(0, 1), F.col("discount"))
    band = first_matching_label(
        {
            "invalid": discount.isNull(),
            "none": discount == 0,
            "low": discount <= 0.1,
            "medium": discount <= 0.25,
            "high": discount <= 1,
        }
    )
    gross_revenue = F.col("quantity") * F.col("unit_price")
    return (
        sales(orders_df)
        .filter(is_finite("unit_price"))
        .groupBy("category", band.alias("band"))
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("quantity").alias("units"),
            F.sum(gross_revenue).alias("revenue"),
            F.sum(gross_revenue * discount).alias("discount_amount"),
        )
        .withColumn("net_revenue", F.col("revenue") - F.col("discount_amount"))
    )


def discount_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of discounts per category and discount band."""
    return aggregate_by_discount_band(read_bronze_history(spark, data_dir))
