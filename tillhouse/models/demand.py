"""Monthly demand smoothing per product and daily demand forecasting per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.plans.sales import filter_dated_sales
from tillhouse.sources.inputs import read_bronze_history

LEVEL_GAIN = 0.5
TREND_GAIN = 0.25

HORIZON_DAYS = 28
_LEVEL_DAYS = 26 * 7
_SEASON_DAYS = 3 * 7
_YEAR_DAYS = 365
_LAST_SEASON_DAY = HORIZON_DAYS - 1 + _SEASON_DAYS // 2
# Above this many units, a category's own weekday or seasonal factor outweighs the pooled factor.
_SHRINKAGE_UNITS = 2000


def compute_smoothing_weights(num_months: int) -> tuple[list[float], list[float]]:
    """Return each month's weight in the final level and the final trend.

    Holt's recurrence is linear in the series, so computing the response to a unit impulse in each
    month reduces the smoothing of every product to a weighted sum.
    """
    level_weights, trend_weights = [], []
    for impulse_month in range(num_months):
        level, trend = float(impulse_month == 0), 0.0
        for month in range(1, num_months):
            new_level = LEVEL_GAIN * (month == impulse_month) + (1 - LEVEL_GAIN) * (
                level + trend
            )
            level, trend = (
                new_level,
                TREND_GAIN * (new_level - level) + (1 - TREND_GAIN) * trend,
            )
        level_weights.append(level)
        trend_weights.append(trend)
    return level_weights, trend_weights


def smooth_demand(orders: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute the Holt level and trend of monthly units per product and forecast the next month."""
    level_weights, trend_weights = compute_smoothing_weights(
        12 * (last_year - first_year + 1)
    )
    month = (month_index("order_date") - 12 * first_year).alias("month")
    return (
        filter_dated_sales(orders.dropna(subset=["product_id"]))
        .filter(
            F.col("order_date").between(date(first_year, 1, 1), date(last_year, 12, 31))
        )
        .groupBy("product_id", month)
        .agg(F.sum("quantity").alias("sold"))
        .groupBy("product_id")
        .agg(
            F.sum("sold").alias("units"),
            F.sum(F.col("sold") * F.get(F.lit(level_weights), "month")).alias(
                "final_level"
            ),
            F.sum(F.col("sold") * F.get(F.lit(trend_weights), "month")).alias(
                "final_trend"
            ),
        )
        .withColumn(
            "next_units", F.greatest(F.expr("final_level + final_trend"), F.lit(0.0))
        )
    )


def demand_smoothing(
    spark: SparkSession, data_dir: str, first_year: int = 2019, last_year: int = 2021
) -> DataFrame:
    """Return each product's smoothed monthly demand with a one-month-ahead forecast."""
    return smooth_demand(read_bronze_history(spark, data_dir), first_year, last_year)


def forecast_demand(orders: DataFrame, first_day: date) -> DataFrame:
    """Forecast each category's units for four weeks from `first_day`, using only earlier sales.

    The forecast is the category's daily mean over the last 26 weeks, multiplied by a weekday factor
    and a seasonal factor. The seasonal factor compares the three weeks around the forecast date
    with the 26-week baseline in each prior year whose sales span that baseline. Factors for
    low-volume categories are shrunk towards the pooled factors of all categories. `actual_units`
    and the constant `baseline_units` are included for evaluation.
    """
    day_offset = F.col("day")
    days_ahead = F.col("ahead")
    history_days = F.col("known_days")

    def sum_units_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("units")).otherwise(0))

    def in_prior_year_window(start: Column | int, end: Column | int) -> Column:
        return F.col("in_whole_year") & aligned_offset.between(start, end)

    aligned_offset = day_offset + F.col("years_back") * _YEAR_DAYS
    first_sale_offset = F.min(aligned_offset).over(
        Window.partitionBy("category", "years_back")
    )
    # Prevent an outlier date, such as 1970-01-01, from inflating the length of the history.
    is_history = (day_offset < 0) & (
        F.col("in_whole_year") | (F.col("years_back") == 0)
    )
    max_age_days = F.max(F.when(is_history, -day_offset)).over(
        Window.partitionBy("category")
    )
    in_full_weeks = is_history & (day_offset >= -7 * F.floor(history_days / 7))
    level_days = F.least(history_days, F.lit(_LEVEL_DAYS))
    in_season_window = in_prior_year_window(
        days_ahead - _SEASON_DAYS // 2, days_ahead + _SEASON_DAYS // 2
    )
    in_baseline_window = in_prior_year_window(-_LEVEL_DAYS, -1)
    stats_df = (
        filter_dated_sales(orders.dropna(subset=["category"]))
        .groupBy("category", F.date_diff("order_date", F.lit(first_day)).alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn("years_back", F.floor((_LAST_SEASON_DAY - day_offset) / _YEAR_DAYS))
        .withColumn(
            "in_whole_year",
            (F.col("years_back") > 0) & (first_sale_offset <= -_LEVEL_DAYS),
        )
        .withColumn("known_days", max_age_days)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1))))
        .groupBy("category", "known_days", "ahead")
        .agg(
            F.bool_or(day_offset < 0).alias("has_history"),
            sum_units_if(day_offset == days_ahead).alias("actual_units"),
            (sum_units_if(day_offset.between(-HORIZON_DAYS, -1)) / HORIZON_DAYS).alias(
                "baseline_units"
            ),
            (sum_units_if(day_offset.between(-_LEVEL_DAYS, -1)) / level_days).alias(
                "level"
            ),
            sum_units_if(in_full_weeks & ((day_offset - days_ahead) % 7 == 0)).alias(
                "weekday_seen"
            ),
            (sum_units_if(in_full_weeks) / 7).alias("weekday_usual"),
            sum_units_if(in_season_window).alias("season_seen"),
            (sum_units_if(in_baseline_window) * _SEASON_DAYS / _LEVEL_DAYS).alias(
                "season_usual"
            ),
        )
        .filter("has_history")
    )
    return stats_df.select(
        "category",
        F.date_add(F.lit(first_day), days_ahead).alias("forecast_date"),
        "actual_units",
        "baseline_units",
        (
            F.col("level") * _seasonal_factor("weekday") * _seasonal_factor("season")
        ).alias("forecast_units"),
    )


def _seasonal_factor(prefix: str) -> Column:
    """Return the observed-to-expected ratio, shrunk towards that day's ratio for all categories."""
    observed = F.col(f"{prefix}_seen")
    expected = F.col(f"{prefix}_usual")
    day_window = Window.partitionBy("ahead")
    pooled_ratio = (F.sum(observed).over(day_window) + 1) / (
        F.sum(expected).over(day_window) + 1
    )
    return (observed + _SHRINKAGE_UNITS * pooled_ratio) / (expected + _SHRINKAGE_UNITS)


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2021, 12, 4)
) -> DataFrame:
    """Return forecast and actual units per category for a four-week holdout period."""
    return forecast_demand(read_bronze_history(spark, data_dir), first_day)
