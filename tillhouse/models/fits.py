"""Linear regression models fitted using only aggregations."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import is_finite
from tillhouse.plans.layers import gold_from_history
from tillhouse.plans.sales import sales
from tillhouse.session import materialize
from tillhouse.sources.inputs import read_bronze_history

MIN_SALES_TO_FIT = 30
HUBER_THRESHOLD = 100.0

_CONVERGENCE_TOLERANCE = 1e-8
_IRLS_STEP_SIZES = (1, 2, 4, 16, 128, 4096)
_NEWTON_STEP_SIZES = (1, 0.5, 0.1)


def fit_discount_response(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each product with enough sales."""
    return (
        sales(orders.dropna(subset=["product_id"]))
        .filter(F.col("discount").between(0, 1))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.regr_slope("quantity", "discount").alias("slope"),
            F.regr_intercept("quantity", "discount").alias("intercept"),
            (F.min("discount") < F.max("discount")).alias("varies"),
        )
        .filter((F.col("sale_count") >= MIN_SALES_TO_FIT) & F.col("varies"))
        .drop("varies")
        .withColumn("units_at_20", F.col("intercept") + 0.2 * F.col("slope"))
    )


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's discount response and its expected order quantity at 20% off."""
    return fit_discount_response(read_bronze_history(spark, data_dir))


class _Line(NamedTuple):
    """Line coefficients; `height` is y at the mean of x, to keep the equations well conditioned."""

    height: float
    slope: float


def fit_huber_regression(
    points_df: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit a Huber regression of column `y` on column `x` and return the result as one row.

    The loss is quadratic for residuals up to `threshold` and linear beyond it. Each pass evaluates
    several candidate lines: Newton steps, which converge quickly near the optimum, and iteratively
    reweighted least squares (IRLS) steps, which reduce the loss from any starting point.
    """
    points_df = materialize(points_df.selectExpr("double(x) AS x", "double(y) AS y"))
    point_count, x_mean, has_variance = points_df.agg(
        F.count("*"), F.avg("x"), F.min("x") < F.max("x")
    ).first()
    fit = dict.fromkeys(("slope", "intercept", "mean_loss"))
    if has_variance:
        centred_df = points_df.withColumn("x", F.col("x") - x_mean)
        previous_loss = float("inf")
        best = _select_best_line([_Line(0.0, 0.0)], centred_df, threshold)
        while best.loss < previous_loss * (1 - _CONVERGENCE_TOLERANCE):
            previous_loss = best.loss
            best = _select_best_line(
                _generate_candidate_lines(best), centred_df, threshold
            )
        intercept = best.height - best.slope * x_mean
        fit = {"slope": best.slope, "intercept": intercept, "mean_loss": best.loss}
    return points_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(point_count).cast("bigint").alias("point_count"),
        *(F.lit(value).cast("double").alias(name) for name, value in fit.items()),
    )


def _select_best_line(
    lines: list[_Line], points_df: DataFrame, threshold: float
) -> Row:
    """Return the line with the lowest loss and the moments needed for the next iteration."""
    x = F.col("x")
    residual = F.col("y") - F.col("height") - F.col("slope") * x
    abs_residual = F.abs(residual)
    is_inlier = abs_residual <= threshold
    weight = threshold / F.greatest(abs_residual, F.lit(threshold))
    loss = F.when(is_inlier, residual * residual / 2).otherwise(
        threshold * (abs_residual - threshold / 2)
    )

    def compute_moments(factor: Column) -> Column:
        return F.array(F.sum(factor), F.sum(factor * x), F.sum(factor * x * x))

    intercepts, slopes = map(list, zip(*dict.fromkeys(lines)))
    candidates = F.arrays_zip(
        F.lit(intercepts).alias("height"), F.lit(slopes).alias("slope")
    )
    evaluated_df = (
        points_df.select("x", "y", F.inline(candidates))
        .groupBy("height", "slope")
        .agg(
            F.avg(loss).alias("loss"),
            compute_moments(weight * residual).alias("pull"),
            compute_moments(weight).alias("reweighted"),
            compute_moments(is_inlier.cast("double")).alias("curvature"),
        )
    )
    return min(evaluated_df.collect(), key=lambda line: line.loss)


def _generate_candidate_lines(best: Row) -> list[_Line]:
    lines = [_Line(best.height, best.slope)]
    neg_grad_intercept, neg_grad_slope, _ = best.pull
    methods = (best.reweighted, _IRLS_STEP_SIZES), (best.curvature, _NEWTON_STEP_SIZES)
    for (n, sx, sxx), step_sizes in methods:
        determinant = n * sxx - sx * sx
        if determinant > 0:
            delta_intercept, delta_slope = (
                sxx * neg_grad_intercept - sx * neg_grad_slope
            ) / determinant, (
                n * neg_grad_slope - sx * neg_grad_intercept
            ) / determinant
            lines += [
                _Line(
                    best.height + step * delta_intercept,
                    best.slope + step * delta_slope,
                )
                for step in step_sizes
            ]
    return lines


def robust_revenue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of revenue on order count over all gold rows."""
    gold = gold_from_history(read_bronze_history(spark, data_dir)).filter(
        is_finite("total_revenue")
    )
    return fit_huber_regression(
        gold.selectExpr("total_orders AS x", "total_revenue AS y")
    )
