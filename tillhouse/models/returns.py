"""Predict order return risk with logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import is_finite
from tillhouse.plans.sales import filter_dated_orders, get_latest_versions
from tillhouse.session import materialize, get_run_folder
from tillhouse.sources.inputs import read_bronze_history

FEATURES = ("category", "payment_method", "discount", "log_price", "is_priced")
_NUM_HASHED_FEATURES = 2**13


def prepare_labelled_orders(orders: DataFrame) -> DataFrame:
    """Build labels and features for dated orders whose latest status is delivered or returned.

    Strings are trimmed and lowercased, invalid numbers default to 0, and numeric features are
    binned to limit the number of distinct feature combinations.
    """
    columns = (
        "order_date",
        "order_status",
        "category",
        "payment_method",
        "discount",
        "unit_price",
    )
    status = F.lower("order_status")
    completed_df = filter_dated_orders(
        get_latest_versions(orders, *columns).filter(
            status.isin("delivered", "returned")
        )
    )
    has_valid_price = ((F.col("unit_price") > 0) & is_finite("unit_price")).eqNullSafe(
        True
    )
    binned_discount = F.when(
        F.col("discount").between(0, 1), F.rint(F.col("discount") * 20) / 20
    )
    return completed_df.select(
        "order_id",
        "order_date",
        (status == "returned").alias("was_returned"),
        F.lower(F.trim("category")).alias("category"),
        F.lower(F.trim("payment_method")).alias("payment_method"),
        binned_discount.otherwise(0.0).alias("discount"),
        F.when(has_valid_price, F.rint(F.log1p("unit_price") * 2) / 2)
        .otherwise(0.0)
        .alias("log_price"),
        has_valid_price.alias("is_priced"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=FEATURES, outputCol="features"
    )
    return hasher.transform(df)


def train_return_model(labelled_df: DataFrame, model_path: str) -> bool:
    """Train on the output of `prepare_labelled_orders` and save the model to a new directory.

    Orders with the same features and label are aggregated into one weighted row. The fit is the
    same, but all orders are scanned once instead of on every iteration. Returns False if the input
    is empty.
    """
    label = F.col("was_returned").cast("double").alias("label")
    weighted_df = materialize(labelled_df.groupBy(*FEATURES, label).count())
    if weighted_df.isEmpty():
        return False
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-4, tol=1e-4
    )
    estimator.fit(_with_features(weighted_df)).save(model_path)
    return True


def score_returns(labelled_df: DataFrame, model_path: str) -> DataFrame:
    """Predict return probabilities for `prepare_labelled_orders` output using a saved model."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _with_features(labelled_df)
    )
    probability = vector_to_array("probability")[1].alias("return_probability")
    return scored_df.select("order_id", "was_returned", probability)


def predict_return_risk(orders: DataFrame, split_day: date) -> DataFrame:
    """Train on orders before `split_day` and score the rest; predict 0.5 without training data."""
    labelled_df = materialize(prepare_labelled_orders(orders))
    model_path = get_run_folder(orders.sparkSession, "return_risk_model")
    test_df = labelled_df.filter(F.col("order_date") >= split_day)
    if train_return_model(
        labelled_df.filter(F.col("order_date") < split_day), model_path
    ):
        return score_returns(test_df, model_path)
    return test_df.select(
        "order_id", "was_returned", F.lit(0.5).alias("return_probability")
    )


def return_risk_model(
    spark: SparkSession, data_dir: str, split_day: date = date(2021, 7, 1)
) -> DataFrame:
    """Score delivered or returned orders from `split_day` onwards, including actual outcomes."""
    return predict_return_risk(read_bronze_history(spark, data_dir), split_day)
