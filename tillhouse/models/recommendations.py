"""Popularity-based product recommendations, boosted for each customer's favourite category.

Products are ranked by buyer count, both per category and globally. For a customer who has bought
n products, the top five unpurchased products of a ranking are within its first n + 5 positions.
Limiting candidates to those positions gives exact results, and the cost scales with the number of
purchases rather than with the cross join of customers and products.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import hash_prefixed_keys
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.ordered import assign_slices, rows_before, scan_slices
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.sales import filter_customer_purchases
from tillhouse.session import materialize, get_shuffle_partitions
from tillhouse.sources.inputs import read_bronze_history

DEFAULT_RECOMMENDATION_COUNT = 5
# Prior for category preference: this many pseudo-purchases following the overall distribution.
_PRIOR_PURCHASES = 3
# A ranking's ID (`shelf`) is also its first position (`place`); each fits 2 ** 36 products.
_GLOBAL_RANKING_ID = 0
_CATEGORY_RANKING_ID_SQL = (
    "shiftleft(pmod(xxhash64(lower(trim(category))), 100000000) + 1, 36)"
)
_RANKS_PER_BLOCK = 10_000


def recommend(
    purchases: DataFrame, top_n: int = DEFAULT_RECOMMENDATION_COUNT
) -> DataFrame:
    """Return the `top_n` unpurchased products for each customer, ranked by `rank_no`.

    A product's score is its buyer count. Scores in the customer's favourite category are boosted
    according to their purchases there relative to that category's overall share of purchases.
    """
    ranking_id = F.max(F.expr(_CATEGORY_RANKING_ID_SQL)).alias("shelf")
    interactions_df = materialize(
        purchases.groupBy("customer_id", "product_id").agg(ranking_id)
    )
    candidates_df = (
        Lookup(_rank_products(interactions_df), "place")
        .join(_get_candidate_ranks(interactions_df, top_n))
        .select(
            "customer_id",
            "product_id",
            (F.col("buyers") * F.col("boost")).alias("score"),
        )
        .unionByName(
            interactions_df.select("customer_id", "product_id"),
            allowMissingColumns=True,
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
    )
    order_by = [F.desc("score"), "product_id"]
    top_df = top_per_group(
        candidates_df, hash_prefixed_keys("customer_id"), order_by, top_n, "rank_no"
    )
    return top_df.select("customer_id", "rank_no", "product_id")


def _rank_products(interactions_df: DataFrame) -> DataFrame:
    """Rank products by buyer count, both within their most frequent category and globally."""
    products_df = (
        interactions_df.groupBy("product_id", "shelf")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("buyers"),
            F.max(F.struct("count", "shelf")).alias("usual"),
        )
        .select(
            "product_id",
            "buyers",
            (-F.col("buyers")).alias("falling"),
            F.explode(F.array("usual.shelf", F.lit(_GLOBAL_RANKING_ID))).alias("shelf"),
        )
    )
    order_by = ["falling", "product_id"]
    sliced_df = assign_slices(products_df, ["shelf"], order_by)
    ranked_df = scan_slices(sliced_df, ["shelf"], order_by, ahead=rows_before())
    return ranked_df.selectExpr("shelf + ahead AS place", "product_id", "buyers")


def _get_candidate_ranks(interactions_df: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's candidate positions in the favourite-category and global rankings."""
    category_shares_df = interactions_df.groupBy("shelf").agg(
        (F.count("*") / F.lit(interactions_df.count())).alias("crowd_share")
    )
    preferences_df = (
        interactions_df.groupBy("customer_id", "shelf")
        .count()
        .groupBy(*hash_prefixed_keys("customer_id"))
        .agg(
            F.sum("count").alias("owns"),
            F.max(F.struct("count", "shelf")).alias("favourite"),
        )
        .select("customer_id", "owns", "favourite.*")
    )
    boost = 1 + F.col("count") / (_PRIOR_PURCHASES * F.col("crowd_share"))
    ranking_boosts = F.stack(
        F.lit(2), "shelf", boost, F.lit(_GLOBAL_RANKING_ID).cast("long"), F.lit(1.0)
    )
    max_rank = F.col("owns") + top_n - 1
    # Repartition by blocks of ranks before exploding them, to avoid skew from very large accounts.
    block_starts = F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_BLOCK))
    block_ranks = F.sequence(
        "first", F.least(max_rank, F.col("first") + _RANKS_PER_BLOCK - 1)
    )
    return (
        Lookup(category_shares_df, "shelf")
        .join(preferences_df)
        .select("customer_id", "owns", ranking_boosts.alias("shelf", "boost"))
        .withColumn("first", F.explode(block_starts))
        .repartition(
            get_shuffle_partitions(interactions_df.sparkSession), "customer_id", "first"
        )
        .withColumn("number", F.explode(block_ranks))
        .selectExpr("customer_id", "shelf + number AS place", "boost")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, split_day: date = date(2021, 7, 1)
) -> DataFrame:
    """Recommend five unpurchased products per customer, based on purchases before `split_day`."""
    purchases = filter_customer_purchases(
        read_bronze_history(spark, data_dir).dropna(subset=["product_id"])
    )
    return recommend(purchases.filter(F.col("order_date") < split_day))
