"""Product reports: best sellers, ABC classification and brand affinity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import hash_prefixed_keys, to_cents, is_non_empty
from tillhouse.operators.cooccurrence import count_co_occurrences
from tillhouse.operators.ordered import (
    assign_slices,
    rows_before,
    scan_slices,
    sum_before,
)
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.sales import filter_dated_sales, sales
from tillhouse.session import materialize
from tillhouse.sources.inputs import read_bronze_history

TOP_PRODUCTS = 5
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def get_top_products(orders_df: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top products by units per category and year, each with its most frequent name."""
    product_keys = ["category", "year", "product_id"]
    name_rank = F.when(
        F.col("product_name").isNotNull(), F.struct(-F.col("sales"), "product_name")
    )
    totals_df = (
        filter_dated_sales(orders_df.dropna(subset=["category", "product_id"]))
        .withColumn("year", F.year("order_date"))
        .groupBy(*product_keys, "product_name")
        .agg(
            F.count("*").alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("total_revenue"),
        )
        .groupBy(*hash_prefixed_keys(*product_keys))
        .agg(
            F.min(name_rank)["product_name"].alias("product_name"),
            F.sum("units").alias("units"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )
    top_df = top_per_group(
        totals_df, product_keys[:2], [F.desc("units"), "product_id"], top_n, "rank_no"
    )
    return top_df.select(
        "category",
        "year",
        "rank_no",
        "product_id",
        "product_name",
        "units",
        "total_revenue",
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-selling products for each category and year."""
    return get_top_products(read_bronze_history(spark, data_dir))


def assign_abc_classes(orders_df: DataFrame) -> DataFrame:
    """Rank and classify products by cumulative revenue: A (first 80%), B (next 15%) or C (rest)."""
    revenue_df = (
        sales(orders_df.dropna(subset=["product_id"]))
        .groupBy("product_id")
        .agg(F.sum(to_cents("total_amount")).alias("revenue_cents"))
        .withColumn("falling", -F.col("revenue_cents"))
    )
    sort_keys = ["falling", "product_id"]
    sliced_df = assign_slices(revenue_df, [], sort_keys)
    total_cents = sliced_df.agg(F.sum("revenue_cents")).first()[0] or 0
    ranked_df = scan_slices(
        sliced_df,
        [],
        sort_keys,
        ahead=rows_before(),
        cents_ahead=sum_before(F.col("revenue_cents")),
    )

    def is_below_cutoff(percent: int) -> Column:
        return F.col("cents_ahead") < (total_cents * percent + 99) // 100

    abc_class = F.when(is_below_cutoff(CLASS_A_PERCENT), "A").when(
        is_below_cutoff(CLASS_B_PERCENT), "B"
    )
    return ranked_df.select(
        "product_id",
        "revenue_cents",
        (F.col("ahead") + 1).alias("rank_no"),
        (F.col("cents_ahead") + F.col("revenue_cents")).alias("cumulative_cents"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's ABC class based on cumulative revenue."""
    return assign_abc_classes(read_bronze_history(spark, data_dir))


def compute_brand_affinity(orders_df: DataFrame) -> DataFrame:
    """Compute lift for brand pairs that share customers. Above 1, the overlap exceeds chance.

    Each customer's basket is deduplicated, so its size is bounded by the number of distinct brands.
    """
    baskets_df = materialize(
        sales(orders_df.dropna(subset=["brand"]).filter(is_non_empty("customer_id")))
        .groupBy(*hash_prefixed_keys("customer_id"))
        .agg(F.collect_set("brand").alias("brands"))
        .select("brands")
    )
    customer_count = baskets_df.count()
    pair_customers = F.col("customers_both")
    brand_customers = F.max(
        F.when(F.col("brand_a") == F.col("brand_b"), pair_customers)
    )
    lift_denominator = F.col("customers_a").cast("double") * F.col("customers_b")
    return (
        count_co_occurrences(baskets_df)
        .toDF("brand_a", "brand_b", "customers_both")
        .select(
            "brand_a",
            "brand_b",
            brand_customers.over(Window.partitionBy("brand_a")).alias("customers_a"),
            brand_customers.over(Window.partitionBy("brand_b")).alias("customers_b"),
            pair_customers,
        )
        .filter(F.col("brand_a") != F.col("brand_b"))
        .withColumn(
            "lift", pair_customers.cast("double") * customer_count / lift_denominator
        )
    )


def brand_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report brand pairs bought by the same customers, with the lift of each pair."""
    return compute_brand_affinity(read_bronze_history(spark, data_dir))
