"""Customer analytics: RFM scores, cohort retention, running spend and identity resolution."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.functions.values import hash_prefixed_keys, to_cents, is_non_empty
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.ordered import (
    Scan,
    apply_over_groups,
    previous,
    rows_before,
    sum_before,
)
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.plans.sales import filter_customer_purchases
from tillhouse.schemas import MESSAGE_ID, SEND_ORDER
from tillhouse.session import materialize
from tillhouse.sources.inputs import read_bronze_history, read_delivery_reports

DEFAULT_AS_OF = date(2022, 1, 1)
MAX_RFM_SCORE = 5
PLACEHOLDER_EMAIL = "none@none.example"


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, sale count and spend in cents before `as_of`."""
    return (
        filter_customer_purchases(orders)
        .filter(F.col("order_date") < as_of)
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("sale_count"),
            F.sum(to_cents("total_amount")).alias("spend_cents"),
        )
    )


def compute_rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Score recency, frequency and spend by quintile, from 1 (worst) to 5 (best).

    Each score is 1 plus the number of quintile boundaries exceeded. The twelve boundaries
    (four per metric) determine all scores, which avoids a global ranking of customers.
    """
    customers = materialize(compute_rfm_metrics(orders, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("sale_count"),
        "m_score": F.col("spend_cents"),
    }
    unpivoted_df = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = {
        f"fifth_{n}": Fraction(n, MAX_RFM_SCORE) for n in range(1, MAX_RFM_SCORE)
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for boundaries in exact_quantiles(
        unpivoted_df, ["score"], "merit", quintiles
    ).collect():
        for quintile in quintiles:
            scores[boundaries.score] += (
                metrics[boundaries.score] > boundaries[quintile]
            ).cast("int")
    return customers.withColumns(scores)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the RFM metrics and scores for each customer."""
    return compute_rfm_scores(read_bronze_history(spark, data_dir), as_of)


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month and cohort age in months."""
    # Pre-aggregate by customer and month so that even the largest account's window partition
    # has at most one row per month.
    monthly_revenue = (
        filter_customer_purchases(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    customer_window = Window.partitionBy(*hash_prefixed_keys("customer_id"))
    cohort_window = Window.partitionBy("cohort_month")
    cohort_age = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    return (
        monthly_revenue.withColumn("cohort_month", F.min("month").over(customer_window))
        .groupBy("cohort_month", cohort_age)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "total_revenue",
        )
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for each monthly cohort of new customers."""
    return compute_cohort_retention(read_bronze_history(spark, data_dir))


def running_spend(orders: DataFrame) -> DataFrame:
    """Number each customer's purchases and add days since the previous one and cumulative spend."""

    def add_running_metrics(df: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            df,
            earlier=rows_before(),
            last_date=previous(F.col("order_date")),
            spent=sum_before(F.col("total_amount")),
        )

    sort_cols = ["order_date", *SEND_ORDER]
    purchases = filter_customer_purchases(orders).select(
        "customer_id", *sort_cols, "total_amount"
    )
    return apply_over_groups(
        purchases, "customer_id", sort_cols, add_running_metrics, keys_like=orders
    ).select(
        *MESSAGE_ID,
        "customer_id",
        "order_date",
        (F.col("earlier") + 1).alias("purchase_no"),
        F.date_diff("order_date", "last_date").alias("days_since_previous"),
        (F.col("spent") + F.col("total_amount")).alias("running_spend"),
    )


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its customer's running metrics, handling skew from large accounts."""
    return running_spend(read_bronze_history(spark, data_dir))


def resolve_identities(deliveries: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared emails or phone numbers.

    Accounts sharing a contact are all linked to one representative, so the edge count is linear
    rather than quadratic. The group ID is the smallest customer ID in the connected component.
    """
    email = F.lower(F.trim("customer_email"))
    phone_digits = F.regexp_replace("phone_number", "[^0-9]", "")
    contact_keys = F.array(
        F.when(~email.isin("", PLACEHOLDER_EMAIL), F.concat(F.lit("mailto:"), email)),
        F.when(phone_digits != "", F.concat(F.lit("tel:"), phone_digits)),
    )
    reports = deliveries.filter(is_non_empty("customer_id")).withColumnRenamed(
        "customer_id", "node"
    )
    contacts = materialize(
        reports.select("node", F.explode(contact_keys).alias("contact"))
        .dropna()
        .distinct()
    )
    shared_contacts = (
        contacts.groupBy(*hash_prefixed_keys("contact"))
        .agg(F.min("node").alias("other"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
        .select("contact", "other")
    )
    components = connected_components(Lookup(shared_contacts, "contact").join(contacts))
    groups = components.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        reports.select("node")
        .distinct()
        .join(Lookup(groups, "label").join(components), "node", "left")
        .select(
            F.col("node").alias("customer_id"),
            F.coalesce("group_id", "node").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity group for each account in the delivery reports."""
    return resolve_identities(read_delivery_reports(spark, data_dir))
