"""Data profiling for the bronze layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import is_non_empty, is_finite
from tillhouse.schemas import ORDER_COLUMNS, ORDER_FIELDS, TEXT
from tillhouse.sources.inputs import read_bronze_history

KEY_COLUMNS = ("customer_id", "product_id", "seller_id")
LABEL_COLUMNS = (
    "category",
    "brand",
    "payment_method",
    "order_status",
    "city",
    "state",
    "country",
)


def profile_fields(bronze_df: DataFrame) -> DataFrame:
    """Return null, unusable and distinct counts, plus the range or max length, per order field.

    Unusable values are empty strings, NaN and infinities. A single scan computes value counts for
    all fields, and every metric is derived from those counts.
    """
    stack_args = [
        (
            f"{i}, {field.column}, NULL"
            if field.kind == TEXT
            else f"{i}, NULL, 1D * {field.column}"
        )
        for i, field in enumerate(ORDER_FIELDS)
    ]
    value_counts_df = (
        bronze_df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field_no, text, number)"
        )
        .groupBy("field_no", "text", "number")
        .count()
    )
    # Zero-count placeholders give every field an output row, even when bronze is empty.
    placeholder_df = bronze_df.sparkSession.range(len(stack_args), numPartitions=1)
    placeholder_df = placeholder_df.selectExpr("int(id) AS field_no", "0L AS count")
    is_usable = F.coalesce(is_non_empty("text"), is_finite("number"))
    finite_value = F.when(is_usable, F.col("number"))
    return (
        value_counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(F.get(F.lit(list(ORDER_COLUMNS)), "field_no").alias("field_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_usable.isNull(), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(~is_usable, F.col("count")).otherwise(0)).alias(
                "unusable_count"
            ),
            F.count_if(is_usable).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 20 order fields over the full bronze history."""
    return profile_fields(read_bronze_history(spark, data_dir))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_percent: float = 1
) -> DataFrame:
    """Return string column values that occur in at least `min_percent` of rows, with their counts.

    A fixed-size frequent-items sketch yields a few candidates per column, with no false negatives.
    A second scan counts only those candidates, so shuffle size does not grow with cardinality.
    """
    candidates = df.stat.freqItems(list(columns), support=min_percent / 100 / 2).first()
    candidate_cols = [
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(columns, candidates)
    ]
    return (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "field_name", "field_value")
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("field_name"))
        )
        .filter(F.col("field_value").isNotNull())
        .filter(F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent)
    )


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, product and seller IDs that each occur in at least 1% of bronze rows."""
    return find_frequent_values(read_bronze_history(spark, data_dir), KEY_COLUMNS)


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map values that differ only in case or padding to their most common spelling."""
    variant_window = Window.partitionBy("field_name", F.lower(F.trim("spelling")))
    canonical = F.first("spelling").over(
        variant_window.orderBy(F.desc("row_count"), "spelling")
    )
    return (
        df.unpivot([], list(columns), "field_name", "spelling")
        .dropna()
        .groupBy("field_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("usual_spelling", canonical)
        .filter(F.col("spelling") != F.col("usual_spelling"))
    )


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent dimension spellings that split groups in gold and in the reports."""
    return find_spelling_variants(read_bronze_history(spark, data_dir), LABEL_COLUMNS)
