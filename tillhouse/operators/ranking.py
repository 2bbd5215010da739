"""Top-N selection over a table or per group.

Each task keeps only its local top rows before the shuffle, so a skewed group costs no more than
any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Columns, order: Columns, limit: int, rank_column: str
) -> DataFrame:
    """Return the first `limit` rows per group by `order`, with a 1-based rank in `rank_column`."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= limit
    )


def greatest_per_group(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the greatest row per group by `order`, treating nulls as lowest."""
    descending = [F.desc(column) for column in order]
    return top_per_group(df, keys, descending, 1, "_rank").drop("_rank")


def rank_top_rows(
    df: DataFrame, order: Columns, limit: int, rank_column: str
) -> DataFrame:
    """Return the first `limit` rows by `order`, with a 1-based rank as the first column."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_column), "*"
    )


def filter_to_lowest(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest `column`, plus ties. `column` must be non-null.

    The cutoff is computed from that column alone and then pushed down to the scan as a filter, so
    wide columns are read only from the few matching row groups.
    """
    cutoff = (
        df.select(column).orderBy(column).limit(limit).agg(F.max(column)).first()[0]
    )
    return df.filter(F.col(column) <= F.lit(cutoff))
