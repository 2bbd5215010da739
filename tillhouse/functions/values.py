"""Predicates and conversions for scalar columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def is_finite(col_name: str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return (F.col(col_name) > -INFINITY) & (F.col(col_name) < INFINITY)


def is_non_empty(col_name: str) -> Column:
    """Check whether a string is neither null nor empty."""
    return F.col(col_name) != ""


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.when(~F.isnan(col_name), F.col(col_name))


def to_cents(col_name: str) -> Column:
    """Convert a positive amount to integer cents, rounding half up, so that sums are exact."""
    return F.floor(F.col(col_name) * 100 + 0.5)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(*(F.when(cond, label) for label, cond in conditions.items()))


def hash_prefixed_keys(*col_names: str) -> list[Column | str]:
    """Return the grouping keys prefixed with their hash to speed up sort-based aggregation.

    Spark sorts on the first eight bytes of the first key before comparing full rows. IDs share
    longer prefixes than that, so a leading hash avoids most full comparisons.
    """
    return [F.xxhash64(*col_names), *col_names]
