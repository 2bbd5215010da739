"""Range lookups against sorted boundaries, without a join."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence[str] | Sequence[int], sql_type: str) -> Column:
    """Build an array of `sql_type` values from a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{sql_type}>")


def find_range_index(
    value: Column, boundaries: Sequence[str] | Sequence[int], sql_type: str
) -> Column:
    """Count the sorted `boundaries` of type `sql_type` that are <= `value`, using binary search."""
    boundary_array = constant_array(boundaries, sql_type)
    steps = [1 << bit for bit in reversed(range(max(1, len(boundaries).bit_length())))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
