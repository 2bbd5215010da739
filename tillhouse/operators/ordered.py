"""Running aggregates and lag/lead over ordered groups of any size.

A window function processes an entire group in one task. This module splits large groups into
contiguous ordered slices. One window runs within each slice, a second runs over one summary row
per slice, and the results are combined. The output is equivalent to that of a standard window.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import materialize

SLICE = "_slice"
KEY_HASH = "_key_hash"

Scan = Callable[..., DataFrame]


class WindowMeasure(NamedTuple):
    """A window calculation that can be evaluated per slice and combined across slices."""

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum of `value` over preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        look=lambda column, window: F.sum(column).over(_preceding_rows(window)),
        summarise=lambda column, sort_key: F.sum(column),
        combine=lambda within, across: F.coalesce(within, F.lit(0))
        + F.coalesce(across, F.lit(0)),
    )


def rows_before() -> WindowMeasure:
    """Build a measure for the number of preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the maximum `value` over preceding rows; null for the first row."""
    return WindowMeasure(
        value,
        look=lambda column, window: F.max(column).over(_preceding_rows(window)),
        summarise=lambda column, sort_key: F.max(column),
        combine=F.greatest,
    )


def previous(value: Column) -> WindowMeasure:
    """Build a lag measure, which is null for the first row. `value` must be non-null."""
    return WindowMeasure(
        value, lambda column, window: F.lag(column).over(window), F.max_by, F.coalesce
    )


def following(value: Column) -> WindowMeasure:
    """Build a lead measure, which is null for the last row. `value` must be non-null."""
    return WindowMeasure(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def scan_whole(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure using a single window. Each group must fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: m.combine(m.look(m.value, window), F.lit(None))
            for name, m in measures.items()
        }
    )


def scan_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure to sliced rows. `SLICE` must be non-decreasing along `order`.

    Keys must not be null. Without keys the whole table is one group.
    """
    slice_keys = [*keys, SLICE]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    summary_window = Window.partitionBy(*keys).orderBy(SLICE)
    summaries = rows.groupBy(*slice_keys).agg(
        *(
            m.summarise(m.value, F.struct(*order)).alias(name)
            for name, m in measures.items()
        )
    )
    across_slices = F.struct(
        *(
            m.look(F.col(name), summary_window).alias(name)
            for name, m in measures.items()
        )
    )
    within_slices = rows.withColumns(
        {name: m.look(m.value, slice_window) for name, m in measures.items()}
    )
    joined = within_slices.join(
        summaries.select(*slice_keys, across_slices.alias("_far")), slice_keys
    )
    return joined.select(
        *rows.columns,
        *(
            m.combine(F.col(name), F.col("_far")[name]).alias(name)
            for name, m in measures.items()
        ),
    )


def assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a `SLICE` column that range-partitions the rows evenly, regardless of skew.

    Range boundaries are sampled, so the result is materialized to keep them the same for all readers.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))


def with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    """Add `KEY_HASH`, a string key prefix as in `hash_prefixed_keys`, for reuse across steps."""
    return rows.withColumn(KEY_HASH, F.xxhash64(key))


def deduplicate_within_groups(
    rows: DataFrame, keys: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate each group on `id_columns`. Each group must fit in one task.

    Unlike `distinct`, this leaves the rows partitioned and sorted by `keys`, so a downstream window
    or join needs no additional shuffle or sort.
    """
    row_id = F.struct(*id_columns)
    lagged = scan_whole(rows, keys, id_columns, _before=previous(row_id))
    return lagged.filter(~row_id.eqNullSafe(F.col("_before"))).drop("_before")


def apply_over_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform(rows, scan)` to rows grouped by a non-null key, slicing only hot keys.

    Rows with the same `key` and `order` must be exact duplicates, and are deduplicated. `scan(rows,
    name=measure, ...)` adds measures; it may be called again after `transform` filters rows or adds
    columns. Hot keys are detected in `keys_like` if given, otherwise in `rows`.
    """
    hot_keys = find_hot_keys(rows if keys_like is None else keys_like, key)
    is_hot = F.col(key).isin(*hot_keys)
    keys = [KEY_HASH, key]
    non_hot_rows = deduplicate_within_groups(
        with_key_hash(rows.filter(~is_hot), key), keys, order
    )
    result = transform(non_hot_rows, partial(scan_whole, keys=keys, order=order)).drop(
        KEY_HASH
    )
    if not hot_keys:
        return result
    # Range partitioning cannot split exact duplicates, so deduplicate before slicing.
    slices = assign_slices(rows.filter(is_hot).distinct(), [key], order)
    hot_result = transform(slices, partial(scan_slices, keys=[key], order=order))
    return result.unionByName(hot_result.drop(SLICE))
