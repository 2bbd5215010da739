"""Compact the small files that frequent loads create in the silver table."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.schemas import SILVER_PARTITIONS
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table

DEFAULT_FILE_BYTES = 256 * 1024 * 1024


class CompactionMismatch(RuntimeError):
    """Raised when the row counts of the compacted files differ from those of the source files."""


def compact_silver(
    lake: Lake, file_bytes: int = DEFAULT_FILE_BYTES, *, into: Lake | None = None
) -> DataFrame:
    """Compact partitions that have more files than the target size `file_bytes` requires.

    All selected partitions are rewritten in one job. New files become visible only after their row
    counts are validated. A mismatch leaves the table unchanged, and an interruption loses no rows.
    Returns per-partition totals with the file counts before and after compaction.

    A layer written by a stream is an append-only log for the downstream stream, so it cannot be
    rewritten in place. Use `into` to compact it to another lake, even while the stream is running;
    only partitions that have grown are copied.
    """
    target_table = (into or lake).silver
    target_table.settle()
    source_df = _read_with_file_metadata(lake.silver)
    files = materialize(_files(source_df))
    partitions = _collect_partition_stats(files)
    if into:
        target_counts = {
            p.name: p.rows
            for p in _collect_partition_stats(
                _files(_read_with_file_metadata(target_table))
            )
        }
        to_compact = [p for p in partitions if p.rows != target_counts.get(p.name)]
    else:
        to_compact = [
            p for p in partitions if p.files > math.ceil(p.bytes / file_bytes)
        ]

    if to_compact:
        expected_counts = {p.name: p.rows for p in to_compact}
        file_counts = {p.name: math.ceil(p.bytes / file_bytes) for p in to_compact}
        with target_table.replacing(expected_counts) as staging:
            compacted_df = _regrouped(source_df, files, file_counts).selectExpr(
                *target_table.schema.names
            )
            compacted_df.write.partitionBy(*SILVER_PARTITIONS).parquet(staging.path)
            actual_counts = {
                p.name: p.rows
                for p in _collect_partition_stats(
                    _files(_read_with_file_metadata(staging))
                )
            }
            if actual_counts != expected_counts:
                raise CompactionMismatch(
                    f"expected {expected_counts} but wrote {actual_counts}"
                )

    files_before = _lookup_by_partition({p.name: p.files for p in partitions})
    return (
        _read_with_file_metadata(target_table)
        .groupBy(*SILVER_PARTITIONS, "name")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("quantity").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
            files_before.alias("files_before"),
            F.count_distinct("file_path").alias("files_after"),
        )
        .drop("name")
    )


def _regrouped(
    source_df: DataFrame, files: DataFrame, file_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition the selected partitions to one task per output file, keeping input files whole."""
    is_selected = F.col("name").isin(*file_counts)
    window = Window.partitionBy("name")
    byte_midpoint = (
        F.sum("file_size").over(window.orderBy("file_path")) - F.col("file_size") / 2
    )
    file_index = F.floor(
        byte_midpoint
        / F.sum("file_size").over(window)
        * _lookup_by_partition(file_counts)
    )
    task_offset = _lookup_by_partition(
        dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    )
    file_tasks_df = files.filter(is_selected).select(
        "file_path", (task_offset + file_index).cast("int").alias("task")
    )
    assigned_df = Lookup(file_tasks_df, "file_path").join(source_df.filter(is_selected))
    return assigned_df.repartitionById(sum(file_counts.values()), "task")


def _lookup_by_partition(values: Mapping[str, int]) -> Column:
    serialized_map = ",".join(f"{name}:{value}" for name, value in values.items())
    return F.str_to_map(F.lit(serialized_map))[F.col("name")].cast("bigint")


def _read_with_file_metadata(silver: Table) -> DataFrame:
    df = silver.read("_metadata.file_path", "_metadata.file_size")
    return df.withColumn("name", silver.partition_of_row())


def _files(df: DataFrame) -> DataFrame:
    return df.groupBy("name", "file_path", "file_size").count()


def _collect_partition_stats(files: DataFrame) -> list[Row]:
    """Collect file, byte and row counts per monthly partition without reading data columns."""
    aggregations = "count(*) AS files", "sum(file_size) AS bytes", "sum(count) AS rows"
    return files.groupBy("name").agg(*map(F.expr, aggregations)).collect()
