"""Self-join hash buckets in bounded-size tiles and group matches into connected components.

An oversized bucket is split into blocks, and each pair of blocks forms one tile. Every pair of rows
in a bucket is compared exactly once, without loading the whole bucket into one task or
materializing the pairs as rows: each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import Lookup

BLOCK_ROWS = 512


def compare_in_tiles(
    entries: DataFrame,
    compare_fn: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply `compare_fn(rows, offsets)` to tiles of entries with `bucket` and `node` columns.

    `rows` contains complete tiles, delimited by consecutive `offsets`. Its `side` column is 0 in a
    single-block tile, and otherwise -1 for the first block's rows and 1 for the second's.

    An optional, mostly null `clique` column marks entries already known to be connected. Blocks of
    a bucket's largest clique are not compared with each other, so its cost is linear in its size.
    """
    in_core = (
        F.col("clique") == F.col("core")
        if "clique" in entries.columns
        else F.lit(False)
    )
    non_core_blocks = F.col("loose_blocks")
    node_hash = F.xxhash64("node")
    core_block = non_core_blocks + F.pmod(node_hash, F.col("blocks") - non_core_blocks)
    num_partners = F.when(in_core, non_core_blocks).otherwise(F.col("blocks"))
    block, partner = F.col("block"), F.col("partner")
    tiled_df = (
        Lookup(_find_oversized_buckets(entries, block_rows), "bucket")
        .join(entries, "left")
        .fillna({"blocks": 1, "loose_blocks": 1})
        .withColumn(
            "block",
            F.when(in_core, core_block).otherwise(F.pmod(node_hash, non_core_blocks)),
        )
        .withColumn(
            "partner",
            F.explode(F.when(num_partners > 0, F.sequence(F.lit(0), num_partners - 1))),
        )
        .select(
            *entries.columns,
            (
                F.least(block, partner) * F.col("blocks") + F.greatest(block, partner)
            ).alias("tile"),
            F.signum(block - partner).cast("byte").alias("side"),
        )
    )

    def compare_partition(batches):
        for rows, offsets in _iter_complete_tiles(batches):
            yield compare_fn(rows, offsets)

    partitioned_df = tiled_df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )
    return partitioned_df.mapInArrow(compare_partition, schema)


def _find_oversized_buckets(entries: DataFrame, block_rows: int) -> DataFrame:
    """Return the buckets larger than `block_rows`, with their block counts.

    `core` is the largest clique. The first `loose_blocks` of the `blocks` hold all other entries.
    """
    if "clique" in entries.columns:
        clique_size = F.when(F.col("clique").isNotNull(), F.col("count")).otherwise(0)
        bucket_sizes = (
            entries.groupBy("bucket", "clique")
            .count()
            .groupBy("bucket")
            .agg(F.sum("count"), F.max(clique_size), F.max_by("clique", clique_size))
        )
    else:
        bucket_sizes = entries.groupBy("bucket").agg(
            F.count("*"), F.lit(0), F.lit(None).cast("int")
        )
    non_core_blocks = F.ceil((F.col("size") - F.col("core_size")) / block_rows)
    total_blocks = non_core_blocks + F.ceil(F.col("core_size") / block_rows)
    return (
        bucket_sizes.toDF("bucket", "size", "core_size", "core")
        .filter(F.col("size") > block_rows)
        .select(
            "bucket",
            "core",
            non_core_blocks.alias("loose_blocks"),
            total_blocks.alias("blocks"),
        )
    )


def _iter_complete_tiles(batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield complete tiles and offsets, buffering each batch's last tile as it may span batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]) for key in ("bucket", "tile")
        ]
        tile_starts = np.flatnonzero(np.append(True, pc.or_(*key_changes)))
        if len(tile_starts) > 1:
            yield rows.slice(0, tile_starts[-1]), tile_starts
        pending = [rows.slice(tile_starts[-1])]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def union_nodes(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of nodes in place in `roots`, a union-find forest with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its connected component, given edges (`node`, `other`).

    `group` is the component's representative node, and `component_id` is its minimum `first_id`.
    """
    labels = connected_components(edges).toDF("node", "group")
    members = nodes.select("node", "first_id").join(labels, "node")
    component_ids = Lookup(
        members.groupBy("group").agg(F.min("first_id").alias("component_id")), "group"
    )
    return (
        nodes.join(component_ids.join(members).drop("first_id"), "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
        .withColumn("component_id", F.coalesce("component_id", "first_id"))
    )
