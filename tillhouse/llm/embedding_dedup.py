"""Near-duplicate vector detection using random-hyperplane LSH and connected components.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002).
Identical vectors are first collapsed into one weighted node, and candidate pairs are verified by
exact cosine similarity. A pair is counted only in the first hash table in which it collides, so
links are counted locally and the list of pairs is never shuffled.

A large cluster of near-duplicates would still need a quadratic number of comparisons. However, by
the triangle inequality, all vectors within half the threshold angle of a pivot form a clique. Links
inside a clique are derived from its size, and its members are compared only with non-members.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.buckets import (
    BLOCK_ROWS,
    compare_in_tiles,
    union_nodes,
    with_components,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.texts import build_list_array
from tillhouse.operators.lookup import Lookup
from tillhouse.session import written

MIN_COSINE = 0.93
MISS_PROBABILITY = 0.001
_MIN_BITS = 8
_VECTORS_PER_BUCKET = 64
_PIVOT_SAMPLE_SIZE = 2048


def choose_lsh_params(
    num_vectors: int, min_cosine: float, miss_probability: float
) -> tuple[int, int]:
    """Choose the table count and bits per table to keep buckets small and meet the miss rate."""
    num_bits = max(_MIN_BITS, (num_vectors // _VECTORS_PER_BUCKET).bit_length())
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** num_bits
    num_tables = (
        math.log(miss_probability) / math.log1p(-collision_prob)
        if collision_prob < 1
        else 1
    )
    return math.ceil(num_tables), num_bits


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_probability: float = MISS_PROBABILITY,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `min_cosine`.

    There are no false positives. Regardless of table size, a pair exactly at the threshold is
    missed with probability at most `miss_probability`, and more similar pairs far less often.

    Returns one row per input row with `vec_id`, `n_links` (number of other rows linked directly),
    `component_id` (smallest id in the connected component) and `kept` (whether that id is the row's
    own). A row has no links if its id or label is null, or if its vector is null, empty, all zeros,
    or contains a null or non-finite value. Vectors of different dimensions are never linked.
    Duplicate rows count as separate vectors and get the same result. Empty input gives empty output.
    """
    rows = _with_space_and_digest(vectors)
    distinct_vectors = (
        rows.filter(F.col("space").isNotNull())
        .groupBy("digest", "space")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("embedding"),
        )
    )
    clique_id = _build_clique_finder(rows, min_cosine, block_rows)("space", "embedding")
    indexed_vectors = distinct_vectors.withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes = written(indexed_vectors.withColumn("clique", clique_id))
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    entries = _build_bucket_entries(
        nodes, *choose_lsh_params(max_space_size, min_cosine, miss_probability), seed
    )
    verify = partial(_verify_candidates, min_cosine=min_cosine)
    schema = "node long, other long, links long"
    matches = written(compare_in_tiles(entries, verify, schema, block_rows))

    # Small enough to broadcast: at most one row per sampled vector.
    cliques = nodes.groupBy("clique").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("size")
    )
    nodes = nodes.join(F.broadcast(cliques), "clique", "left")
    edges = matches.select("node", "other").union(nodes.select("node", "hub").dropna())
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("size", "copies") - 1 + F.coalesce("links", F.lit(0))
    node_results = (
        with_components(nodes, edges)
        .join(link_counts, "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )
    component_id = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return (
        Lookup(node_results, "digest")
        .join(rows.select("vec_id", "digest"), "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _with_space_and_digest(vectors: DataFrame) -> DataFrame:
    """Add `space` (dimension and label) and `digest` (deduplication key), null for invalid rows."""
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    space = F.when(is_valid, F.concat_ws(":", F.size("embedding"), "label"))
    digest = F.sha2(F.concat("space", F.to_json("embedding")), 256)
    return vectors.select("vec_id", "embedding", space.alias("space")).withColumn(
        "digest", digest
    )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two to avoid overflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _units(embeddings: pa.ListArray) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_clique_finder(
    rows: DataFrame, min_cosine: float, block_rows: int
) -> Callable:
    """Build a UDF that maps (space, embedding) to a clique id, for cliques larger than a block.

    Pivots are chosen from a sample, which affects only how many comparisons are saved.
    """
    min_pivot_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    fraction = min(1.0, _PIVOT_SAMPLE_SIZE / max(rows.count(), 1))
    sample = (
        rows.sample(fraction, seed=0).select("space", "embedding").dropna().toArrow()
    )
    min_clique_size = max(2, block_rows * fraction)
    pivots = {}
    for space in sample["space"].unique().to_pylist():
        unit_vectors = _units(
            sample.filter(pc.field("space") == space)["embedding"].combine_chunks()
        )
        adjacency = unit_vectors @ unit_vectors.T >= min_pivot_cosine
        while (sizes := adjacency.sum(axis=1)).max() >= min_clique_size:
            pivots.setdefault(space, []).append(unit_vectors[sizes.argmax()])
            adjacency = adjacency[:, ~adjacency[sizes.argmax()]]

    @F.arrow_udf("int")
    def assign_clique(spaces: pa.Array, embeddings: pa.Array) -> pa.Array:
        clique_ids = np.full(len(spaces), -1, np.int32)
        offset = 0
        for space, space_pivots in pivots.items():
            if (in_space := np.asarray(pc.equal(spaces, space))).any():
                is_near = (
                    _units(embeddings.filter(in_space)) @ np.transpose(space_pivots)
                    >= min_pivot_cosine
                )
                clique_ids[in_space] = np.where(
                    is_near.any(axis=1), offset + is_near.argmax(axis=1), -1
                )
            offset += len(space_pivots)
        return pa.array(clique_ids, mask=clique_ids < 0)

    return assign_clique


def _build_bucket_entries(
    nodes: DataFrame, num_tables: int, num_bits: int, seed: int
) -> DataFrame:
    """Return one row per node and hash table, with its bucket and `earlier` tables' signatures."""

    @F.arrow_udf("array<long>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        signatures = np.empty((len(embeddings), num_tables), np.int64)
        for dim in np.unique(dims):
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (dim, num_tables * num_bits)
            )
            signs = _to_scaled_matrix(embeddings.filter(dims == dim)) @ hyperplanes > 0
            signatures[dims == dim] = signs.reshape(-1, num_tables, num_bits) @ (
                1 << np.arange(num_bits)
            )
        return build_list_array(
            np.arange(len(signatures) + 1) * num_tables, signatures.ravel()
        )

    bucket = F.concat_ws(":", "signature", "table", "space")
    return (
        nodes.withColumn("signatures", compute_signatures("embedding"))
        .select("*", F.posexplode_outer("signatures").alias("table", "signature"))
        .select(
            bucket.alias("bucket"),
            "node",
            "copies",
            "clique",
            "embedding",
            F.slice("signatures", 1, F.col("table")).alias("earlier"),
        )
    )


def _verify_candidates(
    rows: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> pa.RecordBatch:
    """Return the copy-weighted link count and union-find root of each row that has new links."""
    nodes, copies, sides = (
        rows[name].to_numpy() for name in ("node", "copies", "side")
    )
    clique_ids = rows["clique"].to_numpy(zero_copy_only=False)
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for tile in np.flatnonzero(np.diff(bounds) > 1):
        span = slice(bounds[tile], bounds[tile + 1])
        left, right = _find_similar_pairs(
            _to_scaled_matrix(rows["embedding"][span]), sides[span], min_cosine
        )
        if not len(left):
            continue
        tile_size = span.stop - span.start
        earlier_signatures = (
            rows["earlier"][span].flatten().to_numpy().reshape(tile_size, -1).T
        )
        # A null clique id is NaN here, so two rows without a clique never compare equal.
        for signature in (clique_ids[span], *earlier_signatures):
            is_new = signature[left] != signature[right]
            left, right = left[is_new], right[is_new]
        np.add.at(link_counts[span], left, copies[span][right])
        np.add.at(link_counts[span], right, copies[span][left])
        parents = np.arange(tile_size)
        union_nodes(parents, left, right)
        roots[span] = span.start + parents
    return pa.record_batch(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_similar_pairs(matrix: np.ndarray, sides: np.ndarray, min_cosine: float):
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.flatnonzero(sides >= 0)
    norms = np.linalg.norm(matrix, axis=1)
    cosines = (
        matrix[left_rows]
        @ matrix[right_rows].T
        / np.outer(norms[left_rows], norms[right_rows])
    )
    is_similar = cosines >= min_cosine
    left, right = np.nonzero(is_similar if sides[0] else np.triu(is_similar, 1))
    return left_rows[left], right_rows[right]


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the canonical id of its cluster."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))
