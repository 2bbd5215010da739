"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Texts are read once and never shuffled. Identical fingerprints are collapsed into one node before
keys are generated, so a group of exact duplicates costs the same as a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.buckets import (
    BLOCK_ROWS,
    compare_in_tiles,
    union_nodes,
    with_components,
)
from tillhouse.llm.corpus import read_table, row_key
from tillhouse.llm.golay import MAX_DISTANCE, compute_blocking_keys
from tillhouse.llm.texts import map_texts
from tillhouse.operators.lookup import Lookup
from tillhouse.session import get_shuffle_partitions, written

SHINGLE_WORDS = 3
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Find connected components of documents, linking fingerprints within `max_distance` bits.

    Texts are ASCII-lowercased and split on whitespace. A text shorter than a shingle forms a single
    shingle, and long texts are not truncated. A null or blank text has fingerprint zero and is
    linked like any other. For every row, including duplicates, returns `doc_id`, `fingerprint`,
    `component_id` (the component's smallest id, or null if all its ids are null), `group` (a
    representative fingerprint) and `row_key`. Empty input produces empty output.
    """

    def compute_fingerprints(texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[fingerprint(text, shingle_words) for text in encoded]]

    fingerprints = written(
        map_texts(docs, ["doc_id", row_key()], compute_fingerprints, "node long")
    )
    nodes = written(fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    components = with_components(nodes, link_fingerprints(nodes, max_distance)).drop(
        "first_id"
    )
    return (
        Lookup(components, "node")
        .join(fingerprints)
        .select(
            "doc_id",
            F.col("node").alias("fingerprint"),
            "component_id",
            "group",
            "row_key",
        )
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (`node`, `other`) between the fingerprints in `node`.

    The edges give the same connected components as all pairs within Hamming distance `max_distance`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys cover distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )

    def add_blocking_keys(batches):
        for batch in batches:
            row_indices, keys = compute_blocking_keys(batch["node"].to_numpy())
            yield pa.record_batch(
                {"bucket": keys, "node": batch["node"].take(row_indices)}
            )

    def verify_candidates(
        batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> pa.RecordBatch:
        unique_nodes, node_indices = np.unique(
            batch["node"].to_numpy(), return_inverse=True
        )
        bits = unique_nodes.view(np.uint64)[node_indices]
        roots = np.arange(len(unique_nodes))
        tile_end = np.repeat(tile_bounds[1:], np.diff(tile_bounds))
        left, offset = np.arange(len(batch)), 1
        while len(left := left[left + offset < tile_end[left]]):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            union_nodes(roots, node_indices[matches], node_indices[matches + offset])
            offset += 1
        has_parent = roots != np.arange(len(unique_nodes))
        return pa.record_batch(
            {"node": unique_nodes[has_parent], "other": unique_nodes[roots[has_parent]]}
        )

    # Each fingerprint expands to about 35 keys, so the few small input files give too few tasks.
    repartitioned = nodes.select("node").repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    bucket_entries = repartitioned.mapInArrow(
        add_blocking_keys, "bucket long, node long"
    )
    return compare_in_tiles(
        bucket_entries, verify_candidates, "node long, other long", block_rows
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component id."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", fingerprint_hex, "component_id")
