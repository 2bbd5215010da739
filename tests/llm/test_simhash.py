"""Check SimHash fingerprints, Golay blocking keys and near-duplicate groups against brute force."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.documents import (
    make_edge_case_rows,
    read_sample_rows,
    get_component_min_ids,
    split_words,
)
from tests.support import sort_rows, collect_tuples
from tillhouse.llm import golay
from tillhouse.llm.buckets import compare_in_tiles
from tillhouse.llm.simhash import (
    find_near_duplicates,
    link_fingerprints,
    near_duplicates,
)

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def fingerprint_by_hand(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWER))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(ids, fingerprints, distance=3):
    return get_component_min_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    )


def test_finds_all_codewords_within_four_bits():
    messages = np.arange(1 << 12) << golay.CHECK_BITS
    codewords = messages | golay.compute_syndromes(messages)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(1 << 23, size=500)
    for word, nearby in zip(words, golay.find_nearby_codewords(words)):
        distances = np.bitwise_count(codewords ^ word)
        assert nearby[0] == distances.argmin()
        assert set(nearby) == set(np.flatnonzero(distances <= 4))


@pytest.mark.parametrize(
    "centre", [0, 2**64 - 1, 0x9E3779B97F4A7C15, 0x0123456789ABCDEF]
)
def test_fingerprints_within_three_bits_share_a_blocking_key(centre):
    flips = (bits for count in range(4) for bits in combinations(range(64), count))
    neighbours = np.uint64(
        [centre ^ sum(1 << bit for bit in bits) for bits in flips]
    ).view(np.int64)
    row_indices, keys = golay.compute_blocking_keys(neighbours)
    assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        neighbours
    )


def test_random_fingerprints_rarely_share_blocking_keys():
    _, keys = golay.compute_blocking_keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) - len(set(keys.tolist())) < 100


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    ids = [row["doc_id"] for row in rows]
    fingerprints = [fingerprint_by_hand(r["text"]) for r in rows]
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        reference_simhash_groups(ids, fingerprints),
    )
    assert collect_tuples(near_duplicates(spark, sample_dir)) == sort_rows(expected)


@pytest.mark.parametrize("distance", [1, 3])
def test_hot_buckets_preserve_connected_components(spark, as_if_large, distance):
    rng = np.random.default_rng(2)
    flips = (rng.choice(63, rng.integers(1, 6), replace=False) for _ in range(300))
    fingerprints = sorted(
        {0x5DEECE66D1234567 ^ sum(1 << int(bit) for bit in bits) for bits in flips}
    )
    nodes_df = spark.createDataFrame([(bits,) for bits in fingerprints], "node long")
    edges = set(
        map(
            frozenset,
            collect_tuples(link_fingerprints(nodes_df, distance, block_rows=16)),
        )
    )
    actual = get_component_min_ids(
        fingerprints,
        lambda a, b: frozenset((fingerprints[a], fingerprints[b])) in edges,
    )
    assert actual == reference_simhash_groups(fingerprints, fingerprints, distance)
    assert 1 < len(set(actual)) < len(fingerprints)


def test_hot_bucket_is_split_across_tiles(spark):
    def get_tile_sizes(batch, bounds):
        return batch.from_pydict({"size": np.diff(bounds)})

    entries_df = spark.range(400).selectExpr("id AS node", "7 AS bucket")
    tile_sizes = collect_tuples(
        compare_in_tiles(entries_df, get_tile_sizes, "size long", block_rows=40)
    )
    assert len(tile_sizes) == 10 * 11 / 2
    assert max(tile_sizes)[0] < 130


def test_edge_case_rows(odd_docs):
    ids, texts, *_ = zip(*make_edge_case_rows())
    fingerprints = list(map(fingerprint_by_hand, texts))
    expected = zip(
        ids,
        np.uint64(fingerprints).view(np.int64).tolist(),
        reference_simhash_groups(ids, fingerprints),
    )
    actual = collect_tuples(
        find_near_duplicates(odd_docs), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sort_rows(expected)


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="distances"):
        link_fingerprints(spark.range(1).toDF("node"), 4)
