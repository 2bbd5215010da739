"""Test embedding similarity links and components against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.documents import get_component_min_ids
from tests.support import sort_rows, collect_tuples
from tillhouse.llm.buckets import compare_in_tiles
from tillhouse.llm.embedding_dedup import (
    embedding_duplicates,
    find_similar_vectors,
    choose_lsh_params,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(rng, vector: np.ndarray, cosine: float) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_cliques_duplicates_and_chains_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((100, 32)))
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.995) for _ in range(90)] + [
        vectors[0]
    ] * 60
    for _ in range(20):
        vectors.append(
            make_vector_at_cosine(
                rng, vectors[-1] if len(vectors) > 250 else vectors[1], 0.96
            )
        )
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.96) for _ in range(60)]
    labels = np.arange(len(vectors)) % 50 == 49
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = get_component_min_ids(ids, lambda i, j: adjacency[i, j])
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        components,
        np.equal(ids, components).tolist(),
    )

    vectors_df = spark.createDataFrame(
        zip(ids, np.array(vectors).tolist(), map(int, labels)), SCHEMA
    )
    assert collect_tuples(
        find_similar_vectors(vectors_df, 0.93, 1e-6, block_rows=16)
    ) == sort_rows(expected)


def test_clique_is_compared_only_with_non_members_in_its_bucket(spark):
    def get_tile_sizes(batch, bounds):
        return batch.from_pydict({"size": np.diff(bounds)})

    columns = "id AS node", "id div 2000 AS bucket", "if(id < 10, NULL, 1) AS clique"
    entries_df = spark.range(4000).selectExpr(*columns)
    sizes = [
        size
        for (size,) in collect_tuples(
            compare_in_tiles(entries_df, get_tile_sizes, "size long", 100)
        )
    ]
    assert (len(sizes), sum(sizes)) == (21, 1990 + 21 * 10)


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(1), []
    for i, vector in enumerate(rng.standard_normal((1000, 64))):
        neighbor = make_vector_at_cosine(rng, vector, 0.9301 if i < 500 else 0.9299)
        rows += [(2 * i, vector.tolist(), 0), (2 * i + 1, neighbor.tolist(), 0)]
    actual = collect_tuples(
        find_similar_vectors(spark.createDataFrame(rows, SCHEMA)), "vec_id", "n_links"
    )
    assert sum(n_links for _, n_links in actual[:1000]) >= 990
    assert not any(n_links for _, n_links in actual[1000:])


@pytest.mark.parametrize("vectors", [0, 10**4, 10**10])
def test_lsh_params_meet_recall_target_at_every_scale(vectors):
    num_tables, num_bits = choose_lsh_params(vectors, 0.93, 0.001)
    assert (1 - (1 - math.acos(0.93) / math.pi) ** num_bits) ** num_tables <= 0.001
    assert vectors / 2**num_bits <= 64


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(23, [1.0, 2.0], 2), (None, [1.0, 2.0], 1)]
    duplicates = [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1)]
    vectors_df = spark.createDataFrame(rows + duplicates, SCHEMA).selectExpr(
        "*", "1 digest", "1 node"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    assert collect_tuples(find_similar_vectors(vectors_df)) == sort_rows(expected)


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = embedding_duplicates(spark, str(tmp_path))
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert result_df.isEmpty()
