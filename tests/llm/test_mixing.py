"""Test source mixing: per-source targets, proportional scheduling and block packing."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import sort_rows, collect_tuples
from tillhouse.llm.mixing import mix_sources, schedule_blocks, source_mix


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(actual, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets, actual = reference_targets(sizes), actual.collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    ]
    assert sort_rows((r.doc_id, r["size"], r.source_size) for r in actual) == sort_rows(
        expected
    )
    for row in actual:
        assert row.target == pytest.approx(targets[row.source])
        full_epochs = row.target // max(row.source_size, 1)
        assert (
            full_epochs * row["size"]
            <= row.taken
            <= min(full_epochs + 1, 2) * row["size"]
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_job_meets_every_target(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows(sample_dir)
    ]
    assert_meets_targets(source_mix(spark, sample_dir), rows)


def test_edge_case_rows(odd_docs, as_if_large):
    rows = [(doc_id, text, source) for doc_id, text, _, source in make_edge_case_rows()]
    assert_meets_targets(mix_sources(odd_docs).documents, rows)


def test_empty_input(no_docs):
    assert all(df.isEmpty() for df in mix_sources(no_docs))


def test_handles_thousands_of_sources_with_hot_key(spark, as_if_large):
    sources = [f"{'aZé😀～'[n % 5]}{n}" if n % 3 else "hot" for n in range(4500)]
    rows = [(n, "on " * (n * 7 % 11), source) for n, source in enumerate(sources)]
    docs = documents(
        spark, [(doc_id, text, "en", source) for doc_id, text, source in rows]
    )
    assert_meets_targets(mix_sources(docs, block_words=4).documents, rows)


def test_unweighted_sources_get_zero_target_despite_unused_budget(spark):
    docs = documents(
        spark, [(n, prose(n, 10), "en", source) for n, source in enumerate("ab")]
    )
    actual = collect_tuples(
        mix_sources(docs, {"a": 1}, budget=5).documents, "source", "target", "taken"
    )
    assert actual == [("a", 20, 20), ("b", 0, 0)]


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": -1}])
def test_rejects_empty_or_negative_weights(no_docs, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(no_docs, weights)


def test_every_schedule_prefix_is_proportional(spark):
    block_counts = [5000, 0, 1999, 1, 3000]
    block_counts_df = spark.createDataFrame(
        list(enumerate(block_counts)), "source_no long, blocks long"
    )
    schedule = collect_tuples(
        schedule_blocks(block_counts_df), "slot", "source_no", "block"
    )
    slots, sources, ranks = np.array(schedule).T
    assert slots.tolist() == list(range(10_000))
    for source, count in enumerate(block_counts):
        assert ranks[sources == source].tolist() == list(range(count))
        assert (
            np.abs(np.cumsum(sources == source) - (slots + 1) * count / 10_000).max()
            < 5
        )


def test_packs_fixed_size_blocks_regardless_of_input_order(spark):
    rows = [(n, prose(n, 1 + n * 7 % 90), "en", "abbb"[n % 4]) for n in range(120)]
    forward_df, reversed_df = (
        mix_sources(
            documents(spark, input_rows), {"a": 1, "b": 1}, 0.8, block_words=32
        ).pieces
        for input_rows in (rows, rows[::-1])
    )
    pieces = sorted(forward_df.collect())
    assert pieces == sorted(reversed_df.collect())
    slot_offsets = defaultdict(int)
    doc_offsets = defaultdict(int)
    for piece in pieces:
        assert piece.slot_offset == slot_offsets[piece.slot]
        assert (
            piece.first_word
            == doc_offsets[piece.doc_id, piece.epoch]
            <= piece["size"] - piece.words
        )
        slot_offsets[piece.slot] += piece.words
        doc_offsets[piece.doc_id, piece.epoch] += piece.words
    assert list(slot_offsets) == list(range(len(slot_offsets)))
    assert sum(num_words != 32 for num_words in slot_offsets.values()) <= 2
