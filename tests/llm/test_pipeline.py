"""Test the corpus pipeline stages on sample data, edge-case rows and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.documents import documents, prose, read_sample_rows, split_words
from tests.support import get_physical_plan, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)


def collect_doc_ids(df) -> list:
    return [doc_id for (doc_id,) in collect_tuples(df, "doc_id")]


def test_pipeline_end_to_end(spark, sample_dir):
    actual = collect_tuples(
        corpus_pipeline.run(spark, sample_dir), "doc_id", "round_trip"
    )
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    doc_counts = Counter(doc_id for doc_id, _ in actual)
    assert all(round_trip for _, round_trip in actual)
    assert set(doc_counts.values()) == {1, 2}
    assert len({texts[doc_id] for doc_id in doc_counts}) == len(doc_counts)
    deduped_word_count = sum(len(split_words(text)) for text in set(texts.values()))
    mixed_word_count = sum(len(split_words(texts[doc_id])) for doc_id, _ in actual)
    assert 1.35 < mixed_word_count / deduped_word_count < 1.55


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, None, 4, 6, 6, 6, 7, 9]),
        ("exact_dedup", [None, -8, 1, 3, 4, 5, 6, 6, 9]),
        ("simhash_near_dedup", [None, -8, 1, 4, 5, 6, 6, 9]),
    ],
)
def test_filter_stages_on_edge_case_rows(spark, odd_docs, sample_dir, name, kept):
    result_df = STAGES[name](spark, odd_docs, sample_dir)
    assert result_df.dtypes == odd_docs.dtypes
    assert collect_doc_ids(result_df) == kept


def test_mixing_stage_on_edge_case_rows(spark, odd_docs, sample_dir):
    result_df = STAGES["source_mixing"](spark, odd_docs, sample_dir)
    doc_counts = Counter(collect_doc_ids(result_df))
    assert result_df.dtypes == odd_docs.dtypes
    assert [doc_counts[doc_id] for doc_id in (1, 2, 3, 4, 6, 7, None)] == [
        0,
        0,
        0,
        1,
        6,
        2,
        4,
    ]


def test_drops_near_duplicate_and_corrects_language_label(spark, sample_dir):
    text = prose(0, 3000)
    docs = documents(
        spark, [(1, text + " an", "fr"), (2, text, "en"), (3, prose(1, 3000), None)]
    )
    assert collect_doc_ids(STAGES["simhash_near_dedup"](spark, docs, sample_dir)) == [
        1,
        3,
    ]
    assert (
        collect_tuples(STAGES["language_id"](spark, docs, sample_dir), "lang")
        == [("en",)] * 3
    )


def test_language_stage_does_not_shuffle_text(spark, odd_docs, sample_dir):
    assert ") Exchange" not in get_physical_plan(
        STAGES["language_id"](spark, odd_docs, sample_dir)
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_preserves_nested_columns_and_invalid_utf8_bytes(
    spark, sample_dir, as_if_large, name
):
    # The invalid byte is injected deliberately.
    column_exprs = {
        "text": F.expr("text || string(X'FF')"),
        "tags": F.expr("map('a', array(1, NULL))"),
    }
    docs = documents(spark, [(1, prose(1, 50), "en", "web")]).withColumns(column_exprs)
    projection = F.hex("text"), F.to_json("tags")
    assert set(
        collect_tuples(STAGES[name](spark, docs, sample_dir), *projection)
    ) == set(collect_tuples(docs, *projection))


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
