"""Test the toxicity tagger on held-out documents. The insults used here are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, make_edge_case_rows, prose, read_sample_rows
from tests.support import sort_rows, collect_tuples
from tillhouse.llm.crf import sample_examples
from tillhouse.llm.toxicity import (
    fit_toxicity_tagger,
    is_held_out,
    label_passages,
    score_toxicity,
    toxicity_scores,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def train_tagger(docs_df, labels_df):
    return fit_toxicity_tagger(sample_examples(label_passages(docs_df, labels_df)))


@pytest.fixture(scope="module")
def tagger(spark):
    insults = ["nitwit", "grobla", "dunce", "groblo", "groblix"]
    rows = [
        (
            n,
            f"{prose(n, 30)} {insults[n // 5 % 5] * (n % 5 == 0)} {prose(-n - 999, 30)}",
        )
        for n in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    return train_tagger(documents(spark, rows), labels_df)


def test_held_out_precision_and_recall(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(large_sample_dir, "labels")
    }
    rows = toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    toxic, predicted = np.array(eval_pairs, bool).T
    assert predicted[toxic].mean() >= 0.8
    assert toxic[predicted].mean() >= 0.8


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_df, flipped_df = (
        toxicity_scores(spark, data_dir) for data_dir in (sample_dir, str(tmp_path))
    )
    assert collect_tuples(baseline_df, "doc_id", "score") == collect_tuples(
        flipped_df, "doc_id", "score"
    )


def test_span_offsets_locate_insults_at_end_of_long_text(spark, tagger):
    texts = [f"😀İ {prose(5000, 20_000)} NITWIT, th er grobla!", prose(5001, 20_000)]
    toxic, clean = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), tagger).collect()
    )
    assert [texts[0][span.start : span.end] for span in toxic.spans] == [
        "NITWIT",
        "grobla",
    ]
    assert toxic.score > 0.9 and clean.score < 0.1 and not clean.spans


def test_three_documents_suffice_to_label_inflected_stem_but_not_repeated_word(spark):
    insults = [
        "groblas grobler groblix",
        "groblo groblum grobled",
        "grobly groblat groblen",
    ]
    rows = [
        (n, f"{prose(n, 20)} {words} {'teapot ' * 9}")
        for n, words in enumerate(insults)
    ]
    rows += [(n, prose(n, 30)) for n in range(3, 30)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 3)) for n in range(30)], LABELS_SCHEMA
    )
    passages = label_passages(documents(spark, rows), labels_df).collect()
    labelled = {
        text[start:end] for text, spans in passages for start, end in spans or ()
    }
    assert labelled == set(" ".join(insults).split())


def test_labels_weaker_insult_among_thousands_of_stronger_stems(spark):
    # Each of these words contributes six unique stems.
    strong = [f"g{n:03d}roblix" for n in range(340)]
    weak = "nitwit"
    insults = [strong[n : n + 4] for n in range(0, len(strong), 4)] * 10 + [[weak]] * 9
    doc_words = insults + [["teapot"]] * 2700
    rows = [
        (n, " ".join(f"{n} {word} {n}" for word in words))
        for n, words in enumerate(doc_words)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < len(insults))) for n, _ in rows], LABELS_SCHEMA
    )
    passages = label_passages(documents(spark, rows), labels_df).collect()
    labelled = {
        text[start:end] for text, spans in passages for start, end in spans or ()
    }
    assert labelled == {*strong, weak}


def test_edge_case_rows(odd_docs, tagger):
    actual = collect_tuples(score_toxicity(odd_docs, tagger), "doc_id", "score")
    assert [row[:1] for row in actual] == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(
        score == 0 if doc_id in (1, 2, 3) else score < 0.3 for doc_id, score in actual
    )


def test_uninformative_labels_produce_zero_scores(spark, odd_docs):
    labels = [(1, 1), (2, 0), (4, None), (None, 1), (6, 0), (6, 1), (404, 1)]
    tagger = train_tagger(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert set(collect_tuples(score_toxicity(odd_docs, tagger), "score")) == {(0,)}


def test_empty_input(spark, no_docs):
    assert score_toxicity(
        no_docs, train_tagger(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    ).isEmpty()
