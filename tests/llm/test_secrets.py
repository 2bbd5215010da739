"""Test that regex spans are exact and the tagger finds what they miss. All credentials are fake."""

import hashlib
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pyspark
import pytest

from tests.llm.documents import documents, make_edge_case_rows, prose, read_sample_rows
from tests.support import sort_rows, collect_tuples
from tillhouse.llm.secret_examples import generate_synthetic_examples
from tillhouse.llm.secrets import (
    fit_secret_tagger,
    scan_secrets,
    secret_findings,
    predict_secret_spans,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def tagger():
    return fit_secret_tagger()


def reference_pattern_spans(text: str) -> list[tuple]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) > 5]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 19
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, tagger, texts) -> list[list[tuple]]:
    rows = sorted(
        scan_secrets(documents(spark, list(enumerate(texts))), tagger).collect()
    )
    return [list(map(tuple, row.spans)) for row in rows]


def test_job_reports_all_pattern_spans_with_few_false_positives(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    rows = secret_findings(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_pattern_spans(texts[row.doc_id])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        kinds = [kind for kind, *_ in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert sum(row.n_added > 0 for row in rows) <= len(rows) / 200
    confirmed = [row.n_tagged > 0 for row in rows if row.n_assign or row.n_access]
    assert sum(confirmed) >= 0.95 * len(confirmed) > 0


def test_pattern_boundary_cases(spark, tagger):
    texts = [
        "😀é TOKEN = '" + "ab12" * 6 + "' ApiKey:short passwd=secret=abcdef",
        "toKen=abcdefgh ſecret=abcdefgh password\t=abcdefgh token=abc token=abcdef",
        "AKIA" + "7" * 15 + " xAKIA" + "7" * 30 + " " + "f" * 23,
    ]
    for text, spans in zip(texts, collect_secret_spans(spark, tagger, texts)):
        assert [
            span for span in spans if span[0] != "tagged"
        ] == reference_pattern_spans(text)


def test_assignment_span_covers_key_and_value(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("token=abcdef", (1, 0, 0), "assign:0:12"),
        ("😀é PassWord': 'hunter42'", (1, 0, 0), "assign:3:23"),
        ("api_key = " + "0f" * 12, (1, 0, 1), "assign:0:34,hex:10:34"),
        ("secret:AKIA" + "7" * 16, (1, 1, 0), "assign:0:27,access:7:27"),
        ("0" * 23 + "apikey=abcdef", (1, 0, 1), "hex:0:24,assign:23:36"),
        ("password = abcde", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    table = pa.table(
        {"doc_id": range(len(cases)), "text": [text for text, *_ in cases]}
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    for row, (_, expected_counts, expected_spans) in zip(rows, cases, strict=True):
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("tagged"))
            == expected_spans
        )
        assert (row.n_assign, row.n_access, row.n_hex) == expected_counts
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_tagger_detects_secrets_missed_by_patterns(spark, tagger):
    cases = [
        ("clone it with {} today", "ghp_u8Jq2LxV0aZr5TmB7nYc4KdE9sWf1HgP3oXi"),
        ("DATABASE=postgres://admin:{}@db.example/shop", "Tr0ub4dor3x"),
        ("Authorization: Bearer {}\n", "Zk3Lq9Xw7Rt2Vb8Nm4Hs6Jd1Fg5Yp0Ca"),
        (prose(1, 20_000) + " my password is {} now", "hunter42"),
    ]
    texts = [template.format(secret) for template, secret in cases]
    for text, (_, secret), spans in zip(
        texts, cases, collect_secret_spans(spark, tagger, texts)
    ):
        assert [(kind, text[start:end]) for kind, start, end in spans] == [
            ("tagged", secret)
        ]


def test_held_out_accuracy(tagger):
    texts, spans = zip(*generate_synthetic_examples(1000, seed=99))
    correct = [
        actual == expected
        for actual, expected in zip(
            predict_secret_spans(pa.array(texts), tagger), spans
        )
    ]
    assert sum(correct[::2]) >= 490 and sum(correct[1::2]) >= 475


def test_few_false_positives_and_high_recall_on_real_source_code(tagger):
    files = sorted(Path(pyspark.__file__).parent.glob("*/*.py"))
    sources = [file.read_text("utf-8") for file in files]
    false_positives = sum(
        len(predict_secret_spans(pa.array([source]), tagger)[0]) for source in sources
    )
    assert false_positives <= sum(map(len, sources)) / 200_000

    lines = "".join(sources).splitlines(keepends=True)
    true_positives = 0
    for i, (snippet, spans) in enumerate(
        generate_synthetic_examples(400, seed=98)[1::2]
    ):
        context = "".join(lines[500 * i :][:20])
        (predicted_spans,) = predict_secret_spans(
            pa.array([f"{context}{snippet}\n{context}"]), tagger
        )
        true_positives += (
            tuple(len(context) + offset for offset in spans[0]) in predicted_spans
        )
    assert true_positives >= 185


def test_edge_case_rows(odd_docs, tagger):
    expected = sort_rows((row[0], [], []) for row in make_edge_case_rows())
    assert collect_tuples(scan_secrets(odd_docs, tagger)) == expected


def test_empty_input(no_docs, tagger):
    assert scan_secrets(no_docs, tagger).isEmpty()
