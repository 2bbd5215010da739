"""Test language ID: text-only accuracy on held-out data and the effect of each extra signal."""

from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, make_edge_case_rows, prose, read_sample_rows
from tests.support import sort_rows, get_physical_plan, collect_tuples
from tillhouse.llm.corpus import read_table
from tillhouse.llm.language import (
    _sample_by_language,
    corpus_languages,
    extract_document_evidence,
    fit_language_model,
    identify_languages,
    extract_page_evidence,
)
from tillhouse.llm.stages import filter_known_languages

EVIDENCE_SCHEMA = "key string, text string, declared string, host string"
# Two synthetic languages that share the word "taxi".
SYLLABLES = {"de": "sch ung keit ach ü", "fr": "eau oi é ment que"}


def make_language_text(language: str, seed: int = 0) -> str:
    return prose(seed, 60, SYLLABLES[language]) + " taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_language_text(lang, n), lang)
        for n, lang in enumerate(["de", "fr"] * 20)
    ]
    return fit_language_model(documents(spark, rows))


def test_text_only_held_out_accuracy(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    model = fit_language_model(docs.filter("doc_id % 2 = 0"), most_documents=300)
    held_out_df = extract_document_evidence(
        docs.filter("doc_id % 2 = 1"), F.col("lang")
    )
    predictions_df = identify_languages(
        held_out_df.withColumn("declared", F.lit("")), model
    )
    assert (
        np.mean([a == b for a, b in collect_tuples(predictions_df, "key", "language")])
        >= 0.98
    )


def test_keeps_languages_too_rare_for_uniform_sampling(spark):
    rows = [(n, make_language_text("de", n), "de") for n in range(2000)]
    rows += [(n, make_language_text("fr", n), "fr") for n in (5000, 5001)]
    rows += [(None, prose(0, 60, "ов ни ка ст ра"), "ru")]
    docs = documents(spark, rows)
    filtered_df = filter_known_languages(
        docs, fit_language_model(docs, most_documents=20)
    )
    assert collect_tuples(filtered_df.groupBy("lang").count()) == [
        ("de", 2000),
        ("fr", 2),
        ("ru", 1),
    ]


def test_learns_hundreds_of_languages(spark):
    tags = ["".join(letters) for letters in product(ascii_lowercase, repeat=2)][:300]
    docs = documents(
        spark, [(n, chr(0x4E00 + n) * 30, tag) for n, tag in enumerate(tags)]
    )
    filtered_df = filter_known_languages(docs, fit_language_model(docs))
    assert collect_tuples(filtered_df, "doc_id", "lang") == list(enumerate(tags))


def test_sample_budget_is_split_across_languages(spark):
    doc_counts = {"de": 900, "en": 300, "fr": 4}
    tags = [tag for tag, count in doc_counts.items() for _ in range(count)]
    docs = documents(spark, [(n, "taxi", tag) for n, tag in enumerate(tags)])
    sample_df = _sample_by_language(docs, doc_counts, 50)
    assert collect_tuples(sample_df.groupBy("lang").count()) == [
        ("de", 23),
        ("en", 23),
        ("fr", 4),
    ]


def test_job_covers_documents_and_pages(spark, sample_dir):
    expected = {
        (row["doc_id"], None): row["lang"] for row in read_sample_rows(sample_dir)
    }
    for page in read_sample_rows(sample_dir, "pages"):
        expected[None, page["page_id"]] = page["url"].split("/")[3]
    actual = {
        row[:2]: row.language for row in corpus_languages(spark, sample_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert (
        np.mean([actual[key] == language for key, language in expected.items()]) >= 0.98
    )


def test_each_evidence_type_resolves_ambiguous_text(spark, model, as_if_large):
    rows = []
    for lang, other_lang, domain in [
        ("de", "fr", "eins.example"),
        ("fr", "de", "deux.example"),
    ]:
        misleading_host = {"de": "elsewhere.mc", "fr": "elsewhere.at"}[lang]
        rows += [
            (f"{lang} text", make_language_text(lang, n), None, f"www.{domain}")
            for n in range(30)
        ]
        rows += [
            (f"{lang} by host", "taxi", None, f"WWW.{domain}."),
            (f"{lang} by domain", "taxi", None, f"new.{domain}"),
            (f"{lang} by suffix", "taxi", None, f"alone.{lang}"),
            (f"{lang} by declaration", "taxi", f"{lang.upper()}-CH", None),
            (
                f"{lang} against all hints",
                make_language_text(lang),
                other_lang,
                misleading_host,
            ),
        ]
    rows += [("und script", "это совсем другой язык и другое письмо", "de", None)]
    actual = collect_tuples(
        identify_languages(spark.createDataFrame(rows, EVIDENCE_SCHEMA), model)
    )
    assert len(actual) == len(rows)
    assert [key for key, language, *_ in actual if not key.startswith(language)] == []
    assert min(confidence for _, _, confidence, _ in actual) > 0.7


def test_text_is_excluded_from_its_own_prior(spark, model):
    single_row_df = spark.createDataFrame(
        [("a", "taxi", "fr", "a.example")], EVIDENCE_SCHEMA
    )
    odds = np.exp(
        model.score(single_row_df.toArrow()["text"].combine_chunks())[1][0]
    ) * [1, 1, 30]
    prediction = identify_languages(single_row_df, model).first()
    assert prediction.confidence == pytest.approx(odds[2] / odds.sum())


def test_filtering_predictions_does_not_recompute_evidence_fusion(spark, model):
    predictions_df = identify_languages(
        spark.createDataFrame([("a", "taxi", "", "")], EVIDENCE_SCHEMA), model
    )
    filtered_df = predictions_df.filter("language = 'de' AND confidence > 0.5")
    assert (
        get_physical_plan(filtered_df).count("EXP(")
        == get_physical_plan(predictions_df).count("EXP(")
        <= 4
    )


def test_extracts_page_evidence(spark):
    pages = [
        (
            "a",
            "https://u:p@Shop.example.de:8080/x",
            "<html class=a LANG='de-AT'><p>ja&amp;nein",
        ),
        (
            "b",
            "example.fr/a",
            '<meta http-equiv="Content-Language" content="fr"><!-- x -->oui',
        ),
        ("c", "::", '<script>var t="</p>"</script>text<style>never closed'),
        ("d", None, None),
    ]
    pages = spark.createDataFrame(pages, "page_id string, url string, html string")
    actual = collect_tuples(extract_page_evidence(pages, F.col("page_id")))
    assert [((text or "").split(), *rest) for _, text, *rest in actual] == [
        (["ja", "nein"], "de", "Shop.example.de"),
        (["oui"], "fr", "example.fr"),
        (["text"], None, ""),
        ([], None, None),
    ]


def test_edge_case_rows(odd_docs):
    evidence_df = extract_document_evidence(odd_docs, F.col("doc_id"))
    actual = collect_tuples(
        identify_languages(evidence_df, fit_language_model(odd_docs))
    )
    assert [row[:1] for row in actual] == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert {row[1:] for row in actual if row[0] in (1, 2, 3)} == {("und", 0, "und")}
    assert {row[1] for row in actual if row[0] in (4, 6, 7)} == {"en"}


def test_empty_input_and_empty_model(no_docs, odd_docs):
    model = fit_language_model(no_docs)
    assert identify_languages(extract_document_evidence(no_docs), model).isEmpty()
    predictions_df = identify_languages(extract_document_evidence(odd_docs), model)
    assert set(collect_tuples(predictions_df, "language")) == {("und",)}
