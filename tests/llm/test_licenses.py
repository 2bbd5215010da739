"""Test license matching against a reference Dice coefficient computed without pruning."""

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyspark
import pytest

from tests.llm.documents import documents, make_edge_case_rows, prose, read_sample_rows
from tests.support import sort_rows, collect_tuples
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import (
    MIN_DICE,
    LicenseMatcher,
    license_findings,
    scan_licenses,
)

NOTICES = {
    "MIT License": "MIT",
    "Apache License": "Apache-2.0",
    "General Public License, version 3": "GPL-3.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def reference_dice_score(*texts: str) -> float:
    bigrams_a, bigrams_b = (
        Counter(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in texts
    )
    return 2 * (bigrams_a & bigrams_b).total() / (bigrams_a.total() + bigrams_b.total())


def matches(*texts: str) -> list[list[tuple]]:
    return LicenseMatcher(TEMPLATES, MIN_DICE).matches(pa.array(texts))


def test_detects_every_template_as_comment_in_long_file():
    comments = [
        textwrap.indent(textwrap.fill(text.upper(), 60), " * ") for _, text in TEMPLATES
    ]
    actual = matches(
        *(f"{prose(0, 2000)}\n{comment}\n{prose(1, 50)}" for comment in comments)
    )
    assert [[match[2:] for match in doc_matches] for doc_matches in actual] == [
        [(name, 1)] for name, _ in TEMPLATES
    ]


def test_pruning_preserves_matches_and_exact_scores():
    rng, texts = random.Random(0), []
    for _, template in TEMPLATES[:20] * 5:
        noise_rate = rng.uniform(0, 0.2)
        sampled_words = [word for word in template.split() if rng.random() > noise_rate]
        texts.append(
            " ".join(
                "other" if rng.random() < noise_rate / 2 else word
                for word in sampled_words
            )
        )
    num_matched = 0
    for text, doc_matches in zip(texts, matches(*texts)):
        if (
            max(reference_dice_score(text, template) for _, template in TEMPLATES)
            >= MIN_DICE
        ):
            assert doc_matches
            num_matched += 1
        for start, end, name, dice in doc_matches:
            scores = [
                reference_dice_score(text[start:end], t)
                for license_id, t in TEMPLATES
                if license_id == name
            ]
            assert MIN_DICE <= dice == pytest.approx(max(scores))
    assert 20 < num_matched < 90


def match_concatenated_licenses(
    license_texts: list[str], separator: str
) -> list[tuple]:
    """Concatenate line-wrapped licenses and return (license, Dice score, words) for each match."""
    text = "".join(
        f"{separator}\n{textwrap.fill(license_text, 70)}\n"
        for license_text in license_texts
    )
    return [
        (*rest, re.findall(r"\w+", text[start:end]))
        for start, end, *rest in matches(text)[0]
    ]


# The copyright line is synthetic test data.
@pytest.mark.parametrize(
    "parting", ["", "The", "Copyright (c) 2020 The Example Authors"]
)
@pytest.mark.parametrize(
    "names",
    [
        *(
            [name] * copies
            for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
            for copies in (2, 3)
        ),
        ["BSD-2-Clause", "BSD-3-Clause", "BSD-2-Clause", "MIT", "ISC", "MIT"],
    ],
)
def test_detects_all_consecutive_licenses(names, parting):
    license_texts = [dict(reversed(TEMPLATES))[name] for name in names]
    expected = [
        (name, 1, re.findall(r"\w+", text)) for name, text in zip(names, license_texts)
    ]
    assert match_concatenated_licenses(license_texts, parting) == expected


def test_concatenating_modified_licenses_preserves_matches():
    # The edits are synthetic. The best-scoring single span straddles the first two copies.
    words = dict(reversed(TEMPLATES))["MIT"].split()
    variants = [
        [*words[:10], *["other"] * 8, *words[18:]],
        [*words[:140], *["other"] * 8, *words[148:]],
        [*words[:80], *["other"] * 60, *words[80:]],
        [*words[:30], *words[70:]],
    ]
    license_texts = [" ".join(variant) for variant in variants]
    individual_matches = [
        match
        for text in license_texts
        for match in match_concatenated_licenses([text], "")
    ]
    assert len(individual_matches) == 4
    assert match_concatenated_licenses(license_texts, "") == individual_matches


def test_detects_multiple_notices_and_ignores_near_misses():
    text = "😀 Released under the MIT Licence.\nAll rights reserved."
    notices, *near_misses = matches(
        text, "released under the", "mit license", "all rights\n", "reserved"
    )
    assert [text[start:end] for start, end, *_ in notices] == [
        text[2:32],
        "All rights reserved",
    ]
    assert near_misses == [[]] * 4


def test_license_takes_precedence_over_all_rights_reserved(spark):
    license_text = dict(reversed(TEMPLATES))["BSD-3-Clause"].replace(
        "the copyright holder", "Example"
    )
    docs = documents(
        spark, [(1, f"Copyright (c) Example. All rights reserved.\n\n{license_text}")]
    )
    actual = scan_licenses(docs).first()
    assert (actual.license, len(actual.matches)) == ("BSD-3-Clause", 2)
    assert MIN_DICE < actual.dice < 1


def test_spdx_tag_matches_only_known_licenses():
    names = "MIT", "GPL-2.0-or-later", "LGPL-2.1-only", "BSD-4-Clause", "WTFPL"
    actual = matches(*(f"// SPDX-License-Identifier: {name}\nint x;" for name in names))
    expected = [["MIT"], ["GPL-2.0"], ["LGPL-2.1"], [], []]
    assert [[match[2] for match in doc_matches] for doc_matches in actual] == expected


def test_detects_license_headers_in_real_source_files():
    files = sorted(Path(pyspark.__file__).parent.glob("sql/*.py"))
    actual = matches(*(file.read_text("utf-8") for file in files))
    assert {tuple(match[2] for match in doc_matches) for doc_matches in actual} == {
        ("Apache-2.0",)
    }


def test_job_finds_sample_notices_without_false_positives(spark, sample_dir):
    rows = license_findings(spark, sample_dir).collect()
    assert {row.doc_id: {match.license for match in row.matches} for row in rows} == {
        row["doc_id"]: {
            name for notice, name in NOTICES.items() if notice in row["text"]
        }
        for row in read_sample_rows(sample_dir)
    }


def test_distinguishes_long_custom_licenses_alongside_builtin_templates(
    spark, tmp_path
):
    # Two versions of a synthetic license.
    versions = [f"{prose(1, 5000)}\n{prose(seed, 300)}" for seed in (2, 3)]
    (tmp_path / "texts").mkdir()
    for name, license_text in zip(["Long-1.0.txt", "Long-1.1"], versions):
        (tmp_path / "texts" / name).write_text(license_text)
    texts = [
        *(f"Preface\n{license_text[500:]}\nIndex" for license_text in versions),
        "All rights reserved",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_tuples(
        license_findings(spark, tmp_path, f"{tmp_path}/texts"), "doc_id", "license"
    )
    assert actual == [
        (0, "Long-1.0"),
        (1, "Long-1.1"),
        (2, "LicenseRef-All-Rights-Reserved"),
    ]


def test_edge_case_rows(odd_docs):
    assert collect_tuples(scan_licenses(odd_docs)) == sort_rows(
        (r[0], None, None, []) for r in make_edge_case_rows()
    )
    assert matches("") == matches("word") == [[]]


def test_empty_input(no_docs):
    assert scan_licenses(no_docs).isEmpty()


def test_invalid_utf8_bytes_act_as_word_separators(spark):
    # The invalid byte is injected deliberately.
    docs = spark.sql(
        "SELECT 1L AS doc_id, 'x' || string(X'FF') || 'All rights reserved' AS text"
    )
    assert collect_tuples(scan_licenses(docs), "matches.start") == [([2],)]
