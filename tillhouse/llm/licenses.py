"""License detection using the Dice coefficient of word bigrams against templates.

A license rarely fills a whole document and may directly follow another, so matching is done on
passages. A passage can start wherever a fragment of a template starts and end at any later bigram
of that template. For a threshold t, it can only match if its bigram count is within a factor of
t / (2 - t) of the template's. A sliding window of that maximum length prunes nearly all candidate
starts before scoring. No shuffle is required.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.texts import (
    CodePointBatch,
    build_character_table,
    map_texts,
    hash_arrays,
    find_true_runs,
)

MIN_DICE = 0.8
# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
}

_IS_WORD = build_character_table(np.char.isalnum)
_BATCH_BYTES = 2 << 20


def _tokenize_words(
    texts: pa.Array,
) -> tuple[CodePointBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased batch and the starts, ends and hashes of its alphanumeric tokens."""
    characters = CodePointBatch(texts, lower=True)
    starts, ends = find_true_runs(_IS_WORD[characters.codes])
    return characters, starts, ends, characters.hasher()(starts, ends)


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    spelling_hashes = _tokenize_words(
        pa.array(map(" ".join, SPELLING_VARIANTS.items()))
    )[-1]
    for variant, canonical in spelling_hashes.reshape(-1, 2):
        word_hashes[word_hashes == variant] = canonical
    return hash_arrays(word_hashes[:-1], word_hashes[1:])


class _Passage(NamedTuple):
    """A span of words from `first` to `last` that matches a template. Sorts by end position."""

    last: int
    first: int
    template: int
    worth: float
    dice: float


def _find_earliest_starts(bigram_ids: np.ndarray, max_counts: np.ndarray) -> np.ndarray:
    """For each hit, return the earliest start that keeps its bigram's count within `max_counts`."""
    order = np.argsort(bigram_ids, kind="stable")
    sorted_ids = bigram_ids[order]
    earliest_starts = np.empty_like(order)
    lookback = np.arange(len(order)) - max_counts[sorted_ids]
    exceeds_max = (lookback >= 0) & (
        sorted_ids.take(lookback, mode="clip") == sorted_ids
    )
    earliest_starts[order] = np.where(
        exceeds_max, order.take(lookback, mode="clip") + 1, 0
    )
    return earliest_starts


def _select_non_overlapping(candidates: Iterable[_Passage]) -> list[_Passage]:
    """Return the highest-scoring set of passages with no overlapping bigrams, in text order.

    Uses weighted interval scheduling. Greedy selection fails because a passage spanning two
    adjacent copies of a license can score higher than either copy and would displace both.
    """
    passages = sorted(candidates)
    ends = [passage.last for passage in passages]
    best_totals, backpointers = [(0, 0)], [None]
    for passage in passages:
        prev = bisect_right(ends, passage.first)
        total = (
            best_totals[prev][0] + passage.worth,
            best_totals[prev][1] - passage.template,
        )
        backpointers.append(
            (passage, prev) if total > best_totals[-1] else backpointers[-1]
        )
        best_totals.append(max(total, best_totals[-1]))
    selected, prev = [], len(passages)
    while backpointers[prev]:
        passage, prev = backpointers[prev]
        selected.append(passage)
    return selected[::-1]


class LicenseMatcher:
    """Matches passages against (license, text) templates, treating bigrams as a multiset."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        self.min_dice = min_dice
        self.names = [name for name, _ in templates]
        bigrams = [
            _hash_bigrams(_tokenize_words(pa.array([text]))[-1])
            for _, text in templates
        ]
        if not bigrams or not all(map(len, bigrams)):
            raise ValueError(
                "there must be templates, and each needs at least two words"
            )
        self.known = np.unique(np.concatenate(bigrams))
        self.wordings = [np.searchsorted(self.known, hashes) for hashes in bigrams]

    def matches(self, texts: pa.Array) -> list[list[tuple[int, int, str, float]]]:
        """Return each text's matches as (start, end, license, dice) tuples, ordered by position.

        Overlaps are resolved by maximizing the total of shared minus unshared bigrams.
        """
        characters, starts, ends, word_hashes = _tokenize_words(texts)
        bigrams = _hash_bigrams(word_hashes)
        bigram_ids = np.searchsorted(self.known, bigrams)
        is_known = self.known.take(bigram_ids, mode="clip") == bigrams
        text_offsets = np.searchsorted(starts, characters.bounds)
        hits = np.setdiff1d(np.flatnonzero(is_known), text_offsets - 1)
        text_ends = text_offsets[characters.text_of(starts[hits]) + 1]

        selected = [
            (
                starts[passage.first],
                ends[passage.last],
                self.names[passage.template],
                passage.dice,
            )
            for passage in _select_non_overlapping(
                self._compare(bigram_ids[hits], hits, text_ends)
            )
        ]
        if not selected:
            return [[] for _ in range(len(texts))]
        return characters.spans_by_text(*map(np.array, zip(*selected)))

    def _compare(self, bigram_ids, hits, text_ends) -> Iterator[_Passage]:
        """Yield the candidate passages for every template.

        `hits` holds the word positions where a known bigram starts. `bigram_ids` and `text_ends`
        hold each hit's bigram id and the end position of its text.
        """
        for template_id, template_bigrams in enumerate(self.wordings):
            max_counts = np.bincount(template_bigrams, minlength=len(self.known))
            indices = np.flatnonzero((max_counts > 0)[bigram_ids])
            yield from self._search(
                template_id,
                max_counts,
                bigram_ids[indices],
                hits[indices],
                text_ends[indices],
            )

    def _search(
        self, template_id: int, max_counts, bigram_ids, hits, text_ends
    ) -> Iterator[_Passage]:
        """Yield one template's matches, skipping extensions that do not improve the score."""
        template = self.wordings[template_id]
        indices = np.arange(len(hits))
        template_size = len(template)

        def could_match(shared: np.ndarray) -> np.ndarray:
            return 2 * shared / (shared + template_size) >= self.min_dice

        max_length = (
            math.ceil(template_size * (2 / self.min_dice - 1))
            if self.min_dice > 0
            else math.inf
        )
        window_ends = np.searchsorted(hits, np.minimum(hits + max_length, text_ends))
        if not could_match(window_ends - indices).any():
            return
        earliest_starts = _find_earliest_starts(bigram_ids, max_counts)
        first_windows = np.maximum(
            earliest_starts, np.searchsorted(window_ends, indices, "right")
        )
        window_counts = (
            np.cumsum(np.bincount(first_windows, minlength=len(hits))) - indices
        )
        in_order = np.isin(
            hash_arrays(bigram_ids[:-1], bigram_ids[1:]),
            hash_arrays(template[:-1], template[1:]),
        )
        is_start = np.append(True, (np.diff(hits) > 1) | ~in_order) | (
            bigram_ids == template[0]
        )

        for start in np.flatnonzero(is_start & could_match(window_counts)):
            first = int(hits[start])
            ends = hits[start : window_ends[start]] + 1
            shared, total = (
                np.cumsum(earliest_starts[start : window_ends[start]] <= start),
                ends - first + template_size,
            )
            dice = 2 * shared / total
            unshared = total - 2 * shared
            # With a low threshold, a match with mostly unshared bigrams must still beat no match.
            scores = np.maximum(shared - unshared, dice) * (dice >= self.min_dice)
            for i in np.flatnonzero(np.diff(np.maximum.accumulate(scores), prepend=0)):
                yield _Passage(
                    int(ends[i]), first, template_id, float(scores[i]), float(dice[i])
                )


def read_templates(template_dir: str | Path) -> list[tuple[str, str]]:
    """Read one template per file from a directory of license texts, such as the SPDX license list.

    The license name is the file name without its `.txt` suffix.
    """
    files = sorted(file for file in Path(template_dir).iterdir() if file.is_file())
    return [
        (file.name.removesuffix(".txt"), file.read_text("utf-8", "replace"))
        for file in files
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licenses in the full text of each document, ignoring case, punctuation and newlines.

    Returns one row per input row, including duplicates and null ids: `doc_id`, the `license` and
    `dice` of the primary match, and all `matches` with `start` and `end` offsets in code points.
    The primary match covers the most matching text, so a license outranks the "All rights reserved"
    in its copyright line. Ties go to the earlier passage and template. `license` and `dice` are
    null when nothing matches, including for null or empty text. Empty input gives empty output.
    """
    matcher = LicenseMatcher(templates, min_dice)

    def scan_batch(texts: pa.Array):
        matches = matcher.matches(texts)
        primary = [
            max(doc_matches, key=_weighted_match_length, default=[None] * 4)
            for doc_matches in matches
        ]
        return [match[2] for match in primary], [match[3] for match in primary], matches

    match_type = "struct<start: long, end: long, license: string, dice: double>"
    schema = f"license string, dice double, matches array<{match_type}>"
    return map_texts(docs, ["doc_id"], scan_batch, schema, _BATCH_BYTES)


def _weighted_match_length(match: tuple[int, int, str, float]) -> float:
    start, end, _, dice = match
    return (end - start) * dice


def license_findings(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Detect each document's licenses using the built-in templates and any in `template_dir`."""
    extra_templates = read_templates(template_dir) if template_dir else []
    return scan_licenses(
        read_table(spark, data_dir, "documents"), [*TEMPLATES, *extra_templates]
    )
