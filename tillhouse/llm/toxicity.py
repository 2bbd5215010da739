"""Toxic span detection and scoring with a word-level linear-chain conditional random field (CRF).

The tagger is trained on passages with labelled spans. When only document-level labels are
available, `label_passages` derives spans by weak supervision: it selects a few word stems that
explain the toxic labels, and tags matching words as toxic in toxic documents and as non-toxic in
the others.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table, sample_training_rows
from tillhouse.llm.crf import Chain, Crf, Example, fit_crf, sample_examples
from tillhouse.llm.texts import (
    CodePointBatch,
    build_character_table,
    map_texts,
    hash_arrays,
    find_true_runs,
)
from tillhouse.session import written

TOXIC = 1
THRESHOLD = 0.3
MAX_DOCUMENTS = 6_000
STEM_LENGTHS = (4, 5, 6, 7, 8)

_IS_WORD_CHAR = build_character_table(np.char.isalnum)
_REGULARIZATION = 0.2
# Minimum log-likelihood ratio for a stem; about 1 in 100,000 stems reaches it by chance.
_MIN_EVIDENCE = 11.5
_MAX_DOCUMENT_WEIGHT = 4
_CONTEXT_WORDS = 2
_NON_TOXIC_PASSAGES = 3_000


def build_word_chain(texts: pa.Array) -> tuple[Chain, np.ndarray]:
    """Return the word chain and its stem hashes: one row per stem length, then whole words."""
    characters = CodePointBatch(texts, lower=True)
    starts, ends = find_true_runs(_IS_WORD_CHAR[characters.codes])
    text_ends = characters.bounds[1:]
    insert_at = np.searchsorted(starts, text_ends)
    starts, ends = np.insert(starts, insert_at, text_ends - 1), np.insert(
        ends, insert_at, text_ends
    )
    hash_spans = characters.hasher()
    chain = Chain(characters, starts, ends)
    stems = [
        hash_spans(starts, np.minimum(starts + length, ends)) for length in STEM_LENGTHS
    ]
    words = hash_spans(starts, ends)
    chain_with_features = chain.described(
        *([stem] for stem in stems),
        [words],
        [stems[0], ends - starts],
        [words, chain.neighbour(words, -1)],
        [words, chain.neighbour(words, 1)],
    )
    return chain_with_features, np.array([*stems, words]).view(np.int64)


def fit_toxicity_tagger(examples: Sequence[Example]) -> Crf:
    """Train the CRF on passages with toxic (start, end) spans.

    If there are no spans, the model never predicts toxicity.
    """
    texts, spans = zip(*examples, ("", []))
    chain, _ = build_word_chain(pa.array(texts))
    tags = np.zeros(len(chain.starts), np.int64)
    for token_slice in chain.covered(spans):
        tags[token_slice] = TOXIC
    return fit_crf(chain, tags, np.array([[True, tags.any()]] * 2), _REGULARIZATION)


def score_toxicity(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return a toxicity score from 0 to 1 and the toxic spans for each full text.

    The score is a noisy-OR of the word marginals, each raised to a power that grows with the log of
    the text length. This stops low-confidence words from inflating the score of a long text, while
    a high-confidence word counts at any length. `spans` holds the runs of words with a marginal
    above 0.5 as end-exclusive code point offsets, each with its maximum marginal. Every row is
    scored, including duplicates and null ids. Null texts and texts without words score 0. Empty
    input produces empty output.
    """

    def score_batch(texts: pa.Array):
        layout, starts, ends, tag_scores = tagger.read(
            texts, lambda chunks, _: build_word_chain(chunks)[0]
        )
        token_offsets = np.searchsorted(starts, layout.bounds)
        toxic_probs = tagger.marginals(tag_scores)[TOXIC]
        lengths = np.diff(token_offsets)
        damped_probs = np.minimum(
            toxic_probs ** np.repeat(1 + np.log(lengths), lengths), 1 - 1e-15
        )
        log_non_toxic = np.add.reduceat(np.log1p(-damped_probs), token_offsets[:-1])
        run_starts, run_ends = find_true_runs(toxic_probs > 0.5)
        # Round to float32 to drop the low-order bits, which vary with a text's position in its batch.
        scores, max_probs = map(
            np.float32,
            (0 - np.expm1(log_non_toxic), np.maximum.reduceat(toxic_probs, run_starts)),
        )
        return scores, layout.spans_by_text(
            starts[run_starts], ends[run_ends - 1], max_probs
        )

    schema = (
        "score double, spans array<struct<start: long, end: long, probability: double>>"
    )
    return map_texts(docs, ["doc_id"], score_batch, schema)


def label_passages(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Extract short training passages (`text`, `spans`) from up to `max_documents` labelled texts.

    `labels` has `doc_id` and `toxic` (0 or 1). Null labels are ignored, and conflicts resolve to 1.
    Passages are context windows around each word that shares a prefix with a toxic word, and around
    a few ordinary words used as negative samples.
    """
    sample = written(_sample_dissimilar_documents(docs, labels, max_documents))
    toxic_stems, prefixes = _select_covering_stems(sample)
    negatives_per_text = math.ceil(_NON_TOXIC_PASSAGES / max(sample.count(), 1))

    def extract_passages(texts: pa.Array):
        chain, stems = build_word_chain(texts)
        has_toxic_stem = np.isin(stems, toxic_stems).any(axis=0)
        is_centre = np.isin(stems[0], prefixes)
        passages = []
        texts_with_bounds = zip(
            texts.to_pylist(), chain.characters.bounds, pairwise(chain.firsts())
        )
        for text, text_offset, (first, end) in texts_with_bounds:
            doc_slice = slice(first, end - 1)
            word_spans = (
                np.column_stack([chain.starts[doc_slice], chain.ends[doc_slice]])
                - text_offset
            )
            is_centre[doc_slice][
                np.argsort(chain.features[-1][doc_slice])[:negatives_per_text]
            ] = True
            passages.append([])
            for centre in np.flatnonzero(is_centre[doc_slice]):
                context = slice(
                    max(0, centre - _CONTEXT_WORDS), centre + _CONTEXT_WORDS + 1
                )
                start = word_spans[context][0, 0]
                stop = word_spans[context][-1, 1]
                spans = word_spans[context][has_toxic_stem[doc_slice][context]] - start
                passages[-1].append((text[start:stop], spans.tolist()))
        return [passages]

    schema = "passages array<struct<text: string, spans: array<array<long>>>>"
    passages = map_texts(sample, ["toxic"], extract_passages, schema).select(
        "toxic", F.inline("passages")
    )
    return passages.select(
        "text", F.when(F.col("toxic"), F.col("spans")).alias("spans")
    )


def _sample_dissimilar_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates using two MinHashes.

    Duplicates would make all of their words appear predictive.
    """
    valid_labels = labels.filter(F.col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = F.broadcast(sample_training_rows(doc_labels, max_documents))

    def compute_minhashes(texts: pa.Array):
        chain, stems = build_word_chain(texts)
        shingles = hash_arrays(*(chain.neighbour(stems[-1], -lag) for lag in range(5)))
        seeded_hashes = (hash_arrays(seed, shingles).view(np.int64) for seed in (1, 2))
        return [
            np.minimum.reduceat(hashes, chain.firsts()[:-1]) for hashes in seeded_hashes
        ]

    passthrough_cols = "doc_id", "toxic", F.col("text").alias("body")
    sample = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    sample = map_texts(
        sample, passthrough_cols, compute_minhashes, "one long, another long"
    )
    for hash_col in ("one", "another"):
        dedup_window = Window.partitionBy(hash_col, "toxic").orderBy("doc_id", "body")
        sample = sample.withColumn("rank", F.row_number().over(dedup_window)).filter(
            "rank = 1"
        )
    return sample.select("doc_id", "toxic", F.col("body").alias("text"))


def _find_predictive_stems(sample: DataFrame) -> list:
    """Return stems strongly associated with toxicity, with their log-likelihood ratio (`evidence`).

    Each document is weighted by its number of distinct word forms for the stem. A highly inflected
    stem can therefore qualify with few documents, while repeating one word adds no weight.
    """

    def count_word_forms(texts: pa.Array):
        chain, stems = build_word_chain(texts)
        is_new_stem = np.diff(stems, axis=0, prepend=~stems[:1]) != 0
        stem_counts = []
        for first, end in pairwise(chain.firsts()):
            word_indices = (
                first + np.unique(stems[-1, first : end - 1], return_index=True)[1]
            )
            stem_counts.append(
                np.unique(
                    stems[:, word_indices][is_new_stem[:, word_indices]],
                    return_counts=True,
                )
            )
        return list(zip(*stem_counts))

    n_toxic, n_docs = sample.agg(F.count_if("toxic"), F.count("*")).first()
    base_rate = (n_toxic + 1) / (n_docs + 2)
    toxic_rate = F.col("accusing") / F.col("all")
    doc_weight = F.least("forms", F.lit(_MAX_DOCUMENT_WEIGHT))

    def compute_llr_term(observed: Column, expected: float) -> Column:
        return F.coalesce(
            F.col("all") * observed * F.log(observed / expected), F.lit(0.0)
        )

    return (
        map_texts(
            sample, ["toxic"], count_word_forms, "stem array<long>, forms array<long>"
        )
        .select("toxic", F.inline(F.arrays_zip("stem", "forms")))
        .groupBy("stem")
        .agg(
            F.count_if("toxic").alias("marked"),
            F.sum(doc_weight * F.col("toxic").cast("int")).alias("accusing"),
            F.sum(doc_weight).alias("all"),
        )
        .withColumn(
            "evidence",
            compute_llr_term(toxic_rate, base_rate)
            + compute_llr_term(1 - toxic_rate, 1 - base_rate),
        )
        .filter(
            (toxic_rate > math.sqrt(base_rate)) & (F.col("evidence") >= _MIN_EVIDENCE)
        )
        .filter(F.col("marked") > 1)
        .collect()
    )


def _select_covering_stems(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select predictive stems by greedy set cover over the toxic documents.

    Returns the selected stems and the shortest stems of the words they match. A document's weight
    is halved for each selected stem it contains, so stems that merely co-occur quickly lose support.
    """
    candidates = sorted(_find_predictive_stems(sample))
    candidate_stems = np.array([row.stem for row in candidates], np.int64)
    evidence_per_doc = np.array([row.evidence / row.marked for row in candidates])

    def find_candidate_words(texts: pa.Array):
        chain, stems = build_word_chain(texts)
        is_candidate = np.isin(stems, candidate_stems)
        stem_indices = np.where(
            is_candidate, np.searchsorted(candidate_stems, stems), -1
        )
        words = np.vstack([stems[0], stem_indices]).T
        has_candidate = is_candidate.any(axis=0)
        words_by_doc = (
            words[first:end][has_candidate[first:end]]
            for first, end in pairwise(chain.firsts())
        )
        return [[np.unique(rows, axis=0).tolist() for rows in words_by_doc]]

    # Collects at most one word per candidate stem for each sampled document.
    schema = "words array<array<long>>"
    toxic_docs = map_texts(
        sample.filter("toxic"), [], find_candidate_words, schema
    ).collect()
    rows = [
        (doc_idx, *word)
        for doc_idx, row in enumerate(sorted(toxic_docs))
        for word in row.words
    ]
    doc_indices, prefixes, *stem_indices = (
        np.array(rows, np.int64).reshape(-1, len(STEM_LENGTHS) + 3).T
    )
    stem_indices, weights = np.array(stem_indices), np.ones(len(toxic_docs))
    selected, covered = [], np.zeros(len(rows), bool)
    while (uncovered := (stem_indices >= 0) & ~covered).any():
        pairs = np.unique((stem_indices * len(toxic_docs) + doc_indices)[uncovered])
        pair_stems, pair_docs = np.divmod(pairs, len(toxic_docs))
        support = np.bincount(pair_stems, weights[pair_docs], len(candidate_stems))
        if support.max() < 1:
            break
        selected.append(
            np.argmax(np.where(support >= 1, support * evidence_per_doc, 0))
        )
        newly_covered = (stem_indices == selected[-1]).any(axis=0) & ~covered
        weights[np.unique(doc_indices[newly_covered])] /= 2
        covered |= newly_covered
    return candidate_stems[selected], np.unique(prefixes[covered])


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the tagger."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the labels and return every document's toxicity score and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    tagger = fit_toxicity_tagger(sample_examples(label_passages(docs, train_labels)))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return score_toxicity(docs, tagger).select(
        "doc_id", held_out, "score", predicted, "spans"
    )
