"""Language identification by Bayesian fusion of four kinds of evidence.

A language's posterior is the product of the text likelihood, the likelihood of the language declared
in the markup, the likelihood of the domain suffix, and a per-host prior. The prior is a leave-one-out
estimate from the host's texts, smoothed hierarchically towards its domain, the domain suffix and the
whole corpus, so short texts on small sites still get a reasonable prediction. Only small per-host
aggregates are shuffled, unless there are too many hosts to broadcast their priors.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table, row_key, sanitized_text
from tillhouse.llm.texts import (
    CodePointBatch,
    split_by_bytes,
    build_character_table,
    map_texts,
)
from tillhouse.operators.lookup import Lookup
from tillhouse.session import written

UNDETERMINED = "und"
MAX_DOCUMENTS = 20_000
# Likelihood ratios for a declared language or country suffix that matches the true language.
DECLARATION_ODDS, SUFFIX_ODDS = 30.0, 8.0
# Weight, in texts, of the parent level's prior when smoothing a host, domain or suffix.
SMOOTHING_PSEUDOCOUNT = 5.0

# Country-code TLDs with a single dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_IS_LETTER = build_character_table(np.char.isalpha)
_BUCKETS = 1 << 16
_UNSEEN_SHARE = 0.05
_LEVELS = ("suffix", "domain", "host")
_HOST = r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
_MARKUP = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


class LanguageModel(NamedTuple):
    """Per-language log-likelihood ratios of hashed letter trigrams against a uniform baseline.

    The first language, `UNDETERMINED`, is the baseline and scores highest if no other one matches.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def score(self, texts: pa.Array):
        """Return each text's letter count and its log-likelihood under each language."""
        buckets, bounds = _hash_trigrams(texts)
        scores = [
            np.add.reduceat(row.take(buckets), bounds[:-1]) for row in self.log_ratios
        ]
        # Each letter appears in three trigrams, so divide by 3 to avoid overcounting evidence.
        return np.add.reduceat(buckets > 0, bounds[:-1], dtype=int), list(
            np.array(scores).T / 3
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's centred-trigram bucket (0 for non-letters) and the text bounds."""
    characters = CodePointBatch(texts, lower=True)
    is_letter = _IS_LETTER[characters.codes]
    letters, hashes = characters.codes * is_letter, 0
    for shift in (1, 0, -1):
        hashes = (hashes + np.roll(letters, shift)) * np.uint32(0x9E3779B1)
    return (((hashes >> 16) + 1) * is_letter).astype(np.intp), characters.bounds


def _allocate_quotas(doc_counts: dict[str, int], most_documents: int) -> dict[str, int]:
    """Split the sample evenly, at least one document per language, redistributing unused quota."""
    quotas, remaining = {}, most_documents
    for language in sorted(doc_counts, key=doc_counts.get):
        quotas[language] = min(
            doc_counts[language], max(1, remaining // (len(doc_counts) - len(quotas)))
        )
        remaining -= quotas[language]
    return quotas


def _sample_by_language(
    docs: DataFrame, doc_counts: dict[str, int], most_documents: int
) -> DataFrame:
    """Sample each language's quota of documents by lowest hash, including their duplicate rows.

    Only hashes are ranked, about twice as many as needed, so no text is shuffled.
    """
    if not doc_counts:
        return docs

    def lookup_by_language(values: dict) -> Column:
        return F.create_map(*(F.lit(part) for item in values.items() for part in item))[
            docs.lang
        ]

    quotas = _allocate_quotas(doc_counts, most_documents)
    doc_hash = F.xxhash64("doc_id", "text")
    fraction = lookup_by_language(
        {
            language: (2 * quotas[language] + 100) / size
            for language, size in doc_counts.items()
        }
    )
    candidate_hashes = F.collect_list(
        F.when(F.col("draw") / 2.0**64 + 0.5 <= fraction, F.col("draw"))
    )
    candidates = (
        docs.withColumn("draw", doc_hash)
        .groupBy("lang")
        .agg(candidate_hashes, F.min("draw"))
    )
    thresholds = {
        language: max(sorted(hashes)[: quotas[language]], default=min_hash)
        for language, hashes, min_hash in candidates.collect()
    }
    return docs.filter(doc_hash <= lookup_by_language(thresholds))


def fit_language_model(
    docs: DataFrame, most_documents: int = MAX_DOCUMENTS
) -> LanguageModel:
    """Fit a trigram model for every language in the `lang` column, however rare.

    Uses a sample of `most_documents` stratified evenly by language, with at least one document each.
    """
    labelled = docs.select(
        "doc_id", _primary_subtag("lang").alias("lang"), sanitized_text().alias("text")
    )
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    )
    sample = _sample_by_language(labelled, doc_counts, most_documents)
    languages = [UNDETERMINED, *doc_counts]
    width = _BUCKETS + 1

    def count_trigrams(batches):
        counts = np.zeros(len(languages) * width, np.int64)
        for batch in batches:
            for chunk in split_by_bytes(batch):
                buckets, bounds = _hash_trigrams(chunk["text"])
                np.add.at(
                    counts,
                    np.repeat(chunk["number"], np.diff(bounds)) * width + buckets,
                    1,
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).alias(
        "number"
    )
    indexed_sample = sample.select(language_index, "text").filter("number > 0")
    partial_counts = indexed_sample.mapInArrow(count_trigrams, "cell long, seen long")
    flat_indices, totals = partial_counts.groupBy("cell").sum("seen").toArrow().columns
    counts = np.zeros((len(languages), width))
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    counts[:, 0] = 0
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(1)
    log_ratios = np.log(_UNSEEN_SHARE + (1 - _UNSEEN_SHARE) * frequencies * _BUCKETS)
    log_ratios[0] = log_ratios[:, 0] = 0
    return LanguageModel(languages, log_ratios)


def identify_languages(
    evidence: DataFrame, model: LanguageModel, *, store_scores: bool = True
) -> DataFrame:
    """Predict the language of rows with an arbitrary `key`, `text`, `declared` tag and `host`.

    Returns one row per input row, including duplicates, with `key`, `language`, `confidence` (its
    posterior) and `text_language` (predicted from the full text alone). Text that is null or has no
    letters is `UNDETERMINED` with confidence 0. Null or unknown declarations are ignored, and null
    hosts are grouped as one host. Ties go to the language listed first in the model. Empty input
    gives empty output.

    Text scores are used for both the priors and the predictions. With `store_scores=False` they are
    computed twice instead of materialised, which suits keys as large as whole documents.
    """
    host = F.regexp_replace(F.lower(F.coalesce("host", F.lit(""))), r"\.$", "").alias(
        "host"
    )
    languages = F.lit(model.languages)
    declared_log_odds = _language_log_odds(
        languages, F.col("declared"), DECLARATION_ODDS
    )

    def score_texts(*extra_cols: str) -> DataFrame:
        passthrough_cols = (
            *extra_cols,
            _primary_subtag("declared").alias("declared"),
            host,
        )
        return map_texts(
            evidence,
            passthrough_cols,
            model.score,
            "letters long, by_text array<double>",
        )

    def with_votes(scores: DataFrame) -> DataFrame:
        combined_scores = scores.withColumn(
            "own", _add_arrays(F.col("by_text"), declared_log_odds)
        )
        return _with_softmax(
            combined_scores, "vote", F.col("own"), total=F.signum("letters")
        )

    if store_scores:
        scores_for_priors = keyed_scores = hosts = written(score_texts("key"))
    else:
        scores_for_priors = score_texts()
        keyed_scores = score_texts("key")
        hosts = evidence.select(host)
    priors = Lookup(
        _compute_host_priors(with_votes(scores_for_priors), len(model.languages)),
        "host",
    )
    joined = priors.join(with_votes(keyed_scores), keys_like=hosts)

    prior = _smooth_votes("votes", "vote")
    suffix_log_odds = _language_log_odds(
        languages, _suffix_language(_host_suffix()), SUFFIX_ODDS
    )
    log_posterior = _add_arrays(
        _add_arrays(F.col("own"), suffix_log_odds),
        F.transform(prior, lambda prob: F.log(prob)),
    )

    def get_top_language(scores_col: str) -> Column:
        index = F.array_position(scores_col, F.array_max(scores_col)) - 1
        return F.get(
            languages, F.when(F.col("letters") > 0, index).otherwise(0).cast("int")
        )

    return _with_softmax(
        joined, "posterior", log_posterior, total=F.signum("letters")
    ).select(
        "key",
        get_top_language("posterior").alias("language"),
        F.round(F.array_max("posterior"), 9).alias("confidence"),
        get_top_language("by_text").alias("text_language"),
    )


def _compute_host_priors(text_votes: DataFrame, num_languages: int) -> DataFrame:
    """Return each host's summed `votes` and a `prior` estimated from all other hosts."""
    votes = F.array(*(F.sum(F.col("votes")[n]) for n in range(num_languages))).alias(
        "votes"
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN, 1), F.lit("")), "host"
    )
    host_votes = (
        text_votes.select("host", F.col("vote").alias("votes"))
        .groupBy("host")
        .agg(votes)
    )
    hierarchy = host_votes.withColumns({"suffix": _host_suffix(), "domain": domain})
    rollup = written(
        hierarchy.rollup(*_LEVELS).agg(votes, F.grouping_id().alias("summed_over"))
    )

    def get_level(depth: int) -> DataFrame:
        return rollup.filter(F.col("summed_over") == (1 << len(_LEVELS) - depth) - 1)

    def build_path(depth: int) -> Column:
        return F.concat_ws("/", *_LEVELS[:depth]).alias("path")

    corpus_row = get_level(0).first()
    corpus_votes = corpus_row.votes if corpus_row else [0.0] * num_languages
    uniform_prior = [1 / num_languages] * num_languages
    current_level = get_level(1).withColumns(
        {"around": F.lit(corpus_votes), "prior": F.lit(uniform_prior)}
    )
    for depth in range(1, len(_LEVELS)):
        prior = _smooth_votes("around", "votes").alias("prior")
        parent_lookup = Lookup(
            current_level.select(
                build_path(depth), F.col("votes").alias("around"), prior
            ),
            "path",
        )
        current_level = parent_lookup.join(
            get_level(depth + 1).select("*", build_path(depth))
        )
    return current_level.select(
        "host", "votes", _smooth_votes("around", "votes").alias("prior")
    )


def _smooth_votes(group_votes_col: str, own_votes_col: str) -> Column:
    """Return the leave-one-out vote distribution, smoothed with pseudocounts from `prior`."""
    other_votes = F.zip_with(
        group_votes_col,
        own_votes_col,
        lambda total, own: F.greatest(total - own, F.lit(0.0)),
    )
    weights = F.zip_with(
        other_votes, "prior", lambda count, prob: count + SMOOTHING_PSEUDOCOUNT * prob
    )
    return _normalise_weights(weights, F.lit(1))


def _normalise_weights(weights: Column, total: Column) -> Column:
    def rescale(weight_sum: Column) -> Column:
        return F.transform(weights, lambda weight: weight * total / weight_sum)

    return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight, rescale)


def _with_softmax(
    df: DataFrame, output_col: str, log_weights: Column, total: Column
) -> DataFrame:
    """Add softmax weights summing to `total`. `explode` stops Spark recomputing them on each use."""
    df = df.withColumn(output_col, F.explode(F.array(log_weights)))
    df = df.withColumn("highest", F.array_max(output_col))
    weights = F.transform(output_col, lambda value: F.exp(value - F.col("highest")))
    return df.withColumn(
        output_col, F.explode(F.array(_normalise_weights(weights, total)))
    )


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def _language_log_odds(languages: Column, hint: Column, odds: float) -> Column:
    return F.transform(
        languages,
        lambda language: F.when(language == hint, math.log(odds)).otherwise(0.0),
    )


def _primary_subtag(tag: Column | str) -> Column:
    """Extract the primary language subtag, such as en from en-GB, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1), F.lit(""))


def _host_suffix() -> Column:
    return F.regexp_extract("host", r"\.([a-z][^.]*)$", 1)


def _suffix_language(suffix: Column) -> Column:
    cases = (
        F.when(suffix.isin(suffixes.split()), language)
        for language, suffixes in COUNTRY_SUFFIXES.items()
    )
    return F.coalesce(*cases)


def extract_page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Extract the visible text, declared language and host from web pages (`url`, `html`)."""
    tags = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    )
    return pages.select(
        key.alias("key"),
        F.regexp_replace("html", _MARKUP, " ").alias("text"),
        F.coalesce(*tags).alias("declared"),
        F.regexp_extract("url", _HOST, 1).alias("host"),
    )


def extract_document_evidence(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Extract document evidence, using `lang` as the declared language and `source` as the host."""
    key = row_key() if key is None else key
    declared = F.col("lang").alias("declared")
    host = F.col("source").cast("string").alias("host")
    return docs.select(key.alias("key"), "text", declared, host)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page, keyed by either `doc_id` or `page_id`."""
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    null_id = F.lit(None).cast("long")
    evidence = extract_document_evidence(
        docs, F.struct("doc_id", null_id.alias("page_id"))
    ).unionByName(
        extract_page_evidence(pages, F.struct(null_id.alias("doc_id"), "page_id"))
    )
    predictions = identify_languages(evidence, fit_language_model(docs))
    return predictions.select("key.*", "language", "confidence", "text_language")
