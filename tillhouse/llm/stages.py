"""Pipeline stages that wrap the operators as document-to-document transformations.

Each stage preserves its input columns, whatever their names, and returns empty output for empty
input. Rows with the same `doc_id` and `text` are duplicates of one document. Handling of nulls and
long texts follows the underlying operator.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_documents
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language import (
    UNDETERMINED,
    LanguageModel,
    extract_document_evidence,
    identify_languages,
)
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.simhash import find_near_duplicates

MIN_CONFIDENCE = 0.5


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep documents in a language the model supports, and set `lang` to the detected language.

    Null texts and texts without letters are dropped. Duplicate rows are kept or dropped together.
    Each document is carried in the same row as its features, so texts are never materialised, and
    are not shuffled as long as the host priors can be broadcast.
    """
    evidence = extract_document_evidence(docs, key=F.struct("*"))
    predictions = identify_languages(evidence, model, store_scores=False)
    is_known_language = (F.col("language") != UNDETERMINED) & (
        F.col("confidence") >= min_confidence
    )
    document = F.col("key").withField("lang", F.col("language")).alias("document")
    return predictions.filter(is_known_language).select(document).select("document.*")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by normalised text, keeping the smallest id. Null text is treated as empty."""
    return select_documents(
        docs, find_exact_duplicates(docs).filter("kept").select("row_key")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by `row_key`."""
    components = find_near_duplicates(docs, **options)
    min_id_rows = components.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives = min_id_rows.groupBy("group").agg(
        F.min("row_key").alias("row_key")
    )
    return select_documents(docs, representatives.select("row_key"))


def resample_documents(docs: DataFrame, **mix_options) -> DataFrame:
    """Repeat each document zero or more times according to the source mix.

    Texts are never truncated. The partial copy at the end of a source's target is included in full
    if at least half of it was sampled.
    """
    n_copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    sampled_docs = mix_sources(docs, **mix_options).documents.filter("taken > 0")
    repeated_keys = sampled_docs.select(
        F.explode(F.array_repeat("row_key", n_copies)).alias("row_key")
    )
    return select_documents(docs, repeated_keys)
