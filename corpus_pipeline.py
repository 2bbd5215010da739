"""Turn raw documents into training token ids: language ID, deduplication, mixing and encoding.

Intermediate results are written as Parquet to shared storage and read back by the next stage, so
losing an executor recomputes at most part of one stage. See `tillhouse.llm.stages` for how
edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import language, pieces, stages
from tillhouse.llm.corpus import read_table, get_tokenizer_path
from tillhouse.session import written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language does not appear in the corpus under `sf_dir`."""
    model = language.fit_language_model(read_table(spark, sf_dir, "documents"))
    return stages.filter_known_languages(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return stages.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 3."""
    return stages.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of words."""
    return stages.resample_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as its N-best SentencePiece segmentations and check the round trip."""
    return pieces.encode_pieces(
        docs, pieces.PieceModel(get_tokenizer_path(pieces.VOCABULARY))
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table under `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = written(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
