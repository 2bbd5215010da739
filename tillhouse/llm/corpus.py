"""Helpers for reading corpus tables and joining operator results back to documents."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read NAME.parquet from `data_dir`: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even with null or duplicate IDs."""
    content_hash = F.hex(F.xxhash64("text"))
    return F.concat_ws(":", F.col("doc_id").cast("string"), content_hash).alias(
        "row_key"
    )


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each row of `selected_keys`, joined on `row_key`.

    Documents with the same ID and text are deduplicated before the join.
    """
    deduplicated_df = docs.select(
        row_key(), F.struct("*").alias("document")
    ).dropDuplicates(["row_key"])
    return deduplicated_df.join(selected_keys, "row_key").select("document.*")


def sample_training_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample: the rows of the `max_rows` IDs with the lowest hashes.

    Only hashes are sorted, after pre-filtering to about twice as many as needed. No text is
    shuffled, and the sample stays distributed across partitions.
    """
    id_hash = F.xxhash64("doc_id", F.lit("training"))
    non_null_df = df.filter(F.col("doc_id").isNotNull())
    fraction = (2 * max_rows + 100) / max(non_null_df.count(), 1)
    candidates = non_null_df.select(id_hash.alias("draw")).filter(
        F.col("draw") / 2.0**64 + 0.5 <= fraction
    )
    lowest_hashes = candidates.orderBy("draw").limit(max_rows)
    return non_null_df.filter(
        id_hash <= F.lit(lowest_hashes.agg(F.max("draw")).first()[0])
    )
