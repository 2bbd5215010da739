"""Sort-based exact deduplication using only DataFrame operations.

Normalised texts are range-partitioned on sampled bounds. Sorting each range makes duplicates
adjacent, and each text is compared in full with the previous one. A bound may fall within a group of
equal texts, so a heavily skewed group is spread across many tasks. Only the first and last run of a
range can continue in another range, so only those runs are compared again.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import WHITESPACE_CHARS, read_table, row_key, sanitized_text
from tillhouse.llm.ranges import find_range_index
from tillhouse.session import get_shuffle_partitions, written

_SAMPLES_PER_RANGE = 20
_PREFIX_BYTES = 16

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def find_exact_duplicates(docs: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace to single spaces.

    Returns one row per input row with `doc_id`, `keep_id` (the group's smallest id), `group_size`,
    `kept`, `text_sha256` (of the normalised text) and `row_key`. Exactly one row per group is kept,
    even with duplicate rows or ids. Null text is treated as empty, and null ids sort last. Texts
    are compared in full regardless of length. Empty input gives empty output. `num_ranges` is the
    number of sort tasks (default: the shuffle partition count) and does not affect the result.
    """
    num_ranges = num_ranges or get_shuffle_partitions(docs.sparkSession)
    range_bounds = _sample_range_bounds(docs, num_ranges)
    docs_with_range = _normalise_documents(docs).withColumn(
        "range", find_range_index(F.col("place"), range_bounds, "string")
    )
    runs = written(
        _number_runs(docs_with_range.drop("place").repartitionById(num_ranges, "range"))
    )
    # Small enough to broadcast: at most two boundary runs per range.
    joined = runs.join(
        F.broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    )
    return joined.select(
        "doc_id",
        F.coalesce("whole_id", "run_id").alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        (F.col("opens_run") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
        "row_key",
    )


def _normalise_documents(docs: DataFrame) -> DataFrame:
    """Return each document's normalised content and `place`, a compact range-partitioning key.

    The key follows the rows' sort order. It consists of a content prefix, the digest to separate
    texts with the same prefix, and a salt to spread out duplicates.
    """
    content = F.regexp_replace(
        sanitized_text(), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    ).cast("binary")
    salt = F.hex(F.hash("doc_id", F.spark_partition_id()))
    return (
        docs.select("doc_id", row_key(), content.alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn(
            "place", F.concat_ws(" ", F.hex(_content_prefix()), "text_sha256", salt)
        )
    )


def _content_prefix() -> Column:
    return F.substring("content", 1, _PREFIX_BYTES)


def _sample_range_bounds(docs: DataFrame, num_ranges: int) -> list[str]:
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(docs.count(), 1))
    sample = _normalise_documents(
        docs.select("doc_id", "text").sample(fraction, seed=0)
    )
    sort_keys = sorted(row.place for row in sample.select("place").collect())
    return (
        [sort_keys[len(sort_keys) * i // num_ranges] for i in range(1, num_ranges)]
        if sort_keys
        else []
    )


def _number_runs(docs: DataFrame) -> DataFrame:
    """Number the runs of equal texts per range, keeping content only on its first and last row."""
    tiebreakers = F.asc_nulls_last("doc_id"), "row_key"
    content_window = Window.partitionBy("range").orderBy(
        "opening", "text_sha256", "content", *tiebreakers
    )
    prev_content = F.lag("content").over(content_window)
    is_boundary = (
        prev_content.isNull() | F.lead("opening").over(content_window).isNull()
    )
    flagged = docs.withColumn("opening", _content_prefix()).select(
        *docs.drop("content").columns,
        F.row_number().over(content_window).alias("position"),
        (~F.col("content").eqNullSafe(prev_content)).alias("opens_run"),
        F.when(is_boundary, F.col("content")).alias("border_content"),
    )
    cumulative_window = Window.partitionBy("range").orderBy("position")
    run_window = Window.partitionBy("range", "run")
    return (
        flagged.withColumn("run", F.count_if("opens_run").over(cumulative_window))
        .withColumns(
            {
                "run_id": F.min("doc_id").over(run_window),
                "run_size": F.count("*").over(run_window),
            }
        )
        .drop("position")
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Return each boundary run's global group id and size, and whether it contains the kept row."""
    boundary_runs = (
        runs.filter(F.col("border_content").isNotNull())
        .select("range", "run", "run_id", "run_size", "border_content")
        .distinct()
    )
    group_window = Window.partitionBy("border_content")
    rank = F.row_number().over(
        group_window.orderBy(F.asc_nulls_last("run_id"), "range")
    )
    return boundary_runs.select(
        "range",
        "run",
        F.min("run_id").over(group_window).alias("whole_id"),
        F.sum("run_size").over(group_window).alias("whole_size"),
        (rank == 1).alias("leads"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical id of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )
