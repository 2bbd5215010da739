"""Mix sources to target weights using a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words. Slots are assigned to sources by
mapping golden-ratio points onto the sources' cumulative shares, so any contiguous range of slots is
close to the target proportions. Each epoch, a source's documents are randomly reordered,
concatenated and split into blocks, and its n-th slot gets its n-th block. Only ids and sizes are
shuffled. Sources also stay in a DataFrame, so this scales to one source per web host.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table, row_key
from tillhouse.llm.texts import map_texts, get_values_and_offsets
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.ordered import (
    SLICE,
    assign_slices,
    rows_before,
    scan_slices,
    sum_before,
)
from tillhouse.session import get_shuffle_partitions, written

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2.0
BLOCK_WORDS = 2048
_SLICES_PER_PARTITION = 4
_SOURCES_PER_SLICE = 1 << 16
_POINTS_PER_CELL = 1024

Source = str | None


class Mix(NamedTuple):
    """A source mix as two DataFrames, both with `doc_id`, `row_key`, `source` and `size`.

    `documents` has one row per input row, with `source_size`, the source's `target`, and the number
    of words `taken` from the document. `pieces` defines the mix: ordered by `slot` and
    `slot_offset`, each row selects `words` words of a document starting at `first_word`. `epoch` is
    the number of times the document was used before.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Allocate `budget` times the corpus word count across sources and schedule their blocks.

    `weights` is either a mapping from source to weight (0 if missing) or a sequence cycled over the
    sources in code point order. No source or document is used more than `max_repeats` times; any
    shortfall is redistributed to the other sources by weight. Each source contributes its target,
    rounded to the nearest word.

    Null is treated as a separate source and sorts last. Null and blank texts have no words and are
    never sampled; long texts span multiple blocks. Duplicate rows and null ids are treated as
    regular documents. Empty input gives empty output, and the result is deterministic.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("there must be weights, and none may be negative")
    passthrough_cols = "doc_id", row_key(), F.col("source").cast("string")
    doc_sizes = map_texts(docs, passthrough_cols, _count_words, "size long")
    key_cols = {"row_no": F.monotonically_increasing_id(), "source_key": _source_key()}
    doc_sizes = written(doc_sizes.withColumns(key_cols))
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = allocate_budget(
        written(_with_source_weights(sources, weights)), budget, max_repeats
    )
    quotas = Lookup(
        targets.withColumn("quota", F.bround("target").cast("long")), "source_key"
    )

    docs_with_quota = quotas.join(doc_sizes)
    slots = schedule_blocks(
        quotas.entries.withColumn("blocks", F.ceil(F.col("quota") / block_words))
    )
    pieces = _split_into_blocks(docs_with_quota, block_words, seed).join(
        slots, ["source_no", "block"]
    )

    common_cols = "doc_id", "row_key", "source", "size"
    words_taken = pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
    documents = docs_with_quota.join(words_taken, "row_no", "left").fillna({"taken": 0})
    return Mix(
        documents.select(*common_cols, "source_size", "target", "taken"),
        pieces.select(
            "slot", "slot_offset", *common_cols, "epoch", "first_word", "words"
        ),
    )


def allocate_budget(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add a `target` column that splits `budget` times the total `source_size` by `weight`.

    Targets are capped at `max_repeats` times the source size. Each iteration redistributes the
    excess, which is a Newton step on the words per unit of weight, so it converges in a few passes.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    # Unlike a sum of doubles, a sum of decimals does not depend on row order.
    decimal_weight = weight.cast("decimal(38,18)")
    words_per_weight = 0.0
    while True:
        is_capped = max_repeats * size <= words_per_weight * weight
        remaining = budget * F.sum(size) - max_repeats * F.sum(
            F.when(is_capped, size).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, decimal_weight)).cast("double")
        (next_estimate,) = sources.agg(F.try_divide(remaining, uncapped_weight)).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(words_per_weight * weight, max_repeats * size)
            )
        words_per_weight = next_estimate


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each `slot` a `source_no` and that source's next `block`, up to its `blocks` count.

    A slot goes to the source whose cumulative block range contains the slot's point, using a range
    join bucketed into fixed-width cells. The points form a lattice that visits every position once,
    so the block counts are exact.
    """
    spark = sources.sparkSession
    blocks = F.col("blocks")
    num_slots = sources.agg(F.sum(blocks)).first()[0] or 0
    sliced = sources.filter(blocks > 0).selectExpr(
        "source_no", "blocks", f"source_no div {_SOURCES_PER_SLICE} AS {SLICE}"
    )
    ranges = scan_slices(sliced, [], ["source_no"], low=sum_before(blocks)).selectExpr(
        "source_no", "low", "low + blocks - 1 AS high"
    )

    def to_cell(col_name: str) -> Column:
        return F.expr(f"{col_name} div {_POINTS_PER_CELL}")

    point = (
        F.col("slot").cast("decimal(19,0)")
        * find_golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    )
    points = spark.range(num_slots).toDF("slot").withColumn("point", point.cast("long"))
    range_cells = ranges.withColumn(
        "cell", F.explode(F.sequence(to_cell("low"), to_cell("high")))
    )
    slots_per_slice = (
        num_slots // (_SLICES_PER_PARTITION * get_shuffle_partitions(spark)) + 1
    )
    assignments = (
        points.withColumn("cell", to_cell("point"))
        .join(range_cells, "cell")
        .filter("point BETWEEN low AND high")
        .selectExpr("slot", "source_no", f"slot div {slots_per_slice} AS {SLICE}")
    )
    return scan_slices(assignments, ["source_no"], ["slot"], block=rows_before()).drop(
        SLICE
    )


def find_golden_ratio_stride(num_slots: int) -> int:
    """Find the stride near `num_slots` / golden ratio that visits all positions most evenly.

    The sum of the continued fraction terms of stride / num_slots bounds the points' discrepancy.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(1, ideal - 64), ideal + 65)
    return min(
        candidates, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )


def _count_words(texts: pa.Array):
    data, offsets = get_values_and_offsets(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    can_start_word = np.append(True, is_space)
    can_start_word[offsets] = True
    return [
        np.diff(
            np.searchsorted(np.flatnonzero(can_start_word[:-1] & ~is_space), offsets)
        )
    ]


def _source_key() -> Column:
    """Build a non-null join key for `source` that sorts by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _with_source_weights(
    sources: DataFrame, weights: Mapping[Source, float] | Sequence[float]
) -> DataFrame:
    """Add each source's `source_no` (ordered by `source_key`) and `weight`."""
    order_by = ["source_key"]
    numbered = scan_slices(
        assign_slices(sources, [], order_by), [], order_by, source_no=rows_before()
    )
    numbered = numbered.drop(SLICE)
    if not isinstance(weights, Mapping):
        weight_index = (F.col("source_no") % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit(list(map(float, weights))), weight_index)
        )
    rows = [(source, float(weight)) for source, weight in weights.items()]
    weights_df = sources.sparkSession.createDataFrame(
        rows, "source string, weight double"
    )
    weights_by_key = weights_df.select(_source_key().alias("source_key"), "weight")
    return numbered.join(weights_by_key, "source_key", "left").fillna({"weight": 0.0})


def _split_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's epochs up to its quota and split documents at block boundaries."""
    last_epoch = F.expr("(quota - 1) div source_size")
    slice_bits = (
        _SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    doc_epochs = (
        docs.filter("size > 0 AND quota > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "row_key"))
        .withColumn(SLICE, F.shiftright("draw", 64 - slice_bits))
    )
    order_by = ["draw", "row_key", "row_no"]
    doc_offsets = scan_slices(
        doc_epochs, ["source_no", "epoch"], order_by, before=sum_before(F.col("size"))
    )
    block_ids = F.expr(
        f"sequence(begin div {block_words}, (finish - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("begin", block_start)
    return (
        doc_offsets.withColumn(
            "begin", F.col("epoch") * F.col("source_size") + F.col("before")
        )
        .filter("begin < quota")
        .withColumn("finish", F.least(F.col("begin") + F.col("size"), "quota"))
        .withColumn("block", F.explode(block_ids))
        .withColumns(
            {
                "slot_offset": piece_start - block_start,
                "first_word": piece_start - F.col("begin"),
                "words": F.least("finish", block_start + block_words) - piece_start,
            }
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix of 150% of the corpus."""
    documents = mix_sources(read_table(spark, data_dir, "documents")).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
