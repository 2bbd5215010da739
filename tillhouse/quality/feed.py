"""Kafka feed audits: offset gaps, late messages, ingestion lag and schema drift.

A topic has few partitions, so these audits never sort a whole partition in one task.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import MINUTE, floor_timestamp, micros_between, minutes
from tillhouse.functions.json_text import (
    parse_all_tokens,
    json_type,
    marked,
    unescape_name,
    decode_utf8,
)
from tillhouse.functions.sql_text import let
from tillhouse.operators.ordered import SLICE, max_before, previous, scan_slices
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.plans.layers import ALLOWED_LATENESS_MINUTES, WINDOW_MINUTES
from tillhouse.plans.messages import is_canonical_payload
from tillhouse.plans.sales import deduplicate_messages
from tillhouse.schemas import MESSAGE_ID, ORDER_FIELDS, TEXT, WIRE_NAMES
from tillhouse.sources.inputs import read_bronze_history, open_order_topic

# A slice spans 2 ** 16 consecutive offsets, or 2 ** 16 bitmap words of 64 offsets each.
SLICE_BITS = 16
CANDIDATE_LATENESS_MINUTES = (0, 1, 2, 5, 10, 20, 30, 60, 120, 240)


def find_offset_gaps(messages: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """Return the missing offset ranges between observed offsets in each partition.

    Offsets are first packed into 64-bit bitmap words, which deduplicates them and shuffles 1/64 of
    the rows. Only words that contain or follow a gap are unpacked.
    """
    words = (
        messages.groupBy(
            "kafka_partition", F.shiftright("kafka_offset", 6).alias("word_no")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(kafka_offset & 63)))").alias("bits"))
        .withColumn(SLICE, F.shiftright("word_no", slice_bits))
    )
    word = F.struct("word_no", "bits")
    previous_word = F.col("before")
    lagged = scan_slices(words, ["kafka_partition"], ["word_no"], before=previous(word))
    # A negative word has its sign bit set, meaning its last offset is present.
    is_contiguous = F.expr(
        "bits = -1 AND before.word_no <=> word_no - 1 AND before.bits < 0"
    )
    offsets = F.array_prepend(
        _unpack_offsets(word), F.array_max(_unpack_offsets(previous_word))
    )
    offset_pairs = F.arrays_zip(
        F.col("present").alias("low"), F.slice("present", 2, 64).alias("high")
    )
    return (
        lagged.filter(~is_contiguous)
        .select("kafka_partition", offsets.alias("present"))
        .select("kafka_partition", F.inline(offset_pairs))
        .filter("high - low > 1")
        .selectExpr(
            "kafka_partition",
            "low + 1 AS first_missing",
            "high - 1 AS last_missing",
            "high - low - 1 AS missing_count",
        )
    )


def _unpack_offsets(word: Column) -> Column:
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(word["bits"], bit) == 1
    )
    return F.transform(set_bits, lambda bit: word["word_no"] * 64 + bit)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offset ranges missing from both bronze and the topic. Streams skip them silently."""
    bronze_offsets = read_bronze_history(spark, data_dir).select(*MESSAGE_ID)
    return find_offset_gaps(
        bronze_offsets.union(
            open_order_topic(spark, data_dir).read(spark).select(*MESSAGE_ID)
        )
    )


def with_arrival_lateness(
    messages: DataFrame, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Return each message's window end, its partition's prior max timestamp and its lag behind it."""
    arrivals = messages.select(
        *MESSAGE_ID,
        "kafka_timestamp",
        F.shiftright("kafka_offset", slice_bits).alias(SLICE),
    )
    running_max = max_before(F.col("kafka_timestamp"))
    scanned = scan_slices(
        arrivals, ["kafka_partition"], ["kafka_offset"], newest_before=running_max
    )
    window_end = floor_timestamp("kafka_timestamp", WINDOW_MINUTES * MINUTE) + minutes(
        WINDOW_MINUTES
    )
    return scanned.select(
        *MESSAGE_ID,
        "kafka_timestamp",
        window_end.alias("window_end"),
        "newest_before",
        micros_between("kafka_timestamp", "newest_before").alias("behind_micros"),
    )


def is_too_late(allowance_minutes: int = ALLOWED_LATENESS_MINUTES) -> Column:
    """Check whether a message from `with_arrival_lateness` arrived after its window closed."""
    return F.col("window_end") + minutes(allowance_minutes) <= F.col("newest_before")


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic messages that arrived too late for gold, evaluated per Kafka partition."""
    return with_arrival_lateness(open_order_topic(spark, data_dir).read(spark)).filter(
        is_too_late()
    )


def lateness_allowance_report(
    spark: SparkSession,
    data_dir: str,
    allowances: Sequence[int] = CANDIDATE_LATENESS_MINUTES,
) -> DataFrame:
    """Count the messages each lateness allowance would drop, to weigh against gold's latency."""
    late_counts = [F.struct(F.lit(n), F.count_if(is_too_late(n))) for n in allowances]
    return (
        with_arrival_lateness(open_order_topic(spark, data_dir).read(spark))
        .agg(F.array(*late_counts).alias("losses"), F.count("*").alias("message_count"))
        .select(
            F.inline("losses").alias("allowance_minutes", "late_count"), "message_count"
        )
        .withColumn("late_share", F.try_divide("late_count", "message_count"))
    )


def compute_ingestion_lag(bronze: DataFrame) -> DataFrame:
    """Compute message count and exact median, p95 and max lag per partition and 10-minute window."""
    lags = deduplicate_messages(
        bronze, "kafka_timestamp", "ingestion_timestamp"
    ).select(
        "kafka_partition",
        floor_timestamp("ingestion_timestamp", 10 * MINUTE).alias("window_start"),
        micros_between("kafka_timestamp", "ingestion_timestamp").alias("lag"),
    )
    quantiles = {
        "median_lag_micros": Fraction(1, 2),
        "p95_lag_micros": Fraction(95, 100),
        "max_lag_micros": Fraction(1),
    }
    report = exact_quantiles(
        lags, ["kafka_partition", "window_start"], "lag", quantiles
    )
    return report.withColumnRenamed("value_count", "message_count")


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput and send-to-ingestion lag per partition and 10-minute window."""
    return compute_ingestion_lag(read_bronze_history(spark, data_dir))


def _payload_tokens_sql() -> str:
    """Build SQL for a payload's tokens, deduplicated by key. Canonical payloads use a constant map."""
    is_last = (
        "array_position(reverse(map_keys(tokens)), member.key) = size(tokens) - place"
    )
    deduplicated = (
        f"map_from_entries(filter(map_entries(tokens), (member, place) -> {is_last}))"
    )
    has_duplicates = "size(array_distinct(map_keys(tokens))) < size(tokens)"
    tokens = parse_all_tokens(decode_utf8("payload"))
    unique_tokens = let(
        "tokens", tokens, f"if({has_duplicates}, {deduplicated}, tokens)"
    )
    canonical_entries = (
        f"'{marked(f.wire)}', '{' text' if f.kind == TEXT else 0}'"
        for f in ORDER_FIELDS
    )
    return f"if({is_canonical_payload(with_nulls=False)}, map({', '.join(canonical_entries)}), {unique_tokens})"


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count well-formed messages per top-level field and JSON type, with first and last seen times."""
    field_name = F.expr(unescape_name("key"))
    return (
        messages.selectExpr("kafka_timestamp", f"explode({_payload_tokens_sql()})")
        .groupBy("key", F.expr(json_type("value")).alias("json_type"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .select(
            field_name.alias("field_name"),
            "*",
            field_name.isin(*WIRE_NAMES).alias("is_declared"),
        )
        .drop("key")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and types that producers send, to compare with the declared schema."""
    return profile_payload_fields(open_order_topic(spark, data_dir).read(spark))
