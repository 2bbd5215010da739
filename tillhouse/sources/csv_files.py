"""Read CSV files as numbered, unparsed records, in parallel even within a single large file.

Quoted fields may contain line breaks, which Spark's CSV reader handles by reading each file in a
single task. This module reads files as lines instead. The only state carried between lines is
whether a quote is open, so each line's end state is computed for both possible start states. These
transitions are then composed, first within each file block and then across blocks.

A quote still open at the end of a file is attributed to the last line with an unpaired quote. Its
record ends on that line, and each subsequent line becomes a separate record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import QUOTED_TEXT
from tillhouse.session import written

MOST_RECORD_BYTES = 256 * 1024 * 1024

_ENDS_IN_QUOTES = rf'^(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
_PAIRED_QUOTES = rf"^{QUOTED_TEXT}\z"
_BLOCK_KEY = ["file_id", "block"]


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_id` (a hash of the file path) and `file_path` of each file under `path`."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"), "_metadata.file_path"
    )


def read_csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw records from UTF-8 CSV files by path or glob. Record 0 is each file's header.

    Returns `file_id`, `record_no`, `record_text`, the starting `line_no`, and whether the record
    was terminated by an `unclosed_quote`. CRLF and CR are normalized to LF. If two stray quotes
    enclose more than `MOST_RECORD_BYTES`, the read fails and reports the line number.
    """
    value = F.col("value")
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        (value.contains('"') & ~value.rlike(_PAIRED_QUOTES)).alias("unpaired"),
        value,
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    lines_df = lines_df.withColumns(_quote_transitions(value)).withColumn(
        "line", F.row_number().over(block_window)
    )
    lines_df = _compose_transitions(lines_df, block_window)

    line_no = F.col("lines_before") + F.col("line")
    unclosed_line_no = F.col("stray_line")
    ends_in_quotes = F.when(F.col("block_starts_open"), F.col("stays")).otherwise(
        F.col("opens")
    )
    starts_in_quotes = F.coalesce(
        F.lag(ends_in_quotes).over(block_window), "block_starts_open"
    )
    record_offset = F.count_if(~ends_in_quotes).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_after_unclosed = F.greatest(line_no - unclosed_line_no, F.lit(0))
    numbered_df = written(
        lines_df.join(_compute_block_start_states(lines_df), _BLOCK_KEY).select(
            "file_id",
            (F.col("records_before") + record_offset + lines_after_unclosed).alias(
                "record_no"
            ),
            value.alias("record_text"),
            line_no.alias("line_no"),
            line_no.eqNullSafe(unclosed_line_no).alias("unclosed_quote"),
            ((starts_in_quotes | ends_in_quotes) & (lines_after_unclosed == 0)).alias(
                "is_piece"
            ),
        )
    )
    single_line_df = numbered_df.filter(~F.col("is_piece")).drop("is_piece")
    return single_line_df.unionByName(
        _assemble_multiline_records(numbered_df.filter("is_piece"))
    )


def _assemble_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, checking its size before aggregating."""
    record_window = Window.partitionBy("file_id", "record_no").orderBy("line_no")
    is_too_long = (
        F.sum(F.octet_length("record_text") + 1).over(record_window) > MOST_RECORD_BYTES
    )
    start_line = F.min("line_no").over(record_window)
    error_message = F.format_string(
        "the record at line %d of file %d is too long", start_line, "file_id"
    )
    validated_text = F.when(is_too_long, F.raise_error(error_message)).otherwise(
        F.col("record_text")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "record_text")))[
        "record_text"
    ]
    return (
        fragments_df.withColumn("record_text", validated_text)
        .groupBy("file_id", "record_no")
        .agg(
            F.array_join(sorted_lines, "\n").alias("record_text"),
            F.min("line_no").alias("line_no"),
            F.bool_or("unclosed_quote").alias("unclosed_quote"),
        )
    )


def _quote_transitions(line: Column) -> dict[str, Column]:
    """Return whether a line ends in quotes when it starts outside (`opens`) or inside (`stays`)."""
    has_quote = line.contains('"')
    return {
        "opens": has_quote & line.rlike(_ENDS_IN_QUOTES),
        "stays": ~has_quote | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES),
    }


def _compose_transitions(
    transitions_df: DataFrame, ordered_window: WindowSpec
) -> DataFrame:
    """Compose the `opens` and `stays` transitions cumulatively, up to and including each row.

    A transition preserves, flips or sets the quote state. The resulting state is therefore the last
    value set (or the initial state if none was set), inverted once for each subsequent flip.
    """
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    opens = F.col("opens")
    stays = F.col("stays")
    flipped = F.col("flipped")
    base_state = F.last(
        F.when(opens == stays, opens != flipped), ignorenulls=True
    ).over(running_window)
    flip_count = F.count_if(opens & ~stays).over(running_window)
    return transitions_df.withColumn("flipped", flip_count % 2 == 1).withColumns(
        {
            "opens": F.coalesce(base_state, F.lit(False)) != flipped,
            "stays": F.coalesce(base_state, F.lit(True)) != flipped,
        }
    )


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and its record and line offsets.

    `stray_line` holds the line number of the file's unclosed quote, if any.
    """
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        F.max_by("opens", "line").alias("opens"),
        F.max_by("stays", "line").alias("stays"),
        F.count_if(~F.col("opens")).alias("ends_from_outside"),
        F.count_if(~F.col("stays")).alias("ends_from_inside"),
        F.count("*").alias("lines"),
        F.max(F.when(F.col("unpaired"), F.col("line"))).alias("last_unpaired"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    record_count = F.expr("if(block_starts_open, ends_from_inside, ends_from_outside)")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_unpaired = F.max(F.col("lines_before") + F.col("last_unpaired")).over(
        full_file_window
    )
    return (
        _compose_transitions(blocks_df, file_window)
        .withColumn("block_starts_open", F.lag("opens", 1, False).over(file_window))
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .withColumn("lines_before", F.sum("lines").over(file_window) - F.col("lines"))
        .withColumn(
            "stray_line", F.when(F.last("opens").over(full_file_window), last_unpaired)
        )
        .select(
            *_BLOCK_KEY,
            "block_starts_open",
            "records_before",
            "lines_before",
            "stray_line",
        )
    )
