"""Flush open gold windows after the producer has stopped.

A window is emitted only after later rows advance the watermark, so the last minutes of a feed would
stay in the state store indefinitely. A close-out makes the gold query itself emit them. They go to
the same directory and commit log as all other windows, and no orders are reprocessed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.layers import as_gold_view, to_gold_input
from tillhouse.sources import storage
from tillhouse.sources.inputs import read_order_stream
from tillhouse.sources.lake import Lake
from tillhouse.streaming.clocks import WALL_CLOCK, WallClock, unshift_timestamp
from tillhouse.streaming.layers import (
    GOLD_INTERVAL,
    HEARTBEAT_CATEGORY,
    PROCESSING_CLOCK,
    SENDER_CLOCK,
    catch_up_gold,
    get_close_requests_table,
    start_gold,
)


def close_out(silver: DataFrame, lake: Lake, time_col: str = PROCESSING_CLOCK) -> None:
    """Flush the windows left open by the stopped gold query over `silver`.

    Flushed windows are final, like any closed window: in event time, late rows for them are dropped.
    """
    checkpoint = lake.checkpoint("gold")
    if not any(
        map(str.isdigit, storage.list_folder(lake.spark, f"{checkpoint}/commits"))
    ):
        return
    open_groups = lake.spark.read.format("statestore").load(checkpoint).select("key.*")
    order_groups = open_groups.filter(~F.col("category").eqNullSafe(HEARTBEAT_CATEGORY))
    window_ends = order_groups.select(
        unshift_timestamp("window.end").alias("window_end")
    )
    get_close_requests_table(lake).append(window_ends.distinct())
    catch_up_gold(silver, lake, time_col)


def wait_for_open_minute(lake: Lake, clock: WallClock = WALL_CLOCK) -> None:
    """Wait for the last flushed processing-time window to end before new rows are timestamped.

    The wait is under a minute and only happens right after a close-out. It keeps new rows out of
    closed windows, so gold stays consistent with silver's timestamps.
    """
    close_requests = get_close_requests_table(lake).read()
    if close_requests.inputFiles():
        clock.wait_until(
            close_requests.agg(F.unix_seconds(F.max("window_end"))).first()[0] or 0
        )


def to_gold_input_with_heartbeat(
    messages: DataFrame, clock: WallClock = WALL_CLOCK
) -> DataFrame:
    """Return gold's input with a heartbeat per micro-batch, so windows close on an idle topic."""
    reader = messages.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = reader.load(rowsPerBatch=1, numPartitions=1).select(
        clock.now().alias(PROCESSING_CLOCK), F.lit(HEARTBEAT_CATEGORY).alias("category")
    )
    return to_gold_input(messages, clock.now).unionByName(
        heartbeats, allowMissingColumns=True
    )


def read_gold_with_origin(lake: Lake) -> DataFrame:
    """Read gold with a `written_by` column: "closeout" for flushed windows, otherwise "stream"."""
    gold = as_gold_view(lake.gold.read())
    flushed = (
        get_close_requests_table(lake)
        .read()
        .distinct()
        .withColumn("written_by", F.lit("closeout"))
    )
    return gold.join(flushed, "window_end", "left").select(
        *gold.columns, F.coalesce("written_by", F.lit("stream")).alias("written_by")
    )


def gold_tail_closeout(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the topic into gold using event time, then flush the remaining open windows."""
    lake = Lake.for_job(spark, "gold_tail_closeout", lake_root)
    silver = to_gold_input(read_order_stream(spark, data_dir))
    catch_up_gold(silver, lake, SENDER_CLOCK)
    close_out(silver, lake, SENDER_CLOCK)
    return read_gold_with_origin(lake)


def gold_wall_clock_stream(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_seconds: int = 0,
) -> DataFrame:
    """Run the gold query in processing time with a 30-second trigger and return the gold table.

    The query runs until it has consumed the topic's backlog, then for another `run_seconds`. Any
    windows still open are then flushed, so the result accounts for every order.
    """
    lake = Lake.for_job(spark, "gold_wall_clock_stream", lake_root)
    silver = to_gold_input_with_heartbeat(read_order_stream(spark, data_dir))
    wait_for_open_minute(lake)
    query = start_gold(silver, lake, GOLD_INTERVAL, clock=PROCESSING_CLOCK)
    try:
        while query.lastProgress is None and not query.awaitTermination(0.05):
            pass
        if run_seconds:
            query.awaitTermination(run_seconds)
    finally:
        query.stop()
    close_out(silver, lake, PROCESSING_CLOCK)
    return read_gold_with_origin(lake)
