"""One streaming query per layer. Each can run standalone on the topic or chained by `medallion`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import minutes
from tillhouse.plans.layers import (
    ALLOWED_LATENESS_MINUTES,
    as_gold_view,
    as_stored_gold,
    to_bronze,
    to_gold,
    to_gold_input,
    to_silver,
)
from tillhouse.schemas import TIMESTAMP, schema_of
from tillhouse.sources.inputs import read_order_stream
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.streaming.clocks import (
    WALL_CLOCK,
    WallClock,
    unshift_timestamp,
    with_shifted_watermark,
)
from tillhouse.streaming.runtime import (
    StreamProgress,
    await_streams,
    start_append_stream,
)

PROCESSING_CLOCK = "processing_timestamp"
SENDER_CLOCK = "kafka_timestamp"
HEARTBEAT_CATEGORY = "\0heartbeat"

# Trigger interval for each layer in a long-running job.
BRONZE_INTERVAL = "10 seconds"
SILVER_INTERVAL = "10 seconds"
GOLD_INTERVAL = "30 seconds"


def start_bronze(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append every message of a stream to bronze."""
    return start_append_stream(
        to_bronze(messages), lake.bronze, lake.checkpoint("bronze"), interval
    )


def start_silver(
    bronze: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    wall: WallClock = WALL_CLOCK,
) -> StreamingQuery:
    """Append the valid rows of a bronze stream to silver."""
    silver = to_silver(bronze, wall.now)
    return start_append_stream(silver, lake.silver, lake.checkpoint("silver"), interval)


def get_close_requests_table(lake: Lake) -> Table:
    """Return the table of end times for gold windows to close without waiting for later orders."""
    return lake.table("gold_close_requests", schema_of(window_end=TIMESTAMP))


def start_gold(
    silver: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    clock: str = PROCESSING_CLOCK,
) -> StreamingQuery:
    """Append each window of a silver stream to gold once `clock` is ten minutes past its end.

    Open windows are kept in checkpointed state, and late rows for a closed window are dropped.
    Each close request becomes a heartbeat: a row with no order data whose timestamp advances the
    watermark just far enough to close the window.
    """
    if clock not in (PROCESSING_CLOCK, SENDER_CLOCK):
        raise ValueError(
            f"gold's clock is {PROCESSING_CLOCK} or {SENDER_CLOCK}, not {clock}"
        )
    close_requests_df = get_close_requests_table(lake).stream()
    heartbeats_df = close_requests_df.select(
        (F.col("window_end") + minutes(ALLOWED_LATENESS_MINUTES)).alias(clock),
        F.lit(HEARTBEAT_CATEGORY).alias("category"),
    )
    input_df = silver.unionByName(heartbeats_df, allowMissingColumns=True)
    window_bounds = {
        name: unshift_timestamp(name) for name in ("window_start", "window_end")
    }
    windows_df = to_gold(with_shifted_watermark(input_df, clock), clock).withColumns(
        window_bounds
    )
    gold_df = as_stored_gold(windows_df.filter(F.col("total_quantity").isNotNull()))
    return start_append_stream(gold_df, lake.gold, lake.checkpoint("gold"), interval)


def catch_up_gold(
    silver: DataFrame, lake: Lake, clock: str = PROCESSING_CLOCK
) -> StreamProgress:
    """Process all available rows into gold, then log and return the input and late row counts."""
    return await_streams([("gold", start_gold(silver, lake, clock=clock))])["gold"]


def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the topic into the bronze layer and return the stored rows."""
    lake = Lake.for_job(spark, "bronze_ingest_stream", lake_root)
    start_bronze(read_order_stream(spark, data_dir), lake).awaitTermination()
    return lake.bronze.read()


def silver_ingest_stream(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the topic into the silver layer and return the stored rows."""
    lake = Lake.for_job(spark, "silver_ingest_stream", lake_root)
    start_silver(to_bronze(read_order_stream(spark, data_dir)), lake).awaitTermination()
    return lake.silver.read()


def gold_kpi_stream(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the topic into the gold layer using event time and return the closed windows."""
    lake = Lake.for_job(spark, "gold_kpi_stream", lake_root)
    catch_up_gold(to_gold_input(read_order_stream(spark, data_dir)), lake, SENDER_CLOCK)
    return as_gold_view(lake.gold.read())
