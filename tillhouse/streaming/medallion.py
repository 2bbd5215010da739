"""Streaming entry point: a single job that populates bronze, silver and gold.

The layers are chained. Only bronze reads the topic; silver streams from bronze's commit log and
gold from silver's. The brokers therefore serve each message once, gold reads only the Parquet
columns it needs, and every layer can be recomputed from the stored upstream layer.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.layers import as_gold_view, to_bronze
from tillhouse.sources import storage
from tillhouse.sources.catalog import BRONZE_TABLE, GOLD_TABLE, SILVER_TABLE, Catalog
from tillhouse.sources.inputs import open_order_topic
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.sources.topics import DEFAULT_TOPIC, KafkaTopic, open_topic
from tillhouse.streaming import layers, pacing
from tillhouse.streaming.clocks import WALL_CLOCK, WallClock
from tillhouse.streaming.closeout import close_out, wait_for_open_minute
from tillhouse.streaming.runtime import await_streams

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MedallionJob:
    """The bronze, silver and gold streaming job and its configuration.

    `source` is `kafka://host:port` or a directory of messages. `gold_clock` is the timestamp column
    for gold's windows and must not change for the lifetime of a lake. A directory source can be
    rate limited only if `max_per_batch` was set on the lake's first run; the value may change.
    Catalog tables registered over the lake are updated as data arrives.
    """

    spark: SparkSession
    source: str
    lake_root: str
    topic: str = DEFAULT_TOPIC
    gold_clock: str = layers.PROCESSING_CLOCK
    max_per_batch: int | None = None
    bronze_interval: str = layers.BRONZE_INTERVAL
    silver_interval: str = layers.SILVER_INTERVAL
    gold_interval: str = layers.GOLD_INTERVAL
    wall: WallClock = WALL_CLOCK

    @property
    def lake(self) -> Lake:
        """The lake that the job writes to."""
        return Lake(self.spark, self.lake_root)

    @property
    def intake_progress(self) -> Table:
        """The table of per-batch counts and running totals for a rate-limited directory source."""
        return self.lake.table("intake_progress", pacing.PROGRESS_SCHEMA, format="json")

    def run(self) -> None:
        """Consume the topic until interrupted. If a layer fails, stop the others and raise."""

        def start_queries() -> Iterator[tuple[str, StreamingQuery]]:
            yield "bronze", self._start_bronze(self.bronze_interval)
            yield "silver", self._start_silver(self.silver_interval)
            yield "gold", self._start_gold(self.gold_interval)

        try:
            self._watch(start_queries())
        except KeyboardInterrupt:
            log.info("interrupted; all three streams have stopped")

    def catch_up(self) -> None:
        """Process the currently available messages through all three layers, then stop."""

        def run_downstream_layers() -> None:
            self._watch([("silver", self._start_silver(None))])
            self._watch([("gold", self._start_gold(None))])

        self._watch(
            [
                (
                    "bronze",
                    self._start_bronze(None, between_batches=run_downstream_layers),
                )
            ]
        )
        run_downstream_layers()

    def close_out(self) -> None:
        """Flush the gold windows that are still open. The job must not be running."""
        close_out(self.lake.silver.stream(), self.lake, self.gold_clock)
        self.lake.gold.update_catalog()

    def _watch(self, streams: Iterable[tuple[str, StreamingQuery]]) -> None:
        await_streams(streams, lambda layer: getattr(self.lake, layer).update_catalog())

    def _start_bronze(
        self, interval: str | None, between_batches: Callable[[], None] = lambda: None
    ) -> StreamingQuery:
        spark = self.spark
        lake = self.lake
        topic = open_topic(self.source, self.topic)
        checkpoint = lake.checkpoint("intake")
        if isinstance(topic, KafkaTopic):
            return layers.start_bronze(
                topic.stream(spark, self.max_per_batch), lake, interval
            )
        if not self.max_per_batch and not storage.exists(spark, checkpoint):
            return layers.start_bronze(topic.stream(spark), lake, interval)
        if storage.exists(spark, lake.checkpoint("bronze")):
            raise ValueError(
                f"{lake.root} began without a pace, and goes on by whole files"
            )

        def process_batch(messages: DataFrame, batch_no: int) -> None:
            if batch_no and not lake.bronze.batch(batch_no).exists():
                lake.bronze.update_catalog()
                between_batches()
            pacing.append_counted(
                to_bronze(messages), batch_no, lake.bronze, self.intake_progress
            )

        batch_size = self.max_per_batch or pacing.MOST_PER_BATCH
        return pacing.start_rate_limited_stream(
            spark, topic, batch_size, process_batch, checkpoint, interval
        )

    def _start_silver(self, interval: str | None) -> StreamingQuery:
        if self.gold_clock == layers.PROCESSING_CLOCK:
            wait_for_open_minute(self.lake, self.wall)
        return layers.start_silver(
            self.lake.bronze.stream(), self.lake, interval, wall=self.wall
        )

    def _start_gold(self, interval: str | None) -> StreamingQuery:
        silver = self.lake.silver.stream()
        return layers.start_gold(silver, self.lake, interval, clock=self.gold_clock)


def get_layer_totals(lake: Lake) -> DataFrame:
    """Return the row count, order count and total units per layer and category."""
    return _aggregate_by_layer(
        lake.bronze.read(), lake.silver.read(), lake.gold.read(), "category"
    )


def get_layer_counts(lake: Lake) -> DataFrame:
    """Return the row and order counts of each layer, with 0 for an empty layer."""
    return _aggregate_by_layer(
        lake.bronze.read(), lake.silver.read(), lake.gold.read()
    ).drop("units")


def _aggregate_by_layer(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame, *keys: str
) -> DataFrame:
    layer_specs = {
        "bronze": (bronze, F.count("order_id"), F.sum("quantity")),
        "silver": (silver, F.count("order_id"), F.sum("quantity")),
        "gold": (as_gold_view(gold), F.sum("total_orders"), F.sum("total_quantity")),
    }
    layer_totals = (
        df.groupBy(*keys)
        .agg(F.count("*"), F.coalesce(order_count, F.lit(0)), total_units)
        .toDF(*keys, "row_count", "order_count", "units")
        .select(F.lit(layer).alias("layer"), "*")
        for layer, (df, order_count, total_units) in layer_specs.items()
    )
    return reduce(DataFrame.union, layer_totals)


def medallion_stream_job(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the topic into the lake, windowing gold by event time, and return the layer totals."""
    lake = Lake.for_job(spark, "medallion_stream_job", lake_root)
    source = open_order_topic(spark, data_dir).path
    job = MedallionJob(spark, source, lake.root, gold_clock=layers.SENDER_CLOCK)
    job.catch_up()
    return get_layer_totals(lake)


def medallion_paced_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_per_batch: int | None = None,
) -> DataFrame:
    """Process the backlog with a rate limit and return totals from pre-registered catalog tables.

    Gold uses processing time and its open windows are flushed at the end, so it counts every order.
    """
    lake = Lake.for_job(spark, "medallion_paced_run", lake_root)
    topic = open_order_topic(spark, data_dir)
    catalog = Catalog(lake, "datalake_paced")
    catalog.set_up()
    batch_size = max_per_batch or pacing.get_default_batch_size(spark, topic)
    job = MedallionJob(spark, topic.path, lake.root, max_per_batch=batch_size)
    job.catch_up()
    job.close_out()

    batch_count, largest_batch = (
        job.intake_progress.read().agg(F.count("*"), F.max("message_count")).first()
    )
    batch_metrics = {
        "batch_limit": batch_size,
        "batch_count": batch_count,
        "largest_batch": largest_batch,
    }
    totals_df = _aggregate_by_layer(
        *map(catalog.read, (BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE)), "country"
    )
    return totals_df.drop("row_count").withColumns(
        {name: F.lit(value).cast("bigint") for name, value in batch_metrics.items()}
    )
