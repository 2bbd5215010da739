"""Streaming alerts for sales spikes, price outliers and quick cancellations."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MINUTE, floor_timestamp, micros_between, minutes
from tillhouse.functions.sql_text import literal
from tillhouse.functions.values import is_non_empty, is_finite
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.plans.messages import decode_orders
from tillhouse.plans.sales import decode_sales
from tillhouse.schemas import (
    DOUBLE,
    LONG,
    MESSAGE_ID,
    SEND_ORDER,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from tillhouse.session import materialize
from tillhouse.sources.inputs import read_bronze_history, read_order_stream
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import KeyedTable, Table
from tillhouse.streaming.dedup import deduplicate_stream
from tillhouse.streaming.runtime import await_streams, start, start_append_stream

BASELINE_MINUTES = 10
SPIKE_FACTOR = 3
MIN_SPIKE_SALES = 5
PRICE_FACTOR = 2.5
QUICK_MINUTES = 30
# How long a pending or cancelled message stays in the join state after it arrives.
MATCH_HORIZON = "24 hours"
_MATCH_BUCKETS = 8
_MINUTE_KEY = ["country", "window_start"]


def _get_minute_table(
    lake: Lake, name: str, agg_func: Callable, *count_cols: str
) -> KeyedTable:
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*_MINUTE_KEY).agg(
            *(agg_func(col).alias(col) for col in count_cols)
        )

    schema = schema_of(
        country=TEXT, window_start=TIMESTAMP, **dict.fromkeys(count_cols, LONG)
    )
    return lake.keyed_table(name, schema, _MINUTE_KEY, merge)


def _get_spike_table(lake: Lake) -> KeyedTable:
    """Return the table of latest counts for every minute ever alerted. Counts never decrease."""
    return _get_minute_table(lake, "spike_alerts", F.max, "sale_count", "prior_count")


def _is_spike() -> Column:
    has_volume = F.least("sale_count", "prior_count") >= MIN_SPIKE_SALES
    return has_volume & (
        BASELINE_MINUTES * F.col("sale_count") > SPIKE_FACTOR * F.col("prior_count")
    )


def start_spike_alerts(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts an alert as soon as a minute's sales spike.

    Sales accumulate in a table of counts per country and minute, so late data is never dropped. Only
    the minutes affected by a micro-batch are re-evaluated. Further sales update an existing alert
    instead of duplicating it, and late sales in the baseline period can retract it.
    """
    counts = _get_minute_table(lake, "minute_sales", F.sum, "sale_count")
    alerts = _get_spike_table(lake)

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            sales.groupBy(*_MINUTE_KEY).agg(F.count("*").alias("sale_count"))
        )
        counts.upsert(batch_counts, "topic", batch_id)
        existing_alerts = alerts.read().select(
            *_MINUTE_KEY, F.lit(True).alias("was_raised")
        )
        candidates = (
            _explode_affected_minutes(
                counts.read().filter(_is_near_changed_minutes(batch_counts))
            )
            .join(_explode_affected_minutes(batch_counts), _MINUTE_KEY, "semi")
            .groupBy(*_MINUTE_KEY)
            .agg(
                F.expr("sum(if(minutes_on = 0, sale_count, 0)) AS sale_count"),
                F.expr("sum(if(minutes_on > 0, sale_count, 0)) AS prior_count"),
            )
            .join(existing_alerts, _MINUTE_KEY, "left")
        )
        alerts.upsert(
            candidates.filter(_is_spike() | F.col("was_raised")), "topic", batch_id
        )

    minute = floor_timestamp("kafka_timestamp", MINUTE).alias("window_start")
    events = (
        decode_sales(messages, "country")
        .filter("country IS NOT NULL")
        .select("country", minute)
    )
    writer = events.writeStream.foreachBatch(process_batch)
    return start(lake.spark, writer, lake.checkpoint("spike_alerts"), interval)


def _is_near_changed_minutes(changes: DataFrame) -> Column:
    """Return a scan predicate for the time range of `changes`, padded by ten minutes each side."""
    bounds = changes.select(F.unix_micros("window_start").alias("at")).agg(
        F.min("at"), F.max("at")
    )
    min_time, max_time = (
        F.timestamp_micros(F.lit(micros or 0)) for micros in bounds.first()
    )
    padding = minutes(BASELINE_MINUTES)
    return F.col("window_start").between(min_time - padding, max_time + padding)


def _explode_affected_minutes(counts: DataFrame) -> DataFrame:
    """Explode each count into its own minute and the next ten, whose baselines include it."""
    starts = F.sequence(
        "window_start", F.col("window_start") + minutes(BASELINE_MINUTES), minutes(1)
    )
    affected_minutes = F.posexplode(starts).alias("minutes_on", "window_start")
    return counts.select("country", "sale_count", affected_minutes)


def spike_alerts(lake: Lake) -> DataFrame:
    """Return the minutes in which a country's sale count exceeded three times its baseline rate."""
    ratio = BASELINE_MINUTES * F.col("sale_count") / F.col("prior_count")
    return (
        _get_spike_table(lake)
        .read()
        .filter(_is_spike())
        .withColumn("spike_ratio", ratio)
    )


def stream_order_spike_alerts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Consume the topic and return one alert per country and minute with a sales spike."""
    lake = Lake.for_job(spark, "stream_order_spike_alerts", lake_root)
    await_streams(
        [("spikes", start_spike_alerts(read_order_stream(spark, data_dir), lake))]
    )
    return spike_alerts(lake)


def price_alerts(lake: Lake) -> Table:
    """Return the table of messages whose unit price is far above or below the product's median."""
    schema = schema_of(
        kafka_partition=LONG,
        kafka_offset=LONG,
        order_id=TEXT,
        product_id=TEXT,
        unit_price=DOUBLE,
        usual_price=DOUBLE,
        direction=TEXT,
    )
    return lake.table("price_alerts", schema)


def _is_priced() -> Column:
    return (
        F.col("product_id").isNotNull()
        & (F.col("unit_price") > 0)
        & is_finite("unit_price")
    )


def compute_median_prices(history: DataFrame) -> DataFrame:
    """Return each product's median unit price, using the lower median for even counts."""
    quantiles = {"usual_price": Fraction(1, 2)}
    medians = exact_quantiles(
        history.filter(_is_priced()), ["product_id"], "unit_price", quantiles
    )
    return medians.select("product_id", "usual_price")


def start_price_alerts(
    messages: DataFrame, lake: Lake, interval: str | None = None, *, history: DataFrame
) -> StreamingQuery:
    """Start appending alerts for prices that differ from the median by more than a factor of 2.5.

    Medians are fixed at startup. If the lookup is too large to broadcast, hot keys are detected per
    micro-batch, since a sudden best seller may not show up as skew in the history.
    """
    median_lookup = Lookup(compute_median_prices(history), "product_id")
    price = F.col("unit_price")
    median = F.col("usual_price")
    is_outlier = (price > PRICE_FACTOR * median) | (median > PRICE_FACTOR * price)
    direction = F.when(price > median, "high").otherwise("low")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        joined = median_lookup.join(
            batch if median_lookup.is_small else materialize(batch)
        )
        alerts = joined.filter(is_outlier).withColumn("direction", direction)
        price_alerts(lake).append_once(alerts, batch_id)

    columns = ["order_id", "product_id", "unit_price"]
    prices = (
        decode_orders(messages, columns)
        .filter(_is_priced())
        .select(*MESSAGE_ID, *columns)
    )
    writer = prices.writeStream.foreachBatch(process_batch)
    return start(lake.spark, writer, lake.checkpoint("price_alerts"), interval)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Check the topic's prices against the bronze history and return the alerts."""
    lake = Lake.for_job(spark, "stream_price_alerts", lake_root)
    messages = read_order_stream(spark, data_dir)
    history = read_bronze_history(spark, data_dir)
    start_price_alerts(messages, lake, history=history).awaitTermination()
    return price_alerts(lake).read()


def quick_cancellations(lake: Lake) -> Table:
    """Return the table of orders cancelled within 30 minutes of a pending event."""
    schema = schema_of(
        order_id=TEXT, pending_at=TIMESTAMP, cancelled_at=TIMESTAMP, wait_micros=LONG
    )
    return lake.table("quick_cancellations", schema)


def start_quick_cancellations(
    messages: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    horizon: str = MATCH_HORIZON,
) -> StreamingQuery:
    """Start a stream-stream join of pending and cancelled events, in any order or partition.

    Two events can match if they arrive within `horizon` of each other in processing time, however
    late they are in event time. After that they are evicted from state and counted in the stream's log.

    Events are deduplicated first so that resends cannot multiply matches. The join key includes the
    pending event's 30-minute bucket and a salt, which reduces skew from a burst on one order.
    """
    status_updates = (
        decode_orders(messages, ["order_id", "order_status"])
        .select(*SEND_ORDER, "order_id", F.lower("order_status").alias("status"))
        .filter(is_non_empty("order_id") & F.col("status").isin("pending", "cancelled"))
    )
    events = deduplicate_stream(
        status_updates, ["order_id", "status", "kafka_timestamp"], horizon
    )
    time_bucket = floor_timestamp("kafka_timestamp", QUICK_MINUTES * MINUTE)
    pending = events.filter(F.col("status") == "pending").select(
        "order_id",
        time_bucket.alias("slot"),
        F.pmod(F.hash("kafka_timestamp"), F.lit(_MATCH_BUCKETS)).alias("lane"),
        F.col("kafka_timestamp").alias("pending_at"),
        F.col("arrived").alias("pending_arrived"),
    )
    cancelled = events.filter(F.col("status") == "cancelled").select(
        "order_id",
        F.explode(F.array(time_bucket - minutes(QUICK_MINUTES), time_bucket)).alias(
            "slot"
        ),
        F.explode(F.lit(list(range(_MATCH_BUCKETS)))).alias("lane"),
        F.col("kafka_timestamp").alias("cancelled_at"),
        "arrived",
    )
    deadline = F.col("pending_at") + minutes(QUICK_MINUTES)
    pending_arrival = F.col("pending_arrived")
    tolerance = F.expr(f"INTERVAL {literal(horizon)}")
    matches = (
        pending.join(cancelled, ["order_id", "slot", "lane"])
        .filter(F.col("cancelled_at").between(F.col("pending_at"), deadline))
        .filter(
            F.col("arrived").between(
                pending_arrival - tolerance, pending_arrival + tolerance
            )
        )
        .withColumn("wait_micros", micros_between("pending_at", "cancelled_at"))
    )
    table = quick_cancellations(lake)
    checkpoint = lake.checkpoint("quick_cancellations")
    return start_append_stream(
        matches, table, checkpoint, interval, remembers_messages=True
    )


def stream_quick_cancellations(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    horizon: str = MATCH_HORIZON,
) -> DataFrame:
    """Consume the topic and return pending events paired with their quick cancellations."""
    lake = Lake.for_job(spark, "stream_quick_cancellations", lake_root)
    query = start_quick_cancellations(
        read_order_stream(spark, data_dir), lake, horizon=horizon
    )
    await_streams([("cancellations", query)])
    return quick_cancellations(lake).read()
