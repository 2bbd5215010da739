"""Tests for the medallion job: windows, late data, restarts, close-outs, failures and shutdown."""

import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.rows import FakeClock, at, make_envelope, make_message
from tests.support import (
    get_data_file_mtimes,
    read_stream_state,
    run_sql,
    collect_tuples,
)
from tillhouse.jobs import get_sql
from tillhouse.maintenance.rebuild import rebuild_silver
from tillhouse.plans.layers import as_gold_view, to_gold, to_gold_input, to_silver
from tillhouse.quality.losses import report_late_losses
from tillhouse.sources.catalog import BRONZE_TABLE, SILVER_TABLE, Catalog
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming import layers, pacing, runtime
from tillhouse.streaming.clocks import unshift_timestamp
from tillhouse.streaming.closeout import (
    gold_wall_clock_stream,
    read_gold_with_origin,
    to_gold_input_with_heartbeat,
)
from tillhouse.streaming.medallion import MedallionJob, get_layer_counts


@pytest.fixture
def job(spark, feed, lake):
    return MedallionJob(spark, feed.path, lake.root, gold_clock=layers.SENDER_CLOCK)


@pytest.fixture
def live_job(job):
    intervals = ("bronze_interval", "silver_interval", "gold_interval")
    return replace(job, **dict.fromkeys(intervals, "100 milliseconds"))


def collect_orders_per_window(lake):
    return collect_tuples(lake.gold.read(), "window_start", "TotalOrders")


def test_default_trigger_intervals_and_gold_clock(spark):
    job = MedallionJob(spark, "kafka://broker:9092", "lake")
    intervals = job.bronze_interval, job.silver_interval, job.gold_interval
    assert intervals == ("10 seconds", "10 seconds", "30 seconds")
    assert job.gold_clock == "processing_timestamp"


def test_processes_messages_exactly_once_across_restarts(feed, lake, job):
    feed.deliver(
        make_message(0),
        make_message(1),
        make_message(11),
        make_envelope(50) | {"payload": b"?"},
    )
    job.catch_up()
    assert collect_orders_per_window(lake) == [(at(0), 1)]
    first_run_mtimes = get_data_file_mtimes(lake.root)

    feed.deliver(make_message(1.5), make_message(12, order_date="never"))
    job.catch_up()
    assert collect_orders_per_window(lake) == [(at(0), 1), (at(1), 2)]
    second_run_mtimes = get_data_file_mtimes(lake.root)
    assert first_run_mtimes.items() < second_run_mtimes.items()

    job.catch_up()
    assert get_data_file_mtimes(lake.root) == second_run_mtimes
    assert collect_tuples(get_layer_counts(lake)) == [
        ("bronze", 6, 5),
        ("gold", 2, 3),
        ("silver", 5, 5),
    ]
    with pytest.raises(ValueError, match="belongs to a stream"):
        rebuild_silver(lake.bronze.read(), lake)


def test_late_rows_update_open_windows_and_are_dropped_from_closed_windows(feed, lake):
    def process_batch(*messages):
        silver_df = to_gold_input(feed.deliver(*messages))
        return layers.catch_up_gold(silver_df, lake, layers.SENDER_CLOCK)

    assert (
        process_batch(make_message(0), make_message(2), make_message(12.99)).late == 0
    )
    progress = process_batch(
        make_message(0.5),
        make_message(1.5),
        make_message(1.6),
        make_message(2.5),
        make_message(13),
    )
    assert (progress.rows, progress.late) == (5, 2)
    losses_df = report_late_losses(
        to_gold_input(FolderTopic(feed.path).read(lake.spark)), lake
    )
    assert collect_tuples(losses_df) == [(at(0), 1, 2), (at(1), 2, 4)]
    assert collect_orders_per_window(lake) == [(at(0), 1), (at(2), 2)]
    open_windows_df = read_stream_state(lake, "gold").select(
        unshift_timestamp("key.window.start")
    )
    assert collect_tuples(open_windows_df) == [(at(12),), (at(13),)]


def test_close_out_flushes_open_windows_once_and_stream_can_resume(feed, lake, job):
    job.close_out()
    feed.deliver(make_message(0), make_message(5), make_message(11), make_message(11.5))
    job.catch_up()
    mtimes_before = get_data_file_mtimes(lake.gold.path)
    for _ in range(2):
        job.close_out()
        assert collect_tuples(
            read_gold_with_origin(lake), "window_start", "total_orders", "written_by"
        ) == [
            (at(0), 1, "stream"),
            (at(5), 1, "closeout"),
            (at(11), 2, "closeout"),
        ]
    assert mtimes_before.items() <= get_data_file_mtimes(lake.gold.path).items()

    feed.deliver(
        make_message(11.7), make_message(12), make_message(22), make_message(40)
    )
    job.catch_up()
    assert collect_orders_per_window(lake)[2:] == [
        (at(11), 2),
        (at(12), 1),
        (at(22), 1),
    ]


def test_live_job_populates_all_layers_and_stops_on_interrupt(
    spark, feed, lake, live_job, monkeypatch
):
    feed.deliver(make_message(0), make_message(11))
    deadline = time.monotonic() + 120
    sleep = time.sleep

    def interrupt_once_gold_has_rows(seconds):
        sleep(0.2)
        if collect_orders_per_window(lake) or time.monotonic() > deadline:
            raise KeyboardInterrupt

    monkeypatch.setattr(runtime, "sleep", interrupt_once_gold_has_rows)
    live_job.run()
    assert not spark.streams.active
    assert collect_tuples(get_layer_counts(lake)) == [
        ("bronze", 2, 2),
        ("gold", 1, 1),
        ("silver", 2, 2),
    ]


def test_layer_failure_reports_layer_name_and_stops_all_queries(
    spark, feed, live_job, monkeypatch
):
    def failing_to_silver(bronze_df, now):
        return to_silver(bronze_df, now).withColumn(
            "city", F.raise_error("city").cast("string")
        )

    monkeypatch.setattr(layers, "to_silver", failing_to_silver)
    feed.deliver(make_message(0))
    with pytest.raises(runtime.StreamFailed, match="silver"):
        live_job.run()
    assert not spark.streams.active


def test_layer_startup_failure_stops_all_queries(spark, live_job):
    with pytest.raises(ValueError, match="order_id"):
        replace(live_job, gold_clock="order_id").run()
    assert not spark.streams.active


def test_wall_clock_gold_counts_all_orders_in_processing_time_windows(spark, odd_dir):
    start_time = time.time()
    gold_df = gold_wall_clock_stream(spark, odd_dir)
    window_starts = {
        start.timestamp() for (start,) in collect_tuples(gold_df, "window_start")
    }
    assert all(
        ts % 60 == 0 and start_time - 60 < ts <= time.time() for ts in window_starts
    )
    silver_table = run_sql(get_sql("silver_ingest_stream"), odd_dir)
    expected = len(silver_table["order_id"].drop_null()), sum(
        silver_table["quantity"].to_pylist()
    )
    assert (
        tuple(gold_df.agg(F.sum("total_orders"), F.sum("total_quantity")).first())
        == expected
    )


def test_messages_at_or_before_unix_epoch_reach_gold(feed, lake, job):
    epoch = -at(0).timestamp() / 60
    feed.deliver(make_message(epoch - 1 / 60_000), make_message(epoch), make_message(0))
    job.catch_up()
    assert collect_orders_per_window(lake) == [(at(epoch - 1), 1), (at(epoch), 1)]


def test_wall_clock_gold_emits_window_ten_minutes_after_end_on_idle_topic(feed, lake):
    def run_gold_at(minute, *messages):
        layers.catch_up_gold(
            to_gold_input_with_heartbeat(feed.deliver(*messages), FakeClock(minute)),
            lake,
        )
        return collect_tuples(
            read_gold_with_origin(lake), "window_end", "total_orders", "written_by"
        )

    assert run_gold_at(0.5, make_message(-500), make_message(900)) == []
    assert run_gold_at(1 + 9) == []
    assert run_gold_at(1 + 10) == [(at(1), 2, "stream")]


def test_gold_can_be_recomputed_from_silver_after_consecutive_close_outs(
    spark, feed, lake
):
    job = MedallionJob(spark, feed.path, lake.root, wall=FakeClock(0.1))
    for _ in range(2):
        feed.deliver(make_message(), make_message())
        job.catch_up()
        job.close_out()
    recomputed_df = to_gold(lake.silver.read(), layers.PROCESSING_CLOCK)
    assert collect_tuples(as_gold_view(lake.gold.read())) == collect_tuples(
        recomputed_df
    )
    assert collect_orders_per_window(lake) == [(at(0), 2), (at(1), 2)]


def test_catalog_tables_reflect_committed_batches_of_interrupted_rate_limited_run(
    spark, feed, lake, monkeypatch
):
    def get_table_counts():
        return [
            spark.table(f"test_paced.{name}").count()
            for name in (BRONZE_TABLE, SILVER_TABLE)
        ]

    def fail_on_second_batch(batch_df, batch_id, *tables, append=pacing.append_counted):
        if batch_id == 1:
            raise OSError("the disk is gone")
        append(batch_df, batch_id, *tables)

    Catalog(lake, "test_paced").set_up()
    assert get_table_counts() == [0, 0]
    feed.deliver(*(make_message(order_date=f"2020-0{month}-05") for month in (1, 2, 3)))
    job = MedallionJob(spark, feed.path, lake.root, max_per_batch=2, wall=FakeClock())
    with monkeypatch.context() as patch, pytest.raises(runtime.StreamFailed):
        patch.setattr(pacing, "append_counted", fail_on_second_batch)
        job.catch_up()
    assert get_table_counts() == [2, 2]

    replace(job, max_per_batch=None).catch_up()
    job.close_out()
    assert get_table_counts() == [3, 3] and collect_orders_per_window(lake) == [
        (at(0), 3)
    ]
    assert collect_tuples(job.intake_progress.read()) == [(0, 2, 2), (1, 1, 3)]
