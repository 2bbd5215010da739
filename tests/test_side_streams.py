"""Tests for streams outside the medallion layers, restarted between input batches."""

import random
import re
from itertools import accumulate
from pathlib import Path

import pytest

from tests.odd_data import make_edge_case_tables
from tests.rows import at, make_bronze_row, make_envelope, df_from_rows, make_message
from tests.support import (
    assert_same_rows,
    read_stream_state,
    get_physical_plan,
    run_sql,
    collect_tuples,
)
from tillhouse.jobs import get_sql
from tillhouse.sources import storage
from tillhouse.sources.inputs import read_bronze_history
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming import (
    activity,
    alerts,
    dedup,
    pacing,
    quarantine,
    replay,
    upserts,
)
from tillhouse.streaming.runtime import StreamFailed, await_streams

# Streams whose output is independent of arrival order and micro-batch boundaries.
# Each value is (start function, read function, whether the stream is seeded from history).
ORDER_INDEPENDENT_STREAMS = {
    "order_state_upsert": (upserts.start_order_state, upserts.current_orders, True),
    "daily_gold_merge": (upserts.start_daily_sales, upserts.daily_sales, True),
    "stream_customer_totals": (
        upserts.start_customer_totals,
        upserts.customer_totals,
        False,
    ),
    "stream_order_spike_alerts": (
        alerts.start_spike_alerts,
        alerts.spike_alerts,
        False,
    ),
    "stream_price_alerts": (
        alerts.start_price_alerts,
        lambda lake: alerts.price_alerts(lake).read(),
        True,
    ),
    "stream_quick_cancellations": (
        alerts.start_quick_cancellations,
        lambda lake: alerts.quick_cancellations(lake).read(),
        False,
    ),
    "stream_feed_sessions": (
        activity.start_feed_sessions,
        lambda lake: activity.feed_sessions(lake).read(),
        False,
    ),
}


@pytest.fixture
def run(feed, lake):
    """Return a helper that delivers messages and runs a stream to completion."""

    def run_stream(start_stream, *messages, **options):
        start_stream(feed.deliver(*messages), lake, **options).awaitTermination()

    return run_stream


def delete_last_commit(lake, stream_name: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(lake.checkpoint(stream_name), "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS)
def test_out_of_order_input_matches_batch_result(spark, run, lake, odd_dir, name):
    start_stream, read_output, uses_history = ORDER_INDEPENDENT_STREAMS[name]
    messages = make_edge_case_tables()["order_messages"]
    random.Random(1).shuffle(messages)
    options = {"history": read_bronze_history(spark, odd_dir)} if uses_history else {}
    for batch in (messages[:500], messages[500:]):
        run(start_stream, *batch, **options)
    assert_same_rows(read_output(lake).toArrow(), run_sql(get_sql(name), odd_dir))


def test_batch_replayed_after_crash_is_not_double_counted(run, lake):
    run(upserts.start_customer_totals, make_message(5, order_id="later"))
    delete_last_commit(lake, "customers")
    run(upserts.start_customer_totals, make_message(1, order_id="earlier"))
    totals = collect_tuples(upserts.customer_totals(lake))
    assert totals == [("C-1", 2, 40.0, at(1), at(5), "later", "Pending")]


def test_upsert_keeps_existing_order_on_exact_tie_or_older_message(spark, run, lake):
    tied_message = make_message(5, order_id="tie", quantity=9)
    existing_rows = [
        make_bronze_row(5, order_id=order_id) for order_id in ("older", "newer")
    ]
    existing_rows.append(
        make_bronze_row(5, order_id="tie", kafka_offset=tied_message["kafka_offset"])
    )
    minute_by_order = {"older": 4, "newer": 6, "new": 0, "": 7}
    messages = [
        make_message(minute, order_id=order_id, quantity=9)
        for order_id, minute in minute_by_order.items()
    ]
    run(
        upserts.start_order_state,
        tied_message,
        *messages,
        history=df_from_rows(spark, existing_rows),
    )
    assert collect_tuples(
        upserts.current_orders(lake), "order_id", "quantity", "change_kind"
    ) == [
        ("new", 9, "inserted"),
        ("newer", 9, "updated"),
        ("older", 2, "unchanged"),
        ("tie", 2, "unchanged"),
    ]


def test_spike_alert_is_emitted_once_and_retracted_by_late_sales(run, lake):
    def make_sales(minute, count):
        return [make_message(minute) for _ in range(count)]

    run(
        alerts.start_spike_alerts,
        *make_sales(-0.01, 50),
        *make_sales(0, 10),
        *make_sales(10, 5),
    )
    delete_last_commit(lake, "spike_alerts")
    run(alerts.start_spike_alerts, *make_sales(10.5, 1))
    assert collect_tuples(alerts.spike_alerts(lake)) == [("Veland", at(10), 6, 10, 6.0)]
    run(alerts.start_spike_alerts, *make_sales(1, 10))
    assert alerts.spike_alerts(lake).isEmpty()


def test_price_alert_is_written_exactly_once_after_crash(spark, run, lake, as_if_large):
    history = df_from_rows(
        spark, (make_bronze_row(unit_price=price) for price in (1.0, 10.0, 20.0, 900.0))
    )
    messages = [make_message(unit_price=price) for price in (3.99, 4.0, *[25.0] * 20)]
    run(alerts.start_price_alerts, *messages, history=history)
    delete_last_commit(lake, "price_alerts")
    run(alerts.start_price_alerts, make_message(unit_price=25.01), history=history)
    actual = collect_tuples(
        alerts.price_alerts(lake).read(), "unit_price", "usual_price", "direction"
    )
    assert actual == [(3.99, 10.0, "low"), (25.01, 10.0, "high")]


def test_dedup_state_survives_restart_and_handles_late_messages(run, lake):
    def make_null_message():
        return make_envelope(0) | {"payload": None}

    empty_message = make_envelope(0) | {"payload": b""}
    run(
        dedup.start_resend_dedup,
        make_message(0),
        make_message(0, partition=1),
        make_message(900),
        make_null_message(),
    )
    run(
        dedup.start_resend_dedup,
        make_message(0),
        make_message(1),
        make_null_message(),
        empty_message,
    )
    deduplicated_df = dedup.deduplicated_messages(lake).read()
    actual = collect_tuples(
        deduplicated_df.selectExpr("kafka_timestamp", "length(payload) > 0")
    )
    assert actual == [
        (at(0), None),
        (at(0), False),
        (at(0), True),
        (at(1), True),
        (at(900), True),
    ]


def test_dedup_evicts_expired_state(run, lake):
    for minute in range(3):
        run(dedup.start_resend_dedup, make_message(minute), horizon="1 millisecond")
    assert (at(0),) not in collect_tuples(
        read_stream_state(lake, "resend_dedup"), "key.kafka_timestamp"
    )
    assert dedup.deduplicated_messages(lake).read().count() == 3


def test_cancellations_match_from_zero_to_thirty_minutes(run, lake):
    cancellations = [
        make_message(n, order_status="CANCELLED") for n in (9.9, 10, 25, 25, 40, 40.01)
    ]
    run(alerts.start_quick_cancellations, *cancellations)
    run(
        alerts.start_quick_cancellations,
        make_message(10),
        make_message(10, partition=2),
    )
    matches = collect_tuples(
        alerts.quick_cancellations(lake).read(), "cancelled_at", "wait_micros"
    )
    assert matches == [(at(10), 0), (at(25), 900_000_000), (at(40), 1_800_000_000)]


def test_expired_join_state_is_evicted_and_counted(feed, lake):
    for minute in range(4):
        unmatched_cancellation = make_message(
            minute, order_id="O-2", order_status="Cancelled"
        )
        messages = feed.deliver(make_message(minute), unmatched_cancellation)
        query = alerts.start_quick_cancellations(
            messages, lake, horizon="1 millisecond"
        )
        progress = await_streams([("cancellations", query)])["cancellations"]
    assert progress.expired > 0
    for side, column in {
        "left": "value.pending_at",
        "right": "value.cancelled_at",
    }.items():
        state_df = read_stream_state(lake, "quick_cancellations", joinSide=side)
        assert set(collect_tuples(state_df, column)) == {(at(2),), (at(3),)}


def test_future_timestamp_does_not_suppress_alerts(feed, lake):
    unix_epoch_minute = -at(0).timestamp() / 60
    batches = [
        [make_message(2 * 24 * 60, order_id="ahead")],
        [make_message(0, order_id=f"O-{n}") for n in range(5)]
        + [make_message(unix_epoch_minute)],
        [make_message(1, order_status="Shipped") for _ in range(4)]
        + [
            make_message(minute, order_status="Cancelled")
            for minute in (1, unix_epoch_minute)
        ],
    ]
    for batch in batches:
        messages = feed.deliver(*batch)
        start_functions = alerts.start_spike_alerts, alerts.start_quick_cancellations
        await_streams(
            (start.__name__, start(messages, lake)) for start in start_functions
        )
    assert collect_tuples(alerts.spike_alerts(lake)) == [("Veland", at(1), 5, 5, 10.0)]
    actual = collect_tuples(
        alerts.quick_cancellations(lake).read(), "pending_at", "cancelled_at"
    )
    assert actual == [(at(unix_epoch_minute), at(unix_epoch_minute)), (at(0), at(1))]


@pytest.mark.parametrize(
    ("start", "name", "first_pass"),
    [
        (dedup.start_resend_dedup, "resend_dedup", 1),
        (alerts.start_quick_cancellations, "quick_cancellations", 2),
    ],
)
def test_hot_key_retries_are_spread_across_partitions_without_python_udfs(
    feed, lake, start, name, first_pass
):
    query = start(feed.deliver(*(make_message(0) for _ in range(400))), lake)
    query.awaitTermination()
    assert not re.search("Python|Arrow|Pandas", query._jsq.explainInternal(False))
    partition_counts = (
        read_stream_state(lake, name, operatorId=first_pass)
        .groupBy("partition_id")
        .count()
    )
    assert (
        max(count for (count,) in collect_tuples(partition_counts, "count")) < 150
        and partition_counts.count() == 4
    )


def test_late_message_merges_two_sessions(run, lake):
    def read_sessions():
        columns = "first_sent", "last_sent", "message_count"
        return collect_tuples(activity.feed_sessions(lake).read(), *columns)

    run(
        activity.start_feed_sessions,
        make_message(0),
        make_message(5),
        make_message(10.001),
    )
    assert read_sessions() == [(at(0), at(5), 2), (at(10.001), at(10.001), 1)]
    run(activity.start_feed_sessions, make_message(7))
    assert read_sessions() == [(at(0), at(10.001), 4)]


def test_sliding_windows_stay_open_across_restart(run, lake):
    run(activity.start_sliding_revenue, make_message(0), make_message(12))
    run(
        activity.start_sliding_revenue,
        make_message(3, total_amount=40.0),
        make_message(15),
    )
    windows = activity.sliding_revenue(lake).read()
    assert collect_tuples(windows, "window_end", "sale_count", "avg_order_value") == [
        *((at(end), 1, 20.0) for end in (1, 2, 3)),
        *((at(end), 2, 30.0) for end in (4, 5)),
    ]


def test_restart_does_not_duplicate_quarantined_messages(run, lake):
    run(quarantine.start_quarantine, make_message(0), make_message(1, quantity="7"))
    delete_last_commit(lake, "message_quarantine")
    run(quarantine.start_quarantine, make_envelope(2) | {"payload": b"\xff"})
    quarantined = collect_tuples(
        quarantine.quarantine_table(lake).read(), "kafka_timestamp", "reason"
    )
    assert quarantined == [(at(1), "wrong_type"), (at(2), "malformed")]


def test_replay_respects_rate_limit_and_order_and_resumes_after_crash(
    spark, feed, lake, monkeypatch
):
    feed.deliver(
        *(make_message(n, quantity=n) for n in range(7)),
        make_envelope(7) | {"payload": None},
    )
    topic = FolderTopic(feed.path)
    original_create_text = storage.create_text

    def fail_on_second_progress_write(spark, path, text):
        if path.endswith("progress/1.json"):
            raise OSError("the disk is gone")
        original_create_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(StreamFailed):
        patch.setattr(storage, "create_text", fail_on_second_progress_write)
        replay.replay(topic, lake, max_per_batch=3)
    assert collect_tuples(replay.replay_progress(lake).read()) == [(0, 3, 3)]

    replay.replay(topic, lake, max_per_batch=5)
    assert collect_tuples(replay.replay_progress(lake).read()) == [
        (0, 3, 3),
        (1, 3, 6),
        (2, 2, 8),
    ]
    replay_path = replay.replay_table(lake).path
    assert collect_tuples(FolderTopic(replay_path).read(spark)) == collect_tuples(
        topic.read(spark)
    )
    batches = collect_tuples(
        spark.read.parquet(replay_path), "kafka_timestamp", "batch_no"
    )
    assert batches == [(at(n), n // 3) for n in range(8)]


def test_replay_processes_later_messages_with_lower_offsets(spark, feed, lake):
    topic = FolderTopic(feed.path)
    low_offset_message = make_message(1) | {"kafka_offset": 7}
    for batch in (
        [make_message(0)],
        [],
        [low_offset_message, make_message(2, partition=1)],
    ):
        feed.deliver(*batch)
        replay.replay(topic, lake, max_per_batch=5)
    assert collect_tuples(replay.replay_progress(lake).read()) == [(0, 1, 1), (1, 2, 3)]
    assert collect_tuples(replay.replay_table(lake).read()) == collect_tuples(
        topic.read(spark)
    )


def test_replay_progress_totals_match_topic_message_count(spark, odd_dir):
    batch_ids, counts, totals = zip(
        *collect_tuples(replay.topic_replay_progress(spark, odd_dir))
    )
    assert batch_ids == tuple(range(len(counts))) and len(counts) > 1
    assert totals == tuple(accumulate(counts))
    assert totals[-1] == len(make_edge_case_tables()["order_messages"])


def test_rate_limited_batch_uses_predicate_pushdown(spark, feed, lake, monkeypatch):
    feed.deliver(
        *(make_message(0, partition=n) | {"kafka_offset": 5} for n in range(9))
    )
    monkeypatch.setattr(pacing, "MOST_PER_BATCH", 2)
    topic, batches = FolderTopic(feed.path), []
    batch_size = pacing.get_default_batch_size(spark, topic)
    args = (
        batch_size,
        lambda batch, _: batches.append(batch),
        lake.checkpoint("paced"),
        None,
    )
    pacing.start_rate_limited_stream(spark, topic, *args).awaitTermination()
    assert [batch.count() for batch in batches] == [2, 2, 2, 2, 1]
    assert re.search("PushedFilters: .*kafka_offset", get_physical_plan(batches[1]))
    assert not re.search("Sort|Exchange", get_physical_plan(batches[1]))
