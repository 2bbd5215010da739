"""Tests that backfills, compaction and deduplication modify only the intended data."""

import pytest

from tests.rows import make_bronze_row, df_from_rows, make_message
from tests.support import assert_same_rows, get_data_file_mtimes, collect_tuples
from tillhouse.maintenance import compaction
from tillhouse.maintenance.compaction import CompactionMismatch, compact_silver
from tillhouse.maintenance.orders import deduplicate_orders
from tillhouse.maintenance.partitions import backfill_year
from tillhouse.maintenance.rebuild import rebuild_layers, rebuild_silver
from tillhouse.maintenance.star import load_star, read_star
from tillhouse.plans.layers import to_bronze, to_silver
from tillhouse.sources.inputs import read_bronze_history
from tillhouse.sources.lake import Lake
from tillhouse.streaming.layers import start_silver


@pytest.fixture
def fragmented(spark, lake):
    """Return a lake after three appends to silver. Only the first includes a March row."""
    for days in (
        ["2020-01-05", None, "2020-03-01"],
        ["2020-01-06", None],
        ["2020-01-07"] * 2,
    ):
        lake.silver.append(
            to_silver(
                df_from_rows(spark, (make_bronze_row(order_date=day) for day in days))
            )
        )
    return lake


def test_rebuild_overwrites_previous_output(spark, lake):
    rebuild_layers(
        df_from_rows(
            spark, [make_bronze_row(0), make_bronze_row(1, order_date="2019-05-05")]
        ),
        lake,
    )
    rebuild_layers(df_from_rows(spark, [make_bronze_row(2)]), lake)
    assert (lake.silver.read().count(), lake.gold.read().count()) == (1, 1)


def test_backfill_overwrites_only_target_year_and_is_idempotent(spark, lake):
    duplicated_rows = [
        make_bronze_row(order_date=day)
        for day in ("2019-12-31", "2020-01-01", "2020-02-30")
    ] * 2
    rebuild_silver(
        df_from_rows(
            spark, [*duplicated_rows, make_bronze_row(order_date="2020-06-01")]
        ),
        lake,
    )
    other_year_files = {
        file for file in lake.silver.read().inputFiles() if "year=2020" not in file
    }
    mtimes_before = get_data_file_mtimes(f"{lake.silver.path}/year=2019")

    assert collect_tuples(
        backfill_year(df_from_rows(spark, duplicated_rows), lake, 2020)
    ) == [
        (None, None, 2, 2, 4),
        (2019, 12, 2, 2, 4),
        (2020, 1, 2, 1, 2),
        (2020, 6, 1, 0, None),
    ]
    rerun_report_df = backfill_year(df_from_rows(spark, duplicated_rows), lake, 2020)
    assert collect_tuples(rerun_report_df, "rows_before", "rows_after") == [
        (1, 1),
        (2, 2),
        (2, 2),
    ]
    assert other_year_files <= set(lake.silver.read().inputFiles())
    assert mtimes_before.items() <= get_data_file_mtimes(lake.root).items()


def test_compaction_merges_files_and_preserves_rows(fragmented):
    rows_before = fragmented.silver.read().toArrow()
    columns = "month", "row_count", "files_before", "files_after"
    report_df = compact_silver(fragmented)
    assert collect_tuples(report_df, *columns) == [
        (None, 2, 2, 1),
        (1, 4, 3, 1),
        (3, 1, 1, 1),
    ]
    assert_same_rows(fragmented.silver.read().toArrow(), rows_before)

    rewritten_files = [
        file for file in fragmented.silver.read().inputFiles() if "month=3" not in file
    ]
    write_ids = {
        file.rpartition("/part-")[2].partition("-")[2] for file in rewritten_files
    }
    assert (len(rewritten_files), len(write_ids)) == (2, 1)

    mtimes_before = get_data_file_mtimes(fragmented.root)
    compact_silver(fragmented)
    assert get_data_file_mtimes(fragmented.root) == mtimes_before


def test_compaction_uses_target_file_size(fragmented):
    january_files = get_data_file_mtimes(f"{fragmented.silver.path}/year=2020/month=1")
    target_bytes = sum(file.stat().st_size for file in january_files) // 2 + 1
    report_df = compact_silver(fragmented, target_bytes).filter("month = 1")
    assert collect_tuples(report_df, "row_count", "files_after") == [(4, 2)]


def test_compaction_is_not_committed_when_rows_are_missing(fragmented, monkeypatch):
    files_before = set(fragmented.silver.read().inputFiles())
    monkeypatch.setattr(compaction, "_regrouped", lambda df, *args: df.limit(3))
    with pytest.raises(CompactionMismatch):
        compact_silver(fragmented)
    assert set(fragmented.silver.read().inputFiles()) == files_before
    assert fragmented.silver.read().count() == 7


def test_streamed_silver_is_compacted_into_another_lake(spark, feed, lake, tmp_path):
    target_lake = Lake(spark, str(tmp_path / "copy"))
    for batch in (
        [make_message(0), make_message(0, order_date="2020-02-01")],
        [make_message(1)],
    ):
        start_silver(to_bronze(feed.deliver(*batch)), lake).awaitTermination()
        report_df = compact_silver(lake, into=target_lake)
    assert collect_tuples(report_df, "month", "files_before", "files_after") == [
        (1, 2, 1),
        (2, 1, 1),
    ]
    assert_same_rows(target_lake.silver.read().toArrow(), lake.silver.read().toArrow())
    assert len(get_data_file_mtimes(target_lake.root)) == 3


def test_second_deduplication_removes_no_rows(spark, odd_dir):
    history_df = read_bronze_history(spark, odd_dir)
    copy_counts = [
        count
        for (count,) in collect_tuples(deduplicate_orders(history_df), "copy_count")
    ]
    assert sum(copy_counts) == history_df.count()
    second_pass_df = deduplicate_orders(deduplicate_orders(history_df))
    assert collect_tuples(second_pass_df, "copy_count") == [(1,)] * len(copy_counts)


def test_incremental_star_load_preserves_surrogate_keys_without_duplicating_facts(
    spark, lake
):
    def collect_customers():
        return collect_tuples(
            read_star(lake), "customer_id", "customer_key", "customer_name"
        )

    initial_rows = [
        make_bronze_row(5, customer_id=customer, customer_name="Old")
        for customer in ("B", "null", None)
    ]
    load_star(to_silver(df_from_rows(spark, initial_rows * 2)), lake)
    surrogate_keys = {customer: key for customer, key, _ in collect_customers()}
    assert sorted(surrogate_keys.values()) == [1, 2, 3]

    updates = [(6, "B", "New"), (7, "B", None), (4, "null", "Older"), (0, "A", "Ada")]
    new_rows = [
        make_bronze_row(minute, customer_id=customer, customer_name=name)
        for minute, customer, name in updates
    ]
    load_star(to_silver(df_from_rows(spark, initial_rows + new_rows)), lake)
    assert collect_customers() == [
        (None, surrogate_keys[None], None),
        ("A", 4, "Ada"),
        *[("B", surrogate_keys["B"], "New")] * 3,
        *[("null", surrogate_keys["null"], "Old")] * 2,
    ]
