"""Tests for dashboard panels, number formatting, CSV exports and sampling."""

import csv
import math
from collections import defaultdict

import pytest

from tests.odd_data import EDGE_CASE_TEXTS
from tests.rows import INFINITY, NAN, make_bronze_row, df_from_rows, df_from_columns
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    run_sql,
    collect_tuples,
)
from tillhouse.functions.display import (
    COUNT_FORMAT,
    PLAIN_DECIMAL_FORMAT,
    format_currency,
    format_number,
)
from tillhouse.jobs import get_sql
from tillhouse.maintenance.rebuild import rebuild_gold
from tillhouse.plans.layers import gold_from_history, to_silver
from tillhouse.schemas import GOLD_DIMENSIONS
from tillhouse.serving import dashboard, panels, samples
from tillhouse.serving.working_set import (
    gold_latest_rows,
    get_latest_rows,
    get_recent_history,
)
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.inputs import read_bronze_history

FORMATS = {
    "total_orders": "{:,}",
    "total_quantity": "{:,}",
    "total_revenue": "${:,.2f}",
    "total_net_revenue": "${:,.2f}",
    "avg_order_value": "${:.2f}",
    "avg_quantity": "{:.2f}",
    "unique_customers": "{:,}",
}


def shown(pattern: str, value) -> str | None:
    return pattern.format(value) if value is not None and math.isfinite(value) else None


def test_number_formatting_matches_python(spark):
    values = [
        0.0,
        0.125,
        0.375,
        2.675,
        1.005,
        999.995,
        -1234.5,
        -0.001,
        1234567.891,
        2.5,
        1e15,
    ]
    values += [None, NAN, INFINITY, -INFINITY]
    format_exprs = (
        format_currency("value"),
        format_number("value", PLAIN_DECIMAL_FORMAT),
        format_number("value", COUNT_FORMAT),
    )
    actual_df = df_from_columns(spark, n=list(range(len(values))), value=values).select(
        "n", *format_exprs
    )
    patterns = "${:,.2f}", "{:.2f}", "{:,.0f}"
    assert collect_tuples(actual_df) == [
        (n, *(shown(p, v) for p in patterns)) for n, v in enumerate(values)
    ]


def test_formatted_table_matches_working_set(spark, odd_dir):
    keys = "window_start", "window_end", *GOLD_DIMENSIONS
    gold_rows = collect_tuples(gold_latest_rows(spark, odd_dir), *keys, *FORMATS)
    expected = [(*row[:5], *map(shown, FORMATS.values(), row[5:])) for row in gold_rows]
    assert collect_tuples(dashboard.gold_formatted_table(spark, odd_dir)) == expected


def test_kpi_cards_match_kpi_summary(spark, sample_dir, empty_dir):
    kpis = dashboard.kpi_summary(spark, sample_dir).drop("gold_rows").first().asDict()
    cards = dashboard.kpi_cards(spark, sample_dir).first().asDict()
    assert cards == {name: shown(FORMATS[name], value) for name, value in kpis.items()}
    assert dashboard.kpi_cards(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("orders", "revenues", "expected"),
    [
        ([1, 3, 9, 9], [5.0, 9.0, NAN, INFINITY], (2, 2.0, 3.0, 1.0)),
        ([2, 2], [1.0, 5.0], (2, None, None, None)),
        ([1, 2, 3], [0.1, 0.1, 0.1], (3, 0.0, 0.1, None)),
    ],
)
def test_trend_line_statistics_are_null_when_undefined(
    spark, orders, revenues, expected
):
    trend_df = panels.fit_trend_line(
        df_from_columns(spark, total_orders=orders, total_revenue=revenues)
    )
    assert tuple(trend_df.first()) == pytest.approx(expected)


@pytest.mark.parametrize("count", [2, 4, 50])
def test_lookback_window_expands_to_cover_working_set(spark, count):
    rows = [
        make_bronze_row(minute) for minute in (-9000, -150, -100, -20.5, -20, -19.5, -1)
    ]
    history = df_from_rows(spark, [*rows, make_bronze_row(0, quantity=0)])
    actual_df = get_latest_rows(
        gold_from_history(get_recent_history(history, count)), count
    )
    assert collect_tuples(actual_df) == collect_tuples(
        get_latest_rows(gold_from_history(history), count)
    )


def test_refresh_writes_chart_points_for_working_set(spark, odd_dir, lake):
    catalog = Catalog(lake, "test_serving")
    catalog.declare_gold()
    assert dashboard.refresh(catalog).isEmpty()

    rebuild_gold(read_bronze_history(spark, odd_dir), lake)
    catalog.declare_gold()
    dashboard.refresh(catalog)
    expected_df = dashboard.gold_chart_points(spark, odd_dir)
    stored_df = lake.table(dashboard.CHART_POINTS, expected_df.schema).read()
    assert_same_rows(stored_df.toArrow(), expected_df.toArrow())


def test_export_writes_single_standard_csv_and_preserves_special_characters(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "\r",
        "a\rb",
        '"',
        '""',
        '\\"',
        "end\\",
        "#",
        "\0",
        "\t",
        "null",
    ]
    rows = [
        make_bronze_row(n, order_id=text, seller_id=text)
        for n, text in enumerate(texts)
    ]
    rows += [
        make_bronze_row(-1, order_date="2020-02-01"),
        make_bronze_row(99, order_id="beyond the limit"),
    ]
    folder = str(tmp_path / "export")
    samples.export_month(
        to_silver(df_from_rows(spark, rows)), folder, 2020, 1, limit=len(texts)
    )

    (file,) = get_data_file_mtimes(folder)
    with file.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == samples.EXPORT_COLUMNS
    assert [(record[0], record[-1]) for record in records] == [
        (t or "", t or "") for t in texts
    ]
    round_trip_rows = (
        samples.read_export(spark, folder).select("order_id", "seller_id").collect()
    )
    assert round_trip_rows == [(text or None, text or None) for text in texts]


def group_messages_by_month(data_dir: str) -> dict[tuple, dict[tuple, dict]]:
    messages_by_month = defaultdict(dict)
    for row in run_sql(get_sql("silver_rebuild"), data_dir).to_pylist():
        messages_by_month[row["year"], row["month"]][
            row["kafka_partition"], row["kafka_offset"]
        ] = row
    return messages_by_month


def test_stratified_sample_has_distinct_source_messages_for_each_month(spark, odd_dir):
    sample = samples.silver_stratified_sample(spark, odd_dir).toArrow()
    for month, messages in group_messages_by_month(odd_dir).items():
        sampled_rows = [
            row for row in sample.to_pylist() if (row["year"], row["month"]) == month
        ]
        rows_by_id = {
            (row["kafka_partition"], row["kafka_offset"]): row for row in sampled_rows
        }
        assert len(sampled_rows) == len(rows_by_id) == min(100, len(messages))
        assert sorted(row["sample_no"] for row in sampled_rows) == list(
            range(1, len(sampled_rows) + 1)
        )
        assert {row["stratum_rows"] for row in sampled_rows} == {len(messages)}
        assert all(
            row["order_id"] == messages[message_id]["order_id"]
            for message_id, row in rows_by_id.items()
        )
    repartitioned_df = to_silver(read_bronze_history(spark, odd_dir)).repartition(
        5, "city"
    )
    assert_same_rows(samples.sample_by_month(repartitioned_df).toArrow(), sample)


def test_stratified_sample_is_not_biased_by_timestamp(spark, sample_dir):
    is_early = {}
    for messages in group_messages_by_month(sample_dir).values():
        ids_by_time = sorted(
            messages, key=lambda message_id: messages[message_id]["kafka_timestamp"]
        )
        is_early |= {
            message_id: n < len(ids_by_time) / 2
            for n, message_id in enumerate(ids_by_time)
        }
    sample = samples.silver_stratified_sample(spark, sample_dir).filter(
        "stratum_rows > 100"
    )
    early_flags = [
        is_early[message_id]
        for message_id in collect_tuples(sample, "kafka_partition", "kafka_offset")
    ]
    assert len(early_flags) >= 2000
    assert 0.45 <= sum(early_flags) / len(early_flags) <= 0.55
