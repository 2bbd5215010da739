"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.rows import make_bronze_row, df_from_rows
from tests.support import get_physical_plan
from tillhouse.jobs import all_jobs
from tillhouse.maintenance.orders import with_delivery
from tillhouse.maintenance.rebuild import rebuild_silver
from tillhouse.plans.layers import gold_from_history, to_bronze, to_silver
from tillhouse.plans.records import accepted, validate_records
from tillhouse.serving.samples import get_month_records
from tillhouse.sources import inputs


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("order_status_history", 1),
        ("customer_running_spend", 1),
        ("order_total_check", 1),
        ("weekday_seasonality", 1),
        ("discount_band_summary", 1),
        ("discount_response_fit", 1),
        ("order_value_quantiles", 1),
        ("gold_latest_rows", 1),
        ("topic_peek", 0),
    ],
)
def test_number_of_shuffles(spark, sample_dir, name, expected):
    assert count_shuffles(all_jobs()[name](spark, sample_dir)) == expected


def test_delivery_join_shuffles_each_input_once(spark, sample_dir):
    history_df = inputs.read_bronze_history(spark, sample_dir)
    assert (
        count_shuffles(
            with_delivery(history_df, inputs.read_delivery_reports(spark, sample_dir))
        )
        == 2
    )


def test_gold_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(
        gold_from_history(inputs.read_bronze_history(spark, sample_dir))
    )
    assert "GreaterThan(quantity,0)" in re.search("PushedFilters: .*", plan)[0]
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == 10


def test_gold_latest_rows_pushes_down_time_filter_and_avoids_global_sort(
    spark, large_sample_dir
):
    plan = get_physical_plan(all_jobs()["gold_latest_rows"](spark, large_sample_dir))
    assert "GreaterThanOrEqual(ingestion_timestamp" in plan
    assert "TakeOrderedAndProject" in plan


def test_month_export_uses_partition_pruning(spark, lake):
    rebuild_silver(df_from_rows(spark, [make_bronze_row()]), lake)
    plan = get_physical_plan(get_month_records(lake.silver.read(), 2020, 1))
    assert re.search(r"PartitionFilters: .*year#\d+ = 2020.*month#\d+ = 1", plan)


def test_filters_do_not_reparse_rows(spark, sample_dir):
    messages_plan = get_physical_plan(
        to_silver(to_bronze(inputs.open_order_topic(spark, sample_dir).read(spark)))
    )
    records_plan = get_physical_plan(
        accepted(validate_records(inputs.export_records(spark, sample_dir)))
    )
    assert messages_plan.count("columnNameOfCorruptRecord") == 1
    assert records_plan.count("regexp_extract_all") == 1
    assert "Python" not in messages_plan + records_plan
