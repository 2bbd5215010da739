"""Tests for the silver and gold transformations, using hand-computed expected results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    INFINITY,
    NAN,
    DEFAULT_ORDER,
    arrow,
    at,
    make_bronze_row,
    df_from_rows,
)
from tests.support import assert_same_rows, get_data_file_mtimes, collect_tuples
from tillhouse.plans.layers import gold_from_history, to_silver
from tillhouse.schemas import BRONZE, SILVER
from tillhouse.session import settings


@pytest.mark.parametrize(("codec", "suffix"), [("none", ".json"), ("lz4", ".lz4")])
def test_bronze_round_trip_is_lossless(spark, lake, codec, suffix):
    rows = [
        make_bronze_row(1 / 7, customer_name="", product_name='"\\\n\r😀', city="NaN"),
        make_bronze_row(
            unit_price=NAN, discount=INFINITY, tax=-INFINITY, total_amount=0.1 + 0.2
        ),
        make_bronze_row(**dict.fromkeys(DEFAULT_ORDER)),
    ]
    with settings(spark, {"spark.tillhouse.bronzeCompression": codec}):
        lake.bronze.append(df_from_rows(spark, rows))
    assert {file.suffix for file in get_data_file_mtimes(lake.bronze.path)} == {suffix}
    assert_same_rows(lake.bronze.read().toArrow(), arrow(rows, BRONZE))


def test_silver_requires_positive_quantity_and_total(spark):
    invalid_rows = [make_bronze_row(quantity=value) for value in (0, -1, None)]
    invalid_rows += [
        make_bronze_row(total_amount=value) for value in (0.0, -0.01, -INFINITY, None)
    ]
    valid_rows = [
        make_bronze_row(total_amount=value, order_id="kept")
        for value in (0.01, NAN, INFINITY)
    ]
    assert (
        collect_tuples(
            to_silver(df_from_rows(spark, invalid_rows + valid_rows)), "order_id"
        )
        == [("kept",)] * 3
    )


def test_silver_adds_calendar_and_revenue_columns(spark):
    rows = [
        make_bronze_row(order_date="2020-02-29"),
        make_bronze_row(order_date="2021-10-03", discount=None),
    ]
    silver_df = to_silver(df_from_rows(spark, rows))
    assert silver_df.schema.simpleString() == SILVER.simpleString()
    assert collect_tuples(silver_df, "order_date", *SILVER.names[-8:-1]) == [
        (date(2020, 2, 29), 2020, 2, 1, 7, 20.0, 5.0, 15.0),
        (date(2021, 10, 3), 2021, 10, 4, 1, 20.0, None, None),
    ]


def test_rows_with_invalid_dates_go_to_null_partition(spark, lake):
    invalid_dates = [
        "2021-02-29",
        "2020-13-01",
        "2020-1-5",
        "2020-01-05 10:00",
        "2020-01-05\n",
        "2020",
    ]
    invalid_dates += [" 2020-01-05", "05/01/2020", "0000-01-01", "٢٠٢٠-٠١-٠٥", "", None]
    lake.silver.append(
        to_silver(
            df_from_rows(
                spark, (make_bronze_row(order_date=text) for text in invalid_dates)
            )
        )
    )
    stored_rows = collect_tuples(
        lake.silver.read("_metadata.file_path"), "order_date", "year", "file_path"
    )
    assert [row[:2] for row in stored_rows] == [(None, None)] * len(invalid_dates)
    assert all(lake.silver.partition_name(None, None) in row[2] for row in stored_rows)


def test_gold_aggregates(spark):
    rows = [
        make_bronze_row(0),
        make_bronze_row(
            0.5, order_id=None, customer_id="C-2", total_amount=40.0, unit_price=None
        ),
        make_bronze_row(0.999, customer_id=None, quantity=4, total_amount=30.0),
        make_bronze_row(1, category=None, discount=None),
    ]
    assert collect_tuples(gold_from_history(df_from_rows(spark, rows))) == [
        (at(0), at(1), "Home", "Veland", "Card", 2, 8, 90.0, 45.0, 30.0, 2),
        (at(1), at(2), None, "Veland", "Card", 1, 2, 20.0, None, 20.0, 1),
    ]


def test_nan_total_propagates_to_group_revenue(spark):
    gold_row = gold_from_history(
        df_from_rows(spark, [make_bronze_row(), make_bronze_row(total_amount=NAN)])
    ).first()
    assert math.isnan(gold_row.total_revenue) and math.isnan(gold_row.avg_order_value)
    assert (gold_row.total_orders, gold_row.total_net_revenue) == (2, 30.0)


def test_distinct_customer_count_is_within_five_percent_for_large_groups(spark):
    columns = {name: F.lit(value) for name, value in make_bronze_row().items()}
    columns |= {
        "customer_id": F.expr("'C-' || id"),
        "category": F.expr("string(id div 2000)"),
    }
    gold_df = gold_from_history(spark.range(200 * 2000).withColumns(columns))
    counts = collect_tuples(gold_df, "unique_customers")
    assert len(counts) == 200 and 1900 <= counts[0][0] <= counts[-1][0] <= 2100
