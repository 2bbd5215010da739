"""Tests that table writes and catalog changes are atomic and idempotent."""

import re

import pytest
from pyspark.sql import functions as F

from tests.rows import make_bronze_row, df_from_rows, make_message, df_from_columns
from tests.support import get_data_file_mtimes, get_physical_plan, collect_tuples
from tillhouse.maintenance.compaction import compact_silver
from tillhouse.maintenance.partitions import backfill_year, load_silver
from tillhouse.maintenance.rebuild import compute_catalog_totals, rebuild_layers
from tillhouse.plans.layers import to_bronze, to_silver
from tillhouse.schemas import GOLD, GOLD_FIELDS, LONG, SILVER, schema_of
from tillhouse.sources import storage
from tillhouse.sources.catalog import GOLD_TABLE, GOLD_VIEW, SILVER_TABLE, Catalog
from tillhouse.sources.tables import KeyedTable
from tillhouse.streaming.layers import start_silver

AMOUNTS_SCHEMA = schema_of(shop=LONG, amount=LONG)


def amounts(spark, *rows):
    shops, values = zip(*rows)
    return df_from_columns(spark, shop=shops, amount=values)


def inject_task_failure(df):
    return df.withColumn(
        "amount", F.expr("if(amount > 0, raise_error('lost task'), 0L)")
    )


@pytest.fixture
def table(spark, lake):
    table = lake.table("amounts", AMOUNTS_SCHEMA, partition_by=["shop"])
    table.append(amounts(spark, (1, 10), (2, 20), (None, 30)))
    return table


@pytest.fixture
def totals(spark, lake):
    def sum_by_shop(df):
        return df.groupBy("shop").agg(F.sum("amount").alias("amount"))

    return KeyedTable(
        spark, lake.folder("totals"), AMOUNTS_SCHEMA, ["shop"], sum_by_shop
    )


@pytest.fixture
def catalog(lake):
    return Catalog(lake, "test_tables")


def test_table_is_empty_before_first_write(lake, totals):
    assert lake.silver.read().isEmpty() and totals.read().isEmpty()


def test_replace_hides_previous_versions_without_deleting_files(spark, table):
    original_files = get_data_file_mtimes(table.path)
    for version in range(1, 5):
        table.replace(amounts(spark, (7, version)))
        assert collect_tuples(table.read()) == [(7, version)]
        assert collect_tuples(
            spark.read.parquet(table.path), *AMOUNTS_SCHEMA.names
        ) == [(7, version)]
    assert {file.name for file in original_files} <= {
        file.name for file in get_data_file_mtimes(table.path)
    }
    assert len(table.unused_folders()) == 4


@pytest.mark.parametrize(("moves", "shops"), [(1, [None, 1, 2]), (4, [2, 3])])
def test_interrupted_partition_swap_does_not_lose_rows(
    spark, table, monkeypatch, moves, shops
):
    allowed_moves = iter(range(moves))

    def move_or_fail(spark, source, target, original_move=storage.move):
        if "shop=" in source and next(allowed_moves, None) is None:
            raise OSError("the disk is gone")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "move", move_or_fail)
        table.replace(amounts(spark, (2, 21), (3, 31)))
    assert [shop for shop, _ in collect_tuples(table.read())] == shops
    assert len(table.unused_folders()) == (shops == [2, 3])
    table.append(amounts(spark, (4, 41)))
    assert collect_tuples(spark.read.parquet(table.path), *AMOUNTS_SCHEMA.names) == [
        (2, 21),
        (3, 31),
        (4, 41),
    ]


def test_failed_replace_leaves_table_unchanged(spark, table):
    original_rows = collect_tuples(table.read())
    with pytest.raises(Exception, match="lost task"):
        table.replace(inject_task_failure(amounts(spark, (1, 1))))
    assert collect_tuples(table.read()) == original_rows


def test_replaced_partitions_can_be_emptied_and_appended_to(spark, table):
    with table.replacing(
        [table.partition_name(1), table.partition_name(None)]
    ) as staging_table:
        staging_table.append(amounts(spark, (None, 31)))
    assert collect_tuples(table.read()) == [(None, 31), (2, 20)]
    table.append(amounts(spark, (1, 12), (2, 22)))
    assert collect_tuples(table.read()) == [(None, 31), (1, 12), (2, 20), (2, 22)]


def test_conflicting_concurrent_commit_is_rejected(spark, table):
    with pytest.raises(FileExistsError), table.replacing() as staging_table:
        staging_table.append(amounts(spark, (1, 1)))
        table.replace(amounts(spark, (2, 2)))
    assert collect_tuples(table.read()) == [(2, 2)]


def test_replaced_table_cannot_be_streamed(spark, table):
    table.replace(amounts(spark, (1, 1)))
    with pytest.raises(ValueError, match="cannot be streamed"):
        table.stream()


def test_upsert_is_idempotent_per_source_and_batch_id(spark, totals):
    batch = amounts(spark, (1, 10), (1, 5), (None, 1))
    batch_keys = [
        ("topic", 0),
        ("topic", 0),
        ("history", 0),
        ("topic", 1),
        ("topic", 0),
    ]
    assert [totals.upsert(batch, *key) for key in batch_keys] == [
        True,
        False,
        True,
        True,
        False,
    ]
    assert collect_tuples(totals.read()) == [(None, 3), (1, 45)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, totals):
    totals.upsert(amounts(spark, (1, 10)), "topic", 0)
    with pytest.raises(Exception, match="lost task"):
        totals.upsert(inject_task_failure(amounts(spark, (1, 5))), "topic", 1)
    assert collect_tuples(totals.read()) == [(1, 10)]
    assert totals.upsert(amounts(spark, (1, 5)), "topic", 1)
    assert collect_tuples(totals.read()) == [(1, 15)]


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, totals):
    totals.upsert(amounts(spark, *((shop, 100) for shop in range(5000))), "history")
    base_files = set(totals.read().inputFiles())
    for batch_id in range(4):
        totals.upsert(amounts(spark, (1, 1)), "topic", batch_id)
    assert collect_tuples(totals.read().filter("amount <> 100")) == [(1, 104)]
    assert len(set(totals.read().inputFiles()) ^ base_files) == 1
    active_paths = " ".join(totals.read().inputFiles())
    assert totals.unused_folders() and not any(
        f in active_paths for f in totals.unused_folders()
    )


def test_read_after_small_upsert_shuffles_only_changed_keys(spark, totals):
    totals.upsert(
        amounts(spark, *((shop, 100) for shop in (None, *range(5000)))), "history"
    )
    totals.upsert(amounts(spark, (None, 1), (1, 2), (-5, 3)), "topic")
    assert collect_tuples(totals.read().filter("amount <> 100")) == [
        (None, 101),
        (-5, 3),
        (1, 102),
    ]
    plan_tree = get_physical_plan(totals.read()).partition("\n\n")[0]
    assert re.search(r"Union.*\n.*BroadcastHashJoin LeftAnti", plan_tree)
    assert (
        "BroadcastHashJoin LeftSemi" in plan_tree and "SortMergeJoin" not in plan_tree
    )


def test_catalog_setup_is_idempotent(spark, lake, catalog):
    bronze = df_from_rows(
        spark,
        [
            make_bronze_row(),
            make_bronze_row(order_date="?"),
            make_bronze_row(quantity=-1),
        ],
    )
    lake.bronze.append(bronze)
    rebuild_layers(bronze, lake)
    original_mtimes = get_data_file_mtimes(lake.root)
    for _ in range(2):
        catalog.set_up()
        assert collect_tuples(
            compute_catalog_totals(catalog), "object_name", "row_count", "units"
        ) == [
            ("bronze_sales", 3, 3),
            ("gold_sales", 1, 4),
            ("gold_sales_view", 1, 4),
            ("silver_sales", 2, 4),
        ]
    assert get_data_file_mtimes(lake.root) == original_mtimes
    assert catalog.read(GOLD_TABLE).columns == GOLD.names
    assert catalog.read(GOLD_VIEW).columns == [
        view_col for _, view_col, _ in GOLD_FIELDS
    ]


def test_partitions_are_visible_in_catalog_after_registration(spark, lake, catalog):
    def make_silver_df(*order_dates):
        return to_silver(
            df_from_rows(
                spark, (make_bronze_row(order_date=day) for day in order_dates)
            )
        )

    assert load_silver(make_silver_df("2020-01-05"), catalog) == ["year=2020/month=1"]
    lake.silver.append(make_silver_df("2020-01-06", "2021-03-01", None))
    assert catalog.read(SILVER_TABLE).count() == 2
    assert catalog.declare_silver() == [
        "year=2021/month=3",
        lake.silver.partition_name(None, None),
    ]
    assert catalog.declare_silver() == []
    assert catalog.read(SILVER_TABLE).count() == 4


def test_registered_tables_reflect_rebuilds_backfills_and_compactions(
    spark, lake, catalog
):
    def make_orders_df(order_id, *order_dates):
        return df_from_rows(
            spark,
            (make_bronze_row(order_id=order_id, order_date=day) for day in order_dates),
        )

    def assert_silver_rows(*expected):
        catalog_df = spark.table(f"{catalog.database}.{SILVER_TABLE}")
        for df in (catalog_df, spark.read.parquet(lake.silver.path)):
            assert collect_tuples(df, "year", "order_id") == list(expected)

    catalog.set_up()
    for order_dates in (["2018-01-01"], ["2019-01-05", "2020-02-05", None]):
        rebuild_layers(make_orders_df("rebuilt", *order_dates), lake)
        view_df = spark.table(f"{catalog.database}.{GOLD_VIEW}")
        parquet_df = spark.read.parquet(lake.gold.path)
        assert (
            collect_tuples(view_df, "total_orders")
            == collect_tuples(parquet_df, "TotalOrders")
            == [(len(order_dates),)]
        )
    assert_silver_rows((None, "rebuilt"), (2019, "rebuilt"), (2020, "rebuilt"))

    backfill_year(make_orders_df("filled", "2020-03-05"), lake, 2020)
    assert_silver_rows((None, "rebuilt"), (2019, "rebuilt"), (2020, "filled"))

    lake.silver.append(to_silver(make_orders_df("added", None)))
    compact_silver(lake)
    assert_silver_rows(
        (None, "added"), (None, "rebuilt"), (2019, "rebuilt"), (2020, "filled")
    )


@pytest.mark.parametrize("declared_first", [True, False])
def test_catalog_registers_partitions_written_by_stream(
    feed, lake, catalog, declared_first
):
    if declared_first:
        catalog.declare_silver()
    for month in (1, 2):
        messages = feed.deliver(make_message(order_date=f"2020-0{month}-05"))
        start_silver(to_bronze(messages), lake).awaitTermination()
        assert catalog.declare_silver() == [f"year=2020/month={month}"]
    assert collect_tuples(catalog.read(SILVER_TABLE), *SILVER.names) == collect_tuples(
        lake.silver.read()
    )
