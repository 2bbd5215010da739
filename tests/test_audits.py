"""Test the data quality audits on boundary cases that their optimisations could get wrong."""

import random
from itertools import pairwise

from tests.rows import (
    INFINITY,
    NAN,
    at,
    make_bronze_row,
    make_envelope,
    df_from_rows,
    df_from_columns,
)
from tests.support import collect_tuples
from tillhouse.quality.feed import with_arrival_lateness, is_too_late, find_offset_gaps
from tillhouse.quality.profile import find_frequent_values
from tillhouse.quality.rules import audit_silver_rules, reconcile, silver_rejects
from tillhouse.schemas import MESSAGE


def test_finds_offset_gaps_within_and_across_bitmap_words_and_slices(spark):
    rng = random.Random(17)
    offsets_by_partition = {
        0: sorted(
            set(range(2**40, 2**40 + 2000))
            - {2**40 + n for n in (63, 128, 511, 512, 1998)}
        ),
        1: sorted(rng.sample(range(3000), 200)),
        2: [*range(64), *range(128, 192), 2**62],
        3: [5],
    }
    positions = [
        (partition, offset)
        for partition, values in offsets_by_partition.items()
        for offset in values
    ]
    partitions, offsets = zip(*positions, *positions[::7])
    messages_df = df_from_columns(
        spark, kafka_partition=partitions, kafka_offset=offsets
    )
    assert collect_tuples(find_offset_gaps(messages_df, slice_bits=2)) == [
        (partition, low + 1, high - 1, high - low - 1)
        for partition, values in offsets_by_partition.items()
        for low, high in pairwise(values)
        if high - low > 1
    ]


def test_lateness_is_computed_per_partition_across_slices(spark):
    events = [(0, 30), (0, 21), (0, 20), (0, 25), (0, 19.99), (1, 0), (0, 31), (0, 20)]
    rows = (
        make_envelope(minute, partition, n)
        for n, (partition, minute) in enumerate(events)
    )
    late_df = with_arrival_lateness(
        df_from_rows(spark, rows, MESSAGE), slice_bits=1
    ).filter(is_too_late())
    assert collect_tuples(late_df, "kafka_offset", "newest_before") == [
        (4, at(30)),
        (7, at(31)),
    ]


def test_reconciliation_matches_brute_force(spark):
    rng = random.Random(19)

    def make_orders(count, ids):
        totals = [NAN, INFINITY, None, *(10 + rng.random() / 25 for _ in range(60))]
        return [
            (rng.choice(ids), rng.randint(1, 2), rng.choice(totals))
            for _ in range(count)
        ]

    def to_df(rows):
        return df_from_columns(
            spark, **dict(zip(("order_id", "quantity", "total_amount"), zip(*rows)))
        )

    def rows_match(a, b):
        return a[1] == b[1] and None not in (a[2], b[2]) and abs(a[2] - b[2]) < 0.005

    ids = [None, "", *(f"O-{n}" for n in range(300))]
    exported = make_orders(500, ids)
    stored = make_orders(2500, ids[:280])
    expected = []
    for order_id in sorted({row[0] for row in exported if row[0]}):
        exported_rows, stored_rows = (
            [row for row in rows if row[0] == order_id] for rows in (exported, stored)
        )
        matched = all(any(rows_match(a, b) for b in stored_rows) for a in exported_rows)
        status = "matched" if matched else "different" if stored_rows else "missing"
        expected.append((order_id, len(exported_rows), len(stored_rows), status))
    assert collect_tuples(reconcile(to_df(exported), to_df(stored))) == expected
    assert {row[3] for row in expected} == {"matched", "different", "missing"}


def test_finds_value_at_one_percent_threshold_in_long_tail(spark):
    values = (
        ["just"] * 200
        + ["almost"] * 199
        + [None] * 5000
        + [str(n) for n in range(14_601)]
    )
    frequent_df = find_frequent_values(
        df_from_columns(spark, seller_id=values), ["seller_id"]
    )
    assert collect_tuples(frequent_df) == [("seller_id", "just", 200, 20_000)]


def test_silver_rejects_are_stored_with_first_failed_rule(spark, lake):
    amounts = [(None, None), (0.0, None), (NAN, None), (1.0, 0), (NAN, 1)]
    rows = [
        make_bronze_row(total_amount=total, quantity=quantity)
        for total, quantity in amounts
    ]
    audit_silver_rules(df_from_rows(spark, rows), lake)
    outcomes = (
        "total_missing",
        "total_not_positive",
        "quantity_missing",
        "quantity_not_positive",
    )
    expected = [(row["kafka_offset"], outcome) for row, outcome in zip(rows, outcomes)]
    assert (
        collect_tuples(silver_rejects(lake).read(), "kafka_offset", "outcome")
        == expected
    )
