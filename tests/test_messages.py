"""Test decoding, quarantine and schema drift against Python's JSON parser, including corrupt payloads."""

import json
import random
from collections import Counter
from contextlib import suppress

import pytest

from tests.rows import (
    INFINITY,
    NAN,
    DEFAULT_ORDER,
    arrow,
    make_bronze_row,
    make_envelope,
    df_from_rows,
    payload,
)
from tests.support import assert_same_rows, run_sql, same_value, collect_tuples
from tillhouse.maintenance.repairs import message_repair
from tillhouse.plans.messages import decode_orders, encode_orders
from tillhouse.quality.feed import profile_payload_fields
from tillhouse.quality.peek import peek_messages
from tillhouse.schemas import (
    INT,
    MESSAGE,
    NUMERIC_FIELDS,
    ORDER_FIELDS,
    TEXT,
    WIRE_NAMES,
)
from tillhouse.streaming.quarantine import find_invalid_messages

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
VALID_PAYLOAD = payload()


def with_members(members: str) -> bytes:
    return VALID_PAYLOAD[:-1] + f", {members}}}".encode()


# Synthetic payloads, deliberately corrupted for these tests.
EDGE_CASE_PAYLOADS = [
    *(None, b"", b" ", b"null", b"5", b'"text"', b"[]", b"{}", b"{", b"}"),
    *(
        VALID_PAYLOAD + suffix
        for suffix in (b"\n", b" x", b"}", b",", b"{}", b"]", b',{"closed":""}]', b"\0")
    ),
    *(prefix + VALID_PAYLOAD for prefix in (b" \t\n", b"\xef\xbb\xbf", b"x", b"{}")),
    b"[" + VALID_PAYLOAD + b"]",
    VALID_PAYLOAD.replace(b'"', b"'"),
    VALID_PAYLOAD.replace(b"Lamp", b"L\xffmp"),
    VALID_PAYLOAD.replace(b"Lamp", b"La\nmp"),
    VALID_PAYLOAD.replace(b"Lamp", b"La\\qmp"),
    VALID_PAYLOAD.replace(b"OrderID", b"orderid"),
    VALID_PAYLOAD.replace(b"OrderID", b"Order\\u0049D"),
    VALID_PAYLOAD.decode().encode("utf-16"),
    *(
        payload(quantity=v)
        for v in (3.0, "7", "", True, [1], None, NAN, 2**31, -(2**31), 10**30)
    ),
    *(
        payload(tax=v)
        for v in ("1.5", "NaN", "Infinity", "", False, {}, NAN, -INFINITY, 7, 10**30)
    ),
    *(
        payload(brand=v)
        for v in (5, 2.5, True, "", " ", 'a"} b', "\\", "😀", "\0", "x" * 100_000)
    ),
    *(payload(brand=v) for v in ([1, "a", None], {"a": {"Quantity": 9}})),
    *map(
        with_members,
        ('"Quantity": 5', '"Quantity": "5"', '"Quantity": null', '"City": "Bex"'),
    ),
    *map(
        with_members,
        ('"Tax": 1e2', '"Tax": 01', '"Tax": .5', '"Tax": +1', '"Tax": nan', ""),
    ),
    *map(
        with_members,
        ('"_misfit": "x"', '"closed": 1', '"": 1', '" a\\" b": []', '"City": null'),
    ),
    b'{"Quantity": "x", ' + VALID_PAYLOAD[1:],
]


def make_corrupted_payloads(count: int) -> list[bytes]:
    rng = random.Random(3)
    fragments = [b"", b"\xc3", b"null", *(bytes([byte]) for byte in b'{}[]",:\\ 1-.e')]
    positions = (rng.randrange(len(VALID_PAYLOAD)) for _ in range(count))
    return [
        VALID_PAYLOAD[:n]
        + rng.choice(fragments)
        + VALID_PAYLOAD[n + rng.randrange(3) :]
        for n in positions
    ]


PAYLOADS = EDGE_CASE_PAYLOADS + make_corrupted_payloads(3000)


def parse_json_object(body: bytes | None) -> dict | None:
    try:
        parsed = json.loads((body or b"").decode())
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def reference_field_value(members: dict | None, field):
    value = (members or {}).get(field.wire)
    if field.kind == INT:
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if field.kind != TEXT:
        return float(value) if type(value) in (int, float) else None
    return (
        value
        if type(value) in (str, type(None))
        else json.dumps(value, separators=(",", ":"))
    )


def reference_payload_error(body: bytes | None) -> tuple | None:
    members = parse_json_object(body)
    if members is None:
        return ("malformed" if body else "empty"), None
    if missing := [name for name in WIRE_NAMES if name not in members]:
        return "missing_field", missing[0]
    for field in NUMERIC_FIELDS:
        if (
            members[field.wire] is not None
            and reference_field_value(members, field) is None
        ):
            return "wrong_type", field.wire
    return None


@pytest.fixture(scope="module")
def messages(spark):
    rows = (
        make_envelope(offset=n) | {"payload": body} for n, body in enumerate(PAYLOADS)
    )
    return df_from_rows(spark, rows, MESSAGE)


@pytest.mark.parametrize(
    "columns", [tuple(DEFAULT_ORDER), ("brand",), ("quantity", "tax", "city")]
)
def test_decoding_matches_reference_parser(messages, columns):
    fields = [field for field in ORDER_FIELDS if field.column in columns]
    decoded_rows = decode_orders(messages, columns).toArrow().to_pylist()
    mismatches = [
        (row["payload"], field.wire, row[field.column])
        for row in decoded_rows
        for field in fields
        if not same_value(
            row[field.column],
            reference_field_value(parse_json_object(row["payload"]), field),
        )
    ]
    assert len(decoded_rows) == len(PAYLOADS)
    assert not mismatches[:3]


def test_invalid_messages_include_error_reason_and_original_payload(messages):
    errors = (
        (n, body, reference_payload_error(body)) for n, body in enumerate(PAYLOADS)
    )
    expected = [(n, body, *error) for n, body, error in errors if error]
    actual = collect_tuples(
        find_invalid_messages(messages),
        "kafka_offset",
        "payload",
        "reason",
        "bad_field",
    )
    assert actual == expected
    assert {row[2] for row in actual} == {
        "empty",
        "malformed",
        "missing_field",
        "wrong_type",
    }


def test_schema_drift_counts_use_last_value_of_duplicate_keys(messages):
    members = (
        member
        for body in PAYLOADS
        for member in (parse_json_object(body) or {}).items()
    )
    counts = Counter((name, JSON_TYPES[type(value)]) for name, value in members)
    expected = sorted(
        (*key, count, key[0] in WIRE_NAMES) for key, count in counts.items()
    )
    columns = "field_name", "json_type", "message_count", "is_declared"
    assert collect_tuples(profile_payload_fields(messages), *columns) == expected


def reference_lenient_value(members: dict, field):
    value = {name.lower(): value for name, value in members.items()}.get(
        field.wire.lower()
    )
    if field.kind != TEXT and type(value) is str:
        with suppress(ValueError):
            value = float(value)
    if field.kind == INT and type(value) is float and value.is_integer():
        value = int(value)
    return reference_field_value({field.wire: value}, field)


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_message_repair_matches_lenient_reference_parser(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for row in run_sql("FROM order_messages", data_dir).to_pylist():
        members = parse_json_object(row["payload"])
        if members and reference_payload_error(row["payload"]):
            strict_values = {
                field: reference_field_value(members, field) for field in ORDER_FIELDS
            }
            lenient_values = {
                f: reference_lenient_value(members, f)
                for f, v in strict_values.items()
                if v is None
            }
            if recovered_fields := [
                field.wire
                for field, value in lenient_values.items()
                if value is not None
            ]:
                order = {
                    field.column: value
                    for field, value in (strict_values | lenient_values).items()
                }
                expected.append(row | order | {"recovered": ",".join(recovered_fields)})
    repaired_df = message_repair(spark, data_dir)
    assert len(expected) > 10
    assert_same_rows(repaired_df.toArrow(), arrow(expected, repaired_df.schema))


def test_encoding_writes_all_fields_as_parseable_json(spark):
    overrides = [
        {},
        dict.fromkeys(DEFAULT_ORDER),
        {
            "tax": NAN,
            "discount": -INFINITY,
            "unit_price": None,
            "brand": 'x,"Tax":"NaN"',
        },
        {
            "total_amount": 0.1 + 0.2,
            "city": "",
            "state": "NaN",
            "customer_name": "é😀\n\\",
        },
    ]
    rows = [make_bronze_row(**override) for override in overrides]
    encoded_rows = collect_tuples(
        encode_orders(df_from_rows(spark, rows)), "kafka_offset", "payload"
    )
    for row, (_, body) in zip(rows, encoded_rows, strict=True):
        members = json.loads(body)
        assert tuple(members) == WIRE_NAMES
        assert all(
            same_value(members[field.wire], row[field.column]) for field in ORDER_FIELDS
        )


def test_peek_breaks_ties_by_partition_and_returns_null_for_invalid_utf8(spark):
    bodies = {
        (1, 5): b" raw ",
        (0, 5): b"\xff",
        (2, 4): None,
        (2, 5): b"beyond the third",
    }
    rows = (
        make_envelope(0, *partition_offset) | {"payload": body}
        for partition_offset, body in bodies.items()
    )
    preview_df = peek_messages(df_from_rows(spark, rows, MESSAGE), 3)
    actual = collect_tuples(preview_df, "peek_no", "kafka_partition", "payload_text")
    assert actual == [(1, 2, None), (2, 0, None), (3, 1, " raw ")]
