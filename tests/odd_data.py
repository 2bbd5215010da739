"""A small synthetic dataset that is far dirtier and more skewed than a real feed.

One hot key each for order, customer, product and seller accounts for a third of the rows. One
message is duplicated hundreds of times, timestamps tie and conflict, and every field includes
null, empty or invalid values.
"""

import csv
import io
import random
from datetime import date, timedelta

from tests.rows import INFINITY, NAN, at, make_envelope, make_export_records, payload
from tillhouse.analytics.customers import PLACEHOLDER_EMAIL
from tillhouse.schemas import ORDER_FIELDS, WIRE_NAMES

EDGE_CASE_TEXTS = [
    "",
    " pad ",
    'a "b", c',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "é",
    "～",
    "😀",
]
EDGE_CASE_DATES = [
    "2021-02-29",
    "2020-1-5",
    "15/01/2020",
    " 2020-01-15",
    "1970-01-01",
    "2018-12-30",
]
EDGE_CASE_VALUES = {
    "order_date": [*EDGE_CASE_DATES, "2022-01-01", "2020-02-29", "0000-01-01", ""],
    "quantity": [0, -1, 2**31 - 1],
    "unit_price": [NAN, INFINITY, 0.0, -4.0, 900.0, 0.5],
    "discount": [NAN, 15.0, -0.5, 1.0],
    "tax": [NAN, -INFINITY],
    "shipping_cost": [NAN, 0.0],
    "total_amount": [NAN, INFINITY, -INFINITY, 0.0, -3.0, 0.125],
    "category": ["", "home", "Home ", "～", "😀"],
    "order_status": ["", "PENDING", "cancelled", "RETURNED"],
}
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"not json",
    b"[1]",
    b"\xff{}",
    b"{}",
    b'{"orderid": "x", "n": [{}]}',
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for the four raw tables."""
    rng = random.Random(7)
    history = _make_history(rng)
    return {
        "bronze_orders": history,
        "order_messages": _make_messages(rng),
        "export_records": _make_exports(rng, history),
        "order_deliveries": _make_deliveries(rng),
    }


def _make_skewed_key(rng, prefix: str, cardinality: int) -> str:
    return f"{prefix}-{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _make_date(rng) -> str:
    days = rng.choice(
        [rng.randrange(1096), 365 + rng.randrange(31), 1095 - rng.randrange(60)]
    )
    return str(date(2019, 1, 1) + timedelta(days))


def _make_order(rng) -> dict:
    quantity = rng.randint(1, 4)
    price = rng.randint(32, 48) / 4
    discount = rng.choice([0.0, 0.1, 0.25, 0.5])
    order = {
        "order_id": _make_skewed_key(rng, "O", 400),
        "order_date": _make_date(rng),
        "customer_id": _make_skewed_key(rng, "C", 150),
        "customer_name": rng.choice(EDGE_CASE_TEXTS),
        "product_id": _make_skewed_key(rng, "P", 14),
        "product_name": rng.choice(["Lamp", "Desk", "x" * 5000, None]),
        "category": rng.choice(["Home", "Toys", "Books"]),
        "brand": _make_skewed_key(rng, "B", 9),
        "quantity": quantity,
        "unit_price": price,
        "discount": discount,
        "tax": 1.5,
        "shipping_cost": 2.0,
        "total_amount": round(quantity * price * (1 - discount) + 3.5, 2),
        "payment_method": rng.choice(["Card", "Cash"]),
        "order_status": rng.choice(
            ["Pending", "Shipped", "Delivered", "Cancelled", "Returned"]
        ),
        "city": rng.choice(["Arl", "Bex"]),
        "state": rng.choice(["North", "South"]),
        "country": rng.choice(["Veland", "Veland", "Orsia"]),
        "seller_id": _make_skewed_key(rng, "S", 8),
    }
    for column in order:
        if rng.random() < 0.06:
            order[column] = rng.choice(
                [None, None, *EDGE_CASE_VALUES.get(column, EDGE_CASE_TEXTS)]
            )
    return order


def _make_history(rng) -> list[dict]:
    rows = []
    for i, offset in enumerate(sorted(rng.sample(range(1500), 1200))):
        ingestion_minute = i // 3 - 480
        envelope = make_envelope(
            ingestion_minute - rng.choice([0, 0, 0.5, 1, -0.25, 45]), i % 7 // 3, offset
        )
        order = (
            {f.column: rows[-1][f.column] for f in ORDER_FIELDS}
            if i % 20 == 1
            else None
        )
        rows.append(
            envelope
            | (order or _make_order(rng))
            | {"ingestion_timestamp": at(ingestion_minute)}
        )
    repeated_row = next(
        row
        for row in rows
        if row["order_date"] == "2020-01-20" and row["quantity"] == 1
    )
    rows += rng.sample(rows, 40) + [repeated_row] * 400
    rng.shuffle(rows)
    return rows


def _make_messages(rng) -> list[dict]:
    minutes = [i / 4 for i in range(360, 640)] * 2 + [130] * 40 + [165, 170, 175.5] * 9
    rows = []
    for i, minute in enumerate(sorted(minutes)):
        body = payload(**_make_order(rng))
        body = rng.choice(
            [body] * 20
            + [
                rng.choice(MALFORMED_PAYLOADS),
                body[:90],
                body.replace(b'"Brand"', b'"brand"'),
            ]
            + [
                payload(quantity=rng.choice([3.0, "7", 2**31]), order_id=5),
                payload(tax="1.5"),
            ]
        )
        event_minute = minute - rng.choice([0] * 12 + [10, 11, 30, 200])
        rows.append(
            make_envelope(event_minute, i % 7 // 3, 1600 + i) | {"payload": body}
        )
    retries = rng.sample(rows, 30) + [rows[300]] * 200
    return rows + [row | {"kafka_offset": 3000 + i} for i, row in enumerate(retries)]


def _format_csv_line(values, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _make_exports(rng, history) -> list[dict]:
    wire_to_column = {field.wire: field.column for field in ORDER_FIELDS}
    file_specs = {
        1: (WIRE_NAMES, 300),
        2: (sorted(WIRE_NAMES), 60),
        3: (("Note", *WIRE_NAMES), 60),
        4: (WIRE_NAMES[:-1], 5),
        5: (WIRE_NAMES, 0),
    }
    rows = [{"file_id": 6, "record_no": 1, "record_text": "a file without a header"}]
    for file_id, (header, num_records) in file_specs.items():
        lines = [_format_csv_line(header)]
        for _ in range(num_records):
            order = rng.choice(
                [rng.choice(history), rng.choice(history), _make_order(rng)]
            )
            if rng.random() < 0.1:
                order = order | {
                    "quantity": rng.choice(["two", "3.0", " 2 ", 2**31, 2**63])
                }
            values = [order.get(wire_to_column.get(name)) for name in header]
            line = _format_csv_line(values)
            malformed_lines = [
                "",
                line + ',"open',
                _format_csv_line(values[:16]),
                lines[0],
            ]
            lines.append(
                rng.choice(
                    [
                        *malformed_lines,
                        _format_csv_line(values, csv.QUOTE_ALL),
                        *[line] * 20,
                    ]
                )
            )
        rows += make_export_records(file_id, *lines)
    return rows


def _make_deliveries(rng) -> list[dict]:
    rows = []
    for _ in range(500):
        email = f"m{rng.randrange(900)}@post.example"
        phone = f"{rng.randrange(900):03d}"
        rows.append(
            {
                "order_id": rng.choice(
                    [None, "", *[_make_skewed_key(rng, "O", 420)] * 20]
                ),
                "customer_id": rng.choice(
                    [None, "", *[f"C-{rng.randrange(300)}"] * 20]
                ),
                "shipment_provider": rng.choice(["Post", "POST", "Swift", None]),
                "delivery_date": rng.choice(
                    [None, *EDGE_CASE_DATES, *[_make_date(rng)] * 20]
                ),
                "feedback_score": rng.choice([None, 0, 1, 3, 5, 99]),
                "customer_email": rng.choice(
                    [email, f" {email.upper()}", "", PLACEHOLDER_EMAIL]
                ),
                "phone_number": rng.choice(
                    [f"+999 {phone}", f"(999) {phone}", "n/a", None]
                ),
            }
        )
    return rows + rng.sample(rows, 50)
