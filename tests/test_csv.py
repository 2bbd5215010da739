"""Check that CSV record and field parsing matches Python's csv module and that casts are strict."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import AnalysisException

from tests.rows import (
    INFINITY,
    NAN,
    DEFAULT_ORDER,
    make_csv_line,
    make_export_records,
    df_from_rows,
    df_from_columns,
)
from tests.support import same_value, collect_tuples
from tillhouse.functions.csv_text import parse_decimal, parse_integer, split_fields
from tillhouse.ingest.publish import count_records_per_file
from tillhouse.plans.records import validate_records
from tillhouse.schemas import EXPORT_RECORD, WIRE_NAMES
from tillhouse.session import settings
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import list_csv_files, read_csv_records

HEADER = ",".join(WIRE_NAMES)

# (input text, expected integer, expected decimal)
NUMBER_CASES = [
    ("7", 7, 7.0),
    (" +007 ", 7, 7.0),
    ("-9223372036854775808", -(2**63), -(2.0**63)),
    ("9223372036854775808", None, 2.0**63),
    ("3.0", None, 3.0),
    (".5", None, 0.5),
    ("5.", None, 5.0),
    ("-1.25E+2", None, -125.0),
    ("1e999", None, INFINITY),
    (" nAn", None, NAN),
    ("-nan", None, NAN),
    ("+INF ", None, INFINITY),
    ("-Infinity", None, -INFINITY),
    *(
        (text, None, None)
        for text in ("", " ", ".", "e5", "1e", "two", "$12.50", "1,000", "1_000")
    ),
    *(
        (text, None, None)
        for text in ("2d", "2f", "0x1p3", "1 2", "--1", "٣", "infinit")
    ),
]


def test_parses_integers_and_decimals(spark):
    texts_df = df_from_columns(spark, text=[text for text, _, _ in NUMBER_CASES])
    actual = collect_tuples(
        texts_df.selectExpr("text", parse_integer("text"), parse_decimal("text"))
    )
    for row, expected in zip(actual, sorted(NUMBER_CASES), strict=True):
        assert all(map(same_value, row, expected)), row


def test_split_fields_matches_csv_module_on_random_records(spark):
    rng = random.Random(5)
    records = {
        "".join(rng.choices('ab ,,"""\\é', k=rng.randint(1, 14))) for _ in range(5000)
    }
    records |= {'"a\nb",c', '"a\r\n', 'a,"' + 'x""' * 40_000 + '",b'}
    parsed_df = df_from_columns(spark, text=list(records)).selectExpr(
        "text", split_fields("text")
    )
    assert dict(collect_tuples(parsed_df)) == {
        text: next(csv.reader([text])) for text in records
    }


def test_validates_each_record_against_its_file_header(spark):
    valid_line = make_csv_line()
    reversed_lines = [
        ",".join(reversed(line.split(","))) for line in (HEADER, valid_line)
    ]
    short, shorter = (
        ",".join(valid_line.split(",")[:num_fields]) for num_fields in (15, 12)
    )
    records = [
        *make_export_records(
            1,
            HEADER,
            valid_line + ",surplus",
            "",
            short,
            shorter,
            HEADER,
            make_csv_line(city=""),
        ),
        *make_export_records(2, *reversed_lines),
        *make_export_records(3, HEADER + ",City", valid_line + ",Bex"),
        *make_export_records(
            4, HEADER.replace("Brand", "brand").replace("Tax", " Tax"), valid_line, ""
        ),
        *make_export_records(5, HEADER, valid_line)[1:],
        *make_export_records(6, HEADER),
    ]
    records_df = df_from_rows(spark, records, EXPORT_RECORD)
    validated_df = validate_records(records_df).filter("record_no > 0")
    assert collect_tuples(
        validated_df.filter("outcome = 'accepted'"), "file_id", "record_no", "city"
    ) == [
        (1, 1, "Arl"),
        (1, 3, None),
        (1, 6, ""),
        (2, 1, "Arl"),
        (3, 1, "Bex"),
    ]
    assert collect_tuples(
        validated_df.filter("outcome LIKE 'bad%'"), "file_id", "outcome", "bad_field"
    ) == [
        (1, "bad_number", "Quantity"),
        (1, "bad_number", "ShippingCost"),
        (4, "bad_header", "Brand"),
        (5, "bad_header", "OrderID"),
    ]
    assert collect_tuples(validated_df.filter("file_id = 2"), *DEFAULT_ORDER) == [
        tuple(DEFAULT_ORDER.values())
    ]
    assert collect_tuples(count_records_per_file(records_df)) == [
        (1, True, 6, 1, 3, 2),
        (2, True, 1, 0, 1, 0),
        (3, True, 1, 0, 1, 0),
        (4, False, 2, 1, 0, 1),
        (5, False, 1, 0, 0, 1),
        (6, True, 0, 0, 0, 0),
    ]


def test_preserves_quoted_newlines_across_input_splits(spark, tmp_path):
    rng = random.Random(11)
    fragments = ["a", "é", ",", ",", '"', '"', "\n", "\r\n"]
    texts = {
        f"{n}.csv": "".join(rng.choices(fragments, k=3000)) + 'a"' for n in range(2)
    }
    texts["long.csv"] = 'head\n"' + "one line of a long field\n" * 200 + '",b\n\nlast\n'
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    texts["packed.csv.gz"] = texts["0.csv"]
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(texts["0.csv"].encode()))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = read_csv_records(spark, str(tmp_path))
    parsed_df = records_df.join(
        list_csv_files(spark, str(tmp_path)), "file_id"
    ).selectExpr(
        "substring_index(file_path, '/', -1)", "record_no", split_fields("record_text")
    )
    assert collect_tuples(parsed_df) == [
        (name, record_no, fields or [""])
        for name, text in sorted(texts.items())
        for record_no, fields in enumerate(csv.reader(io.StringIO(text, newline=None)))
    ]


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_records(spark, str(tmp_path / "absent.csv"))


def test_unclosed_quote_terminates_record_at_end_of_line(spark, tmp_path):
    lines = ["head", '"two', 'lines",b,"stray', *['a,"",b""c', ""] * 150]
    (tmp_path / "a.csv").write_bytes("\r".join(lines).encode() + b"\r")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = read_csv_records(spark, str(tmp_path))
    assert collect_tuples(
        records_df, "record_no", "line_no", "record_text", "unclosed_quote"
    ) == [
        (0, 1, "head", False),
        (1, 2, '"two\nlines",b,"stray', True),
        *(
            (line_no - 2, line_no, text, False)
            for line_no, text in enumerate(lines[3:], 4)
        ),
    ]


def test_oversized_quoted_record_raises_with_line_number(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MOST_RECORD_BYTES", 100)
    (tmp_path / "a.csv").write_text('head\n"' + "line\n" * 50 + '"')
    with pytest.raises(Exception, match="record at line 2 of file"):
        read_csv_records(spark, str(tmp_path)).collect()
