"""Parsing and validation of CSV records against their source file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import parse_decimal, parse_integer, split_fields
from tillhouse.functions.sql_text import (
    expand_struct,
    first_matching_label_sql,
    let,
    named_struct,
    string_array,
)
from tillhouse.operators.lookup import Lookup
from tillhouse.schemas import (
    DOUBLE,
    INT,
    NUMERIC_FIELDS,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    WIRE_NAMES,
)

HEADER = "header"
BLANK = "blank"
ACCEPTED = "accepted"
BAD_HEADER = "bad_header"
BAD_NUMBER = "bad_number"
UNCLOSED_QUOTE = "unclosed_quote"
REJECTION_REASONS = (BAD_HEADER, BAD_NUMBER, UNCLOSED_QUOTE)

_PARSERS = {INT: parse_integer, DOUBLE: parse_decimal}


def validate_records(records: DataFrame) -> DataFrame:
    """Validate records, adding `outcome`, `header_ok`, `bad_field` and the order columns.

    Fields are resolved by name, so files may reorder columns or include extra ones. A record is
    rejected if its file's header is missing an order field or if any of its six numeric fields
    fails to parse; `bad_field` names the first such field. Strings are left unchanged, and fields
    missing from a short record are null. Records from `read_csv_records` also have a `line_no`,
    and are rejected if a quote is still unclosed at the end of the file.
    """
    if "line_no" not in records.columns:
        records = records.selectExpr(
            "*", "bigint(NULL) AS line_no", "false AS unclosed_quote"
        )
    field_exprs = {}
    for index, field in enumerate(ORDER_FIELDS):
        raw_value = f"get(fields, positions[{index}])"
        field_exprs[field.column] = (
            _PARSERS[field.kind](raw_value) if field.kind in _PARSERS else raw_value
        )
    order_expr = expand_struct(
        let("fields", split_fields("record_text"), named_struct(field_exprs))
    )

    missing_field = f"if(positions IS NULL, '{WIRE_NAMES[0]}', missing)"
    invalid_field = first_matching_label_sql(
        {field.wire: f"{field.column} IS NULL" for field in NUMERIC_FIELDS}
    )
    outcome = first_matching_label_sql(
        {
            HEADER: "record_no = 0",
            BLANK: "record_text = ''",
            UNCLOSED_QUOTE: "unclosed_quote",
            BAD_HEADER: "missing IS NOT NULL",
            BAD_NUMBER: f"{invalid_field} IS NOT NULL",
            ACCEPTED: "true",
        }
    )
    return (
        Lookup(_resolve_header_positions(records), "file_id")
        .join(records, "left")
        .withColumn("missing", F.expr(missing_field))
        .selectExpr("*", order_expr)
        .selectExpr(
            *records.columns,
            f"{outcome} AS outcome",
            "missing IS NULL AS header_ok",
            f"coalesce(missing, {invalid_field}) AS bad_field",
            *ORDER_COLUMNS,
        )
    )


def is_accepted() -> Column:
    """Check whether a record passed validation and can be published."""
    return F.col("outcome") == ACCEPTED


def is_rejected() -> Column:
    """Check whether a record failed validation and should be quarantined."""
    return F.col("outcome").isin(*REJECTION_REASONS)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter(is_accepted())


def _resolve_header_positions(records: DataFrame) -> DataFrame:
    """Return each order field's column index and the first missing field, per file.

    Duplicate column names resolve to the last occurrence.
    """
    required_names = string_array(WIRE_NAMES)
    index_expr = "int(size(backwards) - array_position(backwards, name))"
    return (
        records.filter("record_no = 0")
        .selectExpr("file_id", f"reverse({split_fields('record_text')}) AS backwards")
        .selectExpr(
            "file_id",
            f"transform({required_names}, name -> {index_expr}) AS positions",
            f"get(array_except({required_names}, backwards), 0) AS missing",
        )
    )
