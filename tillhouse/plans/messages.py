"""Order serialization: one UTF-8 JSON object with the twelve order fields under their wire names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_text import (
    VALID_VALUE_PATTERNS,
    STRICT_JSON_OPTIONS,
    is_number_of_type,
    marked,
    parse_named_tokens,
    decode_utf8,
)
from tillhouse.functions.sql_text import (
    expand_struct,
    identifier,
    let,
    literal,
    named_struct,
)
from tillhouse.schemas import DOUBLE, ORDER_COLUMNS, ORDER_FIELDS, TEXT

_AMOUNTS = [field for field in ORDER_FIELDS if field.kind == DOUBLE]
_QUOTED_NON_FINITE = (
    rf'(,"(?:{"|".join(field.wire for field in _AMOUNTS)})":)"(NaN|-?Infinity)"'
)
_TEXT_AFTER_A_BRACE = r"\}[ \t\r\n]*+[^ \t\r\n]"


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.expr("bigint(coalesce(octet_length(payload), 0))")


def is_canonical_payload(*, with_nulls: bool) -> str:
    """Build a SQL predicate for payloads with exactly the order fields and types, in wire order.

    Most payloads qualify, and the regex match is several times cheaper than inspecting each field.
    """
    null_pattern = "|null" if with_nulls else ""
    field_patterns = (
        f'"{field.wire}": ?(?:{VALID_VALUE_PATTERNS[field.kind]}{null_pattern})'
        for field in ORDER_FIELDS
    )
    payload_pattern = literal(r"^\{" + ", ?".join(field_patterns) + r"\}\z")
    return f"coalesce({decode_utf8('payload')} RLIKE {payload_pattern}, false)"


def encode_orders(orders: DataFrame) -> DataFrame:
    """Add a JSON `payload` of the order columns, keeping nulls and leaving NaN/Infinity unquoted."""
    order_struct = named_struct({field.wire: field.column for field in ORDER_FIELDS})
    has_non_finite = _any_non_finite(field.column for field in _AMOUNTS)
    unquoted = f"if({has_non_finite}, regexp_replace(_text, {literal(_QUOTED_NON_FINITE)}, '$1$2'), _text)"
    serialized = orders.selectExpr(
        "*", f"to_json({order_struct}, map('ignoreNullFields', 'false')) _text"
    )
    return serialized.selectExpr("* EXCEPT (_text)", f"binary({unquoted}) AS payload")


def decode_orders(
    messages: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Parse payloads and add the requested order columns, without dropping any rows.

    If a payload is not a single well-formed UTF-8 JSON object, all order columns are null. Otherwise
    a type mismatch nulls only the affected field, and duplicate keys resolve to the last value.

    A single `from_json` call handles nearly every message. It is too permissive only for trailing
    content, a quoted "NaN" and a duplicate key whose last value has the wrong type, so only messages
    that may have one of these problems are re-parsed strictly.
    """
    fields = [field for field in ORDER_FIELDS if field.column in columns]
    numeric_fields = [field for field in fields if field.kind != TEXT]
    schema_ddl = "".join(
        f"{field.wire} {field.kind.simpleString()}, " for field in fields
    )
    options = f"map({STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '_misfit')"
    typed_parse = f"from_json(_text, '{schema_ddl}_misfit string', {options})"

    validated = {field.wire: f"typed.{field.wire}" for field in fields} | {
        "_misfit": "NULL"
    }
    for field in numeric_fields:
        matches_type = is_number_of_type(
            f"tokens.{identifier(marked(field.wire))}", field.kind
        )
        validated[field.wire] = f"if({matches_type}, typed.{field.wire}, NULL)"
    tokens = parse_named_tokens("_text", (field.wire for field in numeric_fields))
    strict_parse = let(
        "tokens", tokens, f"if(tokens IS NULL, NULL, {named_struct(validated)})"
    )

    has_non_finite = _any_non_finite(
        f"typed.{field.wire}" for field in fields if field in _AMOUNTS
    )
    has_trailing_text = f"_text RLIKE {literal(_TEXT_AFTER_A_BRACE)}"
    needs_reparse = (
        f"typed._misfit IS NOT NULL OR {has_non_finite} OR {has_trailing_text}"
    )
    order_expr = expand_struct(
        let("typed", typed_parse, f"if({needs_reparse}, {strict_parse}, typed)")
    )
    return (
        messages.selectExpr("*", f"{decode_utf8('payload')} AS _text")
        .selectExpr(
            "*",
            f"{order_expr} AS ({', '.join(field.column for field in fields)}, _misfit)",
        )
        .drop("_text", "_misfit")
    )


def _any_non_finite(amounts: Iterable[str]) -> str:
    """Build a SQL predicate for any amount being infinite or NaN (Spark orders NaN above infinity)."""
    conditions = [f"abs({amount}) >= double('Infinity')" for amount in amounts]
    return f"({' OR '.join(conditions) or 'false'})"
