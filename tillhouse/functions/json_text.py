"""SQL expression builders for strict parsing and type checking of JSON objects.

`from_json` ignores trailing content after the first value, and reading a value as a string loses
the difference between 5 and "5". Inserting a space after every quote solves both problems. It does
not change whether the JSON is valid, and it prefixes every key and string value with a space. As a
result, a *token* (the text of a value) identifies the value's type, and the payload cannot forge
an end sentinel whose key has no leading space.
"""

from collections.abc import Iterable

from pyspark.sql.types import DataType

from tillhouse.functions.sql_text import identifier, let
from tillhouse.schemas import DOUBLE, INT, TEXT

# `from_json` options that accept standard JSON, plus unquoted NaN and Infinity.
STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'true'"

# Regexes for JSON values that are guaranteed to be valid for each column type.
VALID_VALUE_PATTERNS = {
    TEXT: r'"(?:[ !#-\[\]-\x{10FFFF}]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"',
    INT: r"-?(?:0|[1-9]\d{0,8}+)",
    DOUBLE: r"-?(?:0|[1-9]\d{0,20}+)(?:\.\d{1,20}+)?+",
}


def decode_utf8(payload: str) -> str:
    """Decode bytes as UTF-8. Invalid input yields null."""
    return f"try_validate_utf8(string({payload}))"


def marked(key: str) -> str:
    """Prefix a JSON key with a space to match its form in the parsed tokens."""
    return f" {key}"


def unescape_name(marked_key: str) -> str:
    """Restore the original JSON key by removing the spaces inserted during parsing."""
    return f"""replace(substr({marked_key}, 2), '" ', '"')"""


def parse_all_tokens(text: str) -> str:
    """Parse a JSON object into a map of marked keys to tokens, preserving duplicate keys.

    Yields null unless `text` is a JSON object.
    """
    return _parse_complete_object(text, "map<string, string>")


def parse_named_tokens(text: str, keys: Iterable[str]) -> str:
    """Parse a JSON object into a struct holding the last token for each of `keys`.

    Struct fields are named by marked key. Yields null unless `text` is a JSON object.
    """
    fields_ddl = "".join(f"{identifier(marked(key))} string, " for key in keys)
    return _parse_complete_object(text, f"struct<{fields_ddl}closed string>")


def _parse_complete_object(text: str, schema_ddl: str) -> str:
    with_sentinel = f"""'[' || replace({text}, '"', '" ') || ',{{"closed":""}}]'"""
    items = (
        f"from_json({with_sentinel}, 'array<{schema_ddl}>', map({STRICT_JSON_OPTIONS}))"
    )
    is_complete = "size(items) = 2 AND get(items, 1).closed IS NOT NULL"
    return let("items", items, f"if({is_complete}, items[0], NULL)")


def json_type(token: str) -> str:
    """Return the JSON type of a token: string, number, boolean, null, array or object."""
    return f"""CASE
        WHEN {token} IS NULL THEN 'null'
        WHEN startswith({token}, ' ') THEN 'string'
        WHEN startswith({token}, '{{') THEN 'object'
        WHEN startswith({token}, '[') THEN 'array'
        WHEN {token} IN ('true', 'false') THEN 'boolean'
        ELSE 'number' END"""


def is_number_of_type(token: str, data_type: DataType) -> str:
    """Check whether a token is a valid number for `data_type`: 3.0 is a double but not an int."""
    fits_type = f"try_cast({token} AS int) IS NOT NULL" if data_type == INT else "true"
    return f"({json_type(token)} = 'number' AND {fits_type})"
