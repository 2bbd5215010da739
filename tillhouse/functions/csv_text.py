"""SQL expression builders for splitting CSV records and parsing numeric fields.

`from_csv` requires a fixed schema and reads empty strings as null. Export schemas vary and empty
strings must be preserved, so records are split into arrays instead.
"""

from tillhouse.functions.sql_text import literal

# Contents of a quoted field. Possessive quantifiers avoid a regex stack overflow on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'

_FIELD_AFTER_COMMA = literal(rf',((?:"{QUOTED_TEXT}"?)?[^,]*+)')
_QUOTED_FIELD = literal(rf'^"({QUOTED_TEXT})"?([^,]*+)')
_INTEGER = literal(r"^\s*+[+-]?\d++\s*+\z")
_DECIMAL = literal(
    r"(?i)^\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\s*+\z"
)
_NAN = literal(r"(?i)^\s*+[+-]?nan\s*+\z")


def split_fields(record: str) -> str:
    """Split a CSV record into an array of unquoted fields.

    A field is quoted only if it starts with a quote. Inside it, a doubled quote is an escaped
    quote. An unterminated quoted field extends to the end of the record.
    """
    raw_fields = f"regexp_extract_all(',' || {record}, {_FIELD_AFTER_COMMA})"
    content = f"""replace(regexp_extract(field, {_QUOTED_FIELD}, 1), '""', '"')"""
    suffix = f"regexp_extract(field, {_QUOTED_FIELD}, 2)"
    unquote = f"""field -> if(startswith(field, '"'), {content} || {suffix}, field)"""
    return f"""if(contains({record}, '"'), transform({raw_fields}, {unquote}), split({record}, ','))"""


def parse_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a bigint. Anything else, such as 3.0, yields null."""
    return f"if({text} RLIKE {_INTEGER}, try_cast({text} AS bigint), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal number, infinity or NaN as a double. Anything else yields null.

    A plain cast would also accept Java literal syntax, such as 2d and 0x1p3.
    """
    return f"""CASE
        WHEN {text} RLIKE {_DECIMAL} THEN try_cast({text} AS double)
        WHEN {text} RLIKE {_NAN} THEN double('NaN') END"""
