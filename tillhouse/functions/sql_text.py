"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Quote an identifier with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return f"array({', '.join(map(literal, values))})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct with one field for each named expression."""
    return f"named_struct({', '.join(f'{literal(k)}, {v}' for k, v in fields.items())})"


def first_matching_label_sql(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression yielding the first true condition's label, or null if none match."""
    branches = (
        f"WHEN {cond} THEN {literal(label)}" for label, cond in conditions.items()
    )
    return f"CASE {' '.join(branches)} END"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, so that an expensive expression is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def expand_struct(struct_expr: str) -> str:
    """Expand an expensive struct expression into columns, all null if the struct is null.

    The generator blocks predicate pushdown. With a plain projection, Spark would inline the
    expression into each pushed-down filter condition, parsing each row once per condition.
    """
    return f"inline(array({struct_expr}))"
