"""Locale-independent number formatting. Null, NaN and infinite values yield null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import is_finite

# Dashboard number formats: 1,234, 1,234.50 and 1234.50. All use half-even rounding.
COUNT_FORMAT = "#,##0"
GROUPED_DECIMAL_FORMAT = "#,##0.00"
PLAIN_DECIMAL_FORMAT = "0.00"


def format_number(col_name: str, pattern: str = COUNT_FORMAT) -> Column:
    """Format a numeric column using one of the patterns above."""
    return F.when(
        is_finite(col_name),
        F.call_function("format_number", F.col(col_name), F.lit(pattern)),
    )


def format_currency(col_name: str, pattern: str = GROUPED_DECIMAL_FORMAT) -> Column:
    """Format an amount with a leading dollar sign, placed before any minus sign."""
    return F.concat(F.lit("$"), format_number(col_name, pattern))
