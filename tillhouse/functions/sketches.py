"""HyperLogLog (HLL) sketches for approximate distinct counts with map-side aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 13 registers: at most 8 kB per sketch, and a standard error of about 1.2%.
_REGISTER_BITS = 13


def distinct_sketch(col_name: str) -> Column:
    """Build a mergeable HLL sketch of a column's non-null values.

    Low-cardinality sketches use only a few bytes per value.
    """
    # Hash the values first, because the sketch would otherwise skip empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _REGISTER_BITS
    )
