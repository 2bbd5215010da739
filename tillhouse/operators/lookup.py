"""Many-to-one joins with size-aware broadcasting and salting for skewed keys."""

import math
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import materialize, get_shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.tillhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SALT = "_salt"
_SALTS_PER_PARTITION = 4
_BYTES_PER_VALUE = 8
_UNHASHABLE = re.compile(r"\bmap<|\bvariant\b")


class Lookup:
    """A lookup table with one row per key, materialized and measured before joining.

    It is broadcast if its measured size is within `spark.tillhouse.broadcastBytes`. Otherwise both
    sides are shuffled, and hot keys are salted to spread them across tasks.
    """

    def __init__(self, entries: DataFrame, key: str):
        threshold = entries.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        observation = Observation()
        total_bytes = F.sum(_estimate_row_bytes(entries)).alias("bytes")
        self.key = key
        self.entries = materialize(entries.observe(observation, total_bytes))
        self.is_small = (observation.get["bytes"] or 0) <= int(threshold)

    def join(
        self, df: DataFrame, how: str = "inner", *, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the lookup table on its key; `how` is "inner" or "left".

        Hot keys are detected in `df`. Pass `keys_like` to use instead if `df` is costly to recompute.
        """
        if self.is_small:
            return df.join(F.broadcast(self.entries), self.key, how)
        num_salts = self._ways(df if keys_like is None else keys_like)
        hashable_columns = [
            name for name, dtype in df.dtypes if not _UNHASHABLE.search(dtype)
        ]
        # The partition ID spreads exact duplicates. Unlike a random salt, it is stable on retry.
        salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), num_salts)
        salted = df.withColumn(_SALT, F.when(num_salts > 1, salt).otherwise(0))
        replicated = self.entries.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [self.key, _SALT], how).drop(_SALT)

    def _ways(self, df: DataFrame) -> Column:
        """Return each key's salt count: scaled by frequency if hot, the full count if null, else 1.

        Hot-key counts are rounded up to powers of two, so a few set lookups cover all hot keys.
        """
        max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        keys_by_salt_count = defaultdict(list)
        for key, fraction in find_hot_keys(df, self.key).items():
            keys_by_salt_count[2 ** math.ceil(math.log2(fraction * max_salts))].append(
                key
            )
        salt_count_expr = F.when(F.col(self.key).isNull(), max_salts)
        for num_salts, keys in keys_by_salt_count.items():
            salt_count_expr = salt_count_expr.when(
                F.col(self.key).isin(keys), num_salts
            )
        return salt_count_expr.otherwise(1)


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = F.lit(_BYTES_PER_VALUE * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)) * 2
    return size
