"""Load silver into a star schema for BI tools: one sales fact table and four dimensions.

Surrogate keys never change, and new dimension members get sequential keys after the current
maximum. Every step is idempotent, so an interrupted load can safely be rerun.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.operators.ordered import SLICE, scan_slices, sum_before
from tillhouse.plans.layers import to_silver
from tillhouse.schemas import LONG, MESSAGE_ID, SEND_ORDER, SILVER, schema_of
from tillhouse.session import written
from tillhouse.sources.inputs import read_bronze_history
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table

_DETAIL_COLUMNS = (
    *MESSAGE_ID,
    "order_id",
    "order_status",
    "payment_method",
    "seller_id",
)
_MEASURES = ("quantity", "total_amount", "net_revenue")
_NUMBERING_SLICES = 1 << 14


def _get_silver_types(*names: str) -> dict:
    return {name: SILVER[name].dataType for name in names}


class Dimension(NamedTuple):
    """An SCD Type 1 dimension with a null-safe natural key (`identity`) and latest `attributes`."""

    name: str
    identity: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the surrogate key column referenced by the fact table."""
        return f"{self.name}_key"

    @property
    def columns(self) -> tuple[str, ...]:
        """The silver columns stored in the dimension."""
        return *self.identity, *self.attributes

    def table(self, lake: Lake) -> Table:
        """Return the dimension table, which also records the source message of each attribute."""
        lineage_types = {
            f"{name}_from": schema_of(**_get_silver_types(*SEND_ORDER))
            for name in self.attributes
        }
        schema = schema_of(
            **{self.key: LONG}, **_get_silver_types(*self.columns), **lineage_types
        )
        return lake.table(f"star/dim_{self.name}", schema)

    def member(self) -> Column:
        """Serialize the natural key to JSON as a single non-null join key."""
        return F.to_json(F.struct(*self.identity)).alias("member")


DIMENSIONS = (
    Dimension("customer", ("customer_id",), ("customer_name",)),
    Dimension("product", ("product_id",), ("product_name", "category", "brand")),
    Dimension("place", ("country", "state", "city")),
    Dimension("date", ("order_date", "year", "quarter", "month", "day_of_week")),
)


def get_sales_fact_table(lake: Lake) -> Table:
    """Return the fact table: one row per message with its details, dimension keys and measures."""
    key_types = {dimension.key: LONG for dimension in DIMENSIONS}
    schema = schema_of(
        **_get_silver_types(*_DETAIL_COLUMNS),
        **key_types,
        **_get_silver_types(*_MEASURES),
    )
    return lake.table("star/fact_sales", schema)


def load_star(silver: DataFrame, lake: Lake) -> None:
    """Upsert dimensions and append facts for the `silver` messages that are not yet loaded."""
    dimension_columns = (name for dimension in DIMENSIONS for name in dimension.columns)
    messages_df = silver.select(
        "kafka_timestamp", *_DETAIL_COLUMNS, *_MEASURES, *dimension_columns
    ).distinct()
    facts_df = incoming_df = written(
        messages_df.join(get_sales_fact_table(lake).read(), list(MESSAGE_ID), "anti")
    )
    for dimension in DIMENSIONS:
        table = dimension.table(lake)
        join_key = dimension.member()
        with table.replacing() as staging:
            staging.append(
                _upsert_dimension_members(dimension, table.read(), incoming_df)
            )
        key_lookup = Lookup(table.read().select(join_key, dimension.key), "member")
        keyed_df = facts_df.select("*", join_key).drop(*dimension.columns)
        facts_df = key_lookup.join(
            keyed_df, keys_like=incoming_df.select(join_key)
        ).drop("member")
    get_sales_fact_table(lake).append_once(facts_df, f"load-{uuid.uuid4().hex[:16]}")


def _upsert_dimension_members(
    dimension: Dimension, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Merge existing and incoming members, keeping the latest attributes and assigning new keys."""
    lineage_columns = {
        f"{name}_from": F.struct(*SEND_ORDER) for name in dimension.attributes
    }
    updates_df = incoming_df.withColumns(lineage_columns).select(
        *dimension.columns, *lineage_columns
    )
    has_id = F.col(dimension.identity[0]).isNotNull()

    def get_latest_attribute(name: str) -> Column:
        versioned_value = F.when(
            has_id & F.col(name).isNotNull(), F.struct(f"{name}_from", name)
        )
        return F.max(versioned_value).alias(f"latest_{name}")

    surrogate_key = F.col(dimension.key)
    members_df = (
        existing_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy(*dimension.identity)
        .agg(
            F.max(surrogate_key).alias(dimension.key),
            *map(get_latest_attribute, dimension.attributes),
        )
        .select(
            surrogate_key,
            *dimension.identity,
            *(f"latest_{name}.*" for name in dimension.attributes),
        )
        .withColumn(
            SLICE, F.pmod(F.hash(*dimension.identity), F.lit(_NUMBERING_SLICES))
        )
    )
    is_new = surrogate_key.isNull().cast("bigint")
    max_key = existing_df.agg(F.max(surrogate_key)).first()[0] or 0
    numbered_df = scan_slices(
        written(members_df), [], dimension.identity, new_before=sum_before(is_new)
    )
    return numbered_df.withColumn(
        dimension.key, F.coalesce(surrogate_key, F.col("new_before") + max_key + 1)
    )


def read_star(lake: Lake) -> DataFrame:
    """Read the fact table joined to all four dimensions."""
    facts_df = joined_df = get_sales_fact_table(lake).read()
    for dimension in DIMENSIONS:
        members_df = (
            dimension.table(lake).read().select(dimension.key, *dimension.columns)
        )
        joined_df = Lookup(members_df, dimension.key).join(
            joined_df, keys_like=facts_df
        )
    dimension_columns = (
        name for dimension in DIMENSIONS for name in (dimension.key, *dimension.columns)
    )
    return joined_df.select(*_DETAIL_COLUMNS, *dimension_columns, *_MEASURES)


def sales_star_schema(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load valid historical orders into the star schema and return the denormalized rows."""
    lake = Lake.for_job(spark, "sales_star_schema", lake_root)
    load_star(to_silver(read_bronze_history(spark, data_dir)), lake)
    return read_star(lake)
