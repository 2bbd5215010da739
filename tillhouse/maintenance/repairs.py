"""Repair quarantined messages that have recoverable formatting errors."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.csv_text import parse_decimal
from tillhouse.functions.sql_text import let, named_struct
from tillhouse.plans.messages import decode_orders
from tillhouse.schemas import DOUBLE, INT, MESSAGE_ID, ORDER_FIELDS, OrderField
from tillhouse.sources.inputs import read_order_stream
from tillhouse.sources.lake import Lake
from tillhouse.streaming.quarantine import quarantine_table, start_quarantine


def repair_quarantined_orders(quarantined_df: DataFrame) -> DataFrame:
    """Return quarantined messages where lenient parsing recovers values that are null in bronze.

    Field names are case-insensitive, numbers may be quoted, and a quantity may be written as 3.0.
    Values that bronze parsed are preserved, and `recovered` lists the repaired fields. The result
    has all order columns, so approved rows can be passed to `encode_orders` and republished.
    """
    lenient_columns = {field: f"lenient.{field.column}" for field in ORDER_FIELDS}
    recovered_field_exprs = (
        f"if({field.column} IS NULL AND {fallback} IS NOT NULL, '{field.wire}', NULL)"
        for field, fallback in lenient_columns.items()
    )
    entries_sql = (
        "reverse(map_entries(from_json(string(payload), 'map<string, string>')))"
    )
    lenient_sql = let(
        "members",
        entries_sql,
        named_struct({f.column: _lenient_parse_sql(f) for f in ORDER_FIELDS}),
    )
    return (
        decode_orders(
            quarantined_df.filter("reason IN ('missing_field', 'wrong_type')")
        )
        .selectExpr("*", f"explode(array({lenient_sql})) AS lenient")
        .selectExpr(
            *MESSAGE_ID,
            *(
                f"coalesce({f.column}, {fallback}) AS {f.column}"
                for f, fallback in lenient_columns.items()
            ),
            f"concat_ws(',', {', '.join(recovered_field_exprs)}) AS recovered",
        )
        .filter("recovered <> ''")
    )


def _lenient_parse_sql(field: OrderField) -> str:
    text_sql = f"get(filter(members, member -> lower(member.key) = '{field.wire.lower()}'), 0).value"
    number_sql = let("text", text_sql, parse_decimal("text"))
    integer_sql = let("n", number_sql, "if(rint(n) = n, try_cast(n AS int), NULL)")
    return {DOUBLE: number_sql, INT: integer_sql}.get(field.kind, text_sql)


def message_repair(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine the topic's invalid messages, then repair and return the recoverable ones."""
    lake = Lake.for_job(spark, "message_repair", lake_root)
    start_quarantine(read_order_stream(spark, data_dir), lake).awaitTermination()
    return repair_quarantined_orders(quarantine_table(lake).read())
