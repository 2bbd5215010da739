"""Quarantine messages that bronze cannot fully decode so that they can be repaired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.json_text import (
    parse_all_tokens,
    is_number_of_type,
    marked,
    decode_utf8,
)
from tillhouse.functions.sql_text import (
    expand_struct,
    first_matching_label_sql,
    let,
    named_struct,
)
from tillhouse.plans.messages import is_canonical_payload, payload_bytes
from tillhouse.schemas import (
    MESSAGE,
    MESSAGE_ID,
    NUMERIC_FIELDS,
    TEXT,
    WIRE_NAMES,
    OrderField,
    extend_schema,
)
from tillhouse.sources.inputs import read_order_stream
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.streaming.runtime import start_append_stream


def quarantine_table(lake: Lake) -> Table:
    """Return the table of invalid messages with their Kafka metadata, raw payload and error."""
    return lake.table(
        "quarantine/messages", extend_schema(MESSAGE, reason=TEXT, bad_field=TEXT)
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with the `reason` and the first invalid field.

    The reason is the first of "empty", "malformed", "missing_field" and "wrong_type" that applies.
    Explicit nulls and unknown fields are allowed.
    """

    def build_type_mismatch_sql(field: OrderField) -> str:
        index_from_end = f"nullif(array_position(reverse(map_keys(tokens)), '{marked(field.wire)}'), 0)"
        last_value = f"element_at(map_values(tokens), -int({index_from_end}))"
        return let(
            "token",
            last_value,
            f"token IS NOT NULL AND NOT {is_number_of_type('token', field.kind)}",
        )

    missing_field_checks = {
        name: f"NOT map_contains_key(tokens, '{marked(name)}')" for name in WIRE_NAMES
    }
    checks = {
        "is_object": "tokens IS NOT NULL",
        "missing": first_matching_label_sql(missing_field_checks),
        "misfit": first_matching_label_sql(
            {field.wire: build_type_mismatch_sql(field) for field in NUMERIC_FIELDS}
        ),
    }
    validation_sql = let(
        "tokens", parse_all_tokens(decode_utf8("payload")), named_struct(checks)
    )
    reason_sql = first_matching_label_sql(
        {
            "empty": "payload IS NULL OR octet_length(payload) = 0",
            "malformed": "NOT is_object",
            "missing_field": "missing IS NOT NULL",
            "wrong_type": "misfit IS NOT NULL",
        }
    )
    return (
        messages.filter(f"NOT {is_canonical_payload(with_nulls=True)}")
        .selectExpr(*MESSAGE.names, expand_struct(validation_sql))
        .selectExpr(
            *MESSAGE.names,
            f"{reason_sql} AS reason",
            "coalesce(missing, misfit) AS bad_field",
        )
        .filter("reason IS NOT NULL")
    )


def start_quarantine(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append the invalid messages of a stream to the quarantine table."""
    table = quarantine_table(lake)
    checkpoint = lake.checkpoint("message_quarantine")
    return start_append_stream(
        find_invalid_messages(messages), table, checkpoint, interval
    )


def message_quarantine(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine the topic's invalid messages and return their IDs, errors and payload sizes."""
    lake = Lake.for_job(spark, "message_quarantine", lake_root)
    start_quarantine(read_order_stream(spark, data_dir), lake).awaitTermination()
    payload_size = payload_bytes().alias("payload_bytes")
    return (
        quarantine_table(lake)
        .read()
        .select(*MESSAGE_ID, "reason", "bad_field", payload_size)
    )
