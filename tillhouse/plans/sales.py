"""The selections of order rows that reports and models start from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_strict_date
from tillhouse.functions.values import hash_prefixed_keys, is_non_empty, is_finite
from tillhouse.operators.ranking import greatest_per_group
from tillhouse.plans.layers import passes_silver
from tillhouse.plans.messages import decode_orders
from tillhouse.schemas import MESSAGE_ID, SEND_ORDER


def sales(orders: DataFrame) -> DataFrame:
    """The rows that pass silver's rule and whose total is finite, so that they can be added up."""
    return orders.filter(passes_silver() & is_finite("total_amount"))


def decode_sales(messages: DataFrame, *columns: str) -> DataFrame:
    """The sales among topic messages, with quantity, total and the further order columns."""
    return sales(decode_orders(messages, ["quantity", "total_amount", *columns]))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """The rows whose `order_date` can be read, with that column as a date."""
    # Out of a generator, the date is not parsed a second time for the filter.
    parsed = orders.withColumn(
        "order_date", F.explode(F.array(parse_strict_date("order_date")))
    )
    return parsed.filter("order_date IS NOT NULL")


def filter_dated_sales(orders: DataFrame) -> DataFrame:
    """The sales with a readable order date."""
    return filter_dated_orders(sales(orders))


def filter_customer_purchases(orders: DataFrame) -> DataFrame:
    """The dated sales that name their customer."""
    return filter_dated_sales(orders.filter(is_non_empty("customer_id")))


def deduplicate_messages(orders: DataFrame, *columns: str) -> DataFrame:
    """Partition, offset and the given columns of each message, however often it was stored."""
    return orders.select(*MESSAGE_ID, *columns).distinct()


def get_latest_versions(orders: DataFrame, *columns: str) -> DataFrame:
    """Per order with an id: that id and the given columns of the row that was sent last."""
    versions = orders.filter(is_non_empty("order_id")).select(
        "order_id", *SEND_ORDER, *columns
    )
    return greatest_per_group(
        versions, hash_prefixed_keys("order_id"), SEND_ORDER
    ).select("order_id", *columns)
