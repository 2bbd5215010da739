"""Explicit schema definitions. The lake never uses schema inference."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema, *schema_of(**columns)])


class OrderField(NamedTuple):
    """An order field's wire name (used in CSV headers and messages), column name and data type."""

    wire: str
    column: str
    kind: DataType


# The message contract between producers and consumers, in wire order.
ORDER_FIELDS = (
    OrderField("OrderID", "order_id", TEXT),
    OrderField("OrderDate", "order_date", TEXT),
    OrderField("CustomerID", "customer_id", TEXT),
    OrderField("CustomerName", "customer_name", TEXT),
    OrderField("ProductID", "product_id", TEXT),
    OrderField("ProductName", "product_name", TEXT),
    OrderField("Category", "category", TEXT),
    OrderField("Brand", "brand", TEXT),
    OrderField("Quantity", "quantity", INT),
    OrderField("UnitPrice", "unit_price", DOUBLE),
    OrderField("Discount", "discount", DOUBLE),
    OrderField("Tax", "tax", DOUBLE),
    OrderField("ShippingCost", "shipping_cost", DOUBLE),
    OrderField("TotalAmount", "total_amount", DOUBLE),
    OrderField("PaymentMethod", "payment_method", TEXT),
    OrderField("OrderStatus", "order_status", TEXT),
    OrderField("City", "city", TEXT),
    OrderField("State", "state", TEXT),
    OrderField("Country", "country", TEXT),
    OrderField("SellerID", "seller_id", TEXT),
)
NUMERIC_FIELDS = tuple(field for field in ORDER_FIELDS if field.kind != TEXT)
WIRE_NAMES = tuple(field.wire for field in ORDER_FIELDS)
ORDER_COLUMNS = tuple(field.column for field in ORDER_FIELDS)

MESSAGE_ID = ("kafka_partition", "kafka_offset")
RECORD_ID = ("file_id", "record_no")
SEND_ORDER = ("kafka_timestamp", *MESSAGE_ID)
SILVER_PARTITIONS = ("year", "month")
GOLD_DIMENSIONS = ("category", "country", "payment_method")

_ENVELOPE = dict(
    kafka_timestamp=TIMESTAMP, topic=TEXT, kafka_partition=LONG, kafka_offset=LONG
)
_ORDER = {field.column: field.kind for field in ORDER_FIELDS}
ENVELOPE_COLUMNS = tuple(_ENVELOPE)

MESSAGE = schema_of(**_ENVELOPE, payload=BINARY)
MESSAGE_WITH_HEADERS = extend_schema(
    MESSAGE, headers=ArrayType(schema_of(key=TEXT, value=BINARY))
)
BRONZE = schema_of(**_ENVELOPE, **_ORDER, ingestion_timestamp=TIMESTAMP)
SILVER = schema_of(
    **_ENVELOPE,
    **(_ORDER | {"order_date": DATE}),
    ingestion_timestamp=TIMESTAMP,
    year=INT,
    month=INT,
    quarter=INT,
    day_of_week=INT,
    revenue=DOUBLE,
    discount_amount=DOUBLE,
    net_revenue=DOUBLE,
    processing_timestamp=TIMESTAMP,
)

# Gold columns as (stored name, name in the gold view, data type).
GOLD_FIELDS = (
    ("window_start", "window_start", TIMESTAMP),
    ("window_end", "window_end", TIMESTAMP),
    ("Category", "category", TEXT),
    ("Country", "country", TEXT),
    ("PaymentMethod", "payment_method", TEXT),
    ("TotalOrders", "total_orders", LONG),
    ("TotalQuantity", "total_quantity", LONG),
    ("TotalRevenue", "total_revenue", DOUBLE),
    ("TotalNetRevenue", "total_net_revenue", DOUBLE),
    ("AvgOrderValue", "avg_order_value", DOUBLE),
    ("UniqueCustomers", "unique_customers", LONG),
)
GOLD = schema_of(**{stored_name: dtype for stored_name, _, dtype in GOLD_FIELDS})

EXPORT_RECORD = schema_of(file_id=LONG, record_no=LONG, record_text=TEXT)
DELIVERY = schema_of(
    order_id=TEXT,
    customer_id=TEXT,
    shipment_provider=TEXT,
    delivery_date=TEXT,
    feedback_score=INT,
    customer_email=TEXT,
    phone_number=TEXT,
)
