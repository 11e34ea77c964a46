"""Declared schemas of the raw marketplace extracts.

Ids and zip prefixes stay text so leading zeros survive; timestamps carry no
time zone; money is decimal(12,2). These are the types each extract is landed
into, whatever the file itself would suggest.
"""

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(12, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS = {
    "order_headers": _schema(
        ("order_id", StringType()), ("customer_id", StringType()), ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()), ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType())),
    "order_customers": _schema(
        ("customer_id", StringType()), ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", StringType()), ("customer_city", StringType()),
        ("customer_state", StringType())),
    "order_items": _schema(
        ("order_id", StringType()), ("order_item_id", IntegerType()), ("product_id", StringType()),
        ("seller_id", StringType()), ("shipping_limit_date", TimestampNTZType()), ("price", MONEY),
        ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", StringType()), ("payment_sequential", IntegerType()), ("payment_type", StringType()),
        ("payment_installments", IntegerType()), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", StringType()), ("order_id", StringType()), ("review_score", IntegerType()),
        ("review_comment_title", StringType()), ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()), ("review_answer_timestamp", TimestampNTZType())),
    "products": _schema(
        ("product_id", StringType()), ("product_category_name", StringType()),
        ("product_name_lenght", IntegerType()), ("product_description_lenght", IntegerType()),
        ("product_photos_qty", IntegerType()), ("product_weight_g", DoubleType()),
        ("product_length_cm", DoubleType()), ("product_height_cm", DoubleType()),
        ("product_width_cm", DoubleType())),
    "sellers": _schema(
        ("seller_id", StringType()), ("seller_zip_code_prefix", StringType()), ("seller_city", StringType()),
        ("seller_state", StringType())),
    "category_translation": _schema(
        ("product_category_name", StringType()), ("product_category_name_english", StringType())),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", StringType()), ("geolocation_lat", DoubleType()),
        ("geolocation_lng", DoubleType()), ("geolocation_city", StringType()),
        ("geolocation_state", StringType())),
}

# Event-time column of each timed raw table, used by the freshness report.
EVENT_COLUMNS = {
    "order_headers": "order_purchase_timestamp",
    "order_items": "shipping_limit_date",
    "order_reviews": "review_answer_timestamp",
}
