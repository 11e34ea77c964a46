"""Staging models: one cleaned, typed view per raw extract.

Staging renames and types columns and fixes the meaning of the customer
keys; it never drops rows, except that reviews collapse to one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"


def stg_customers(order_customers: DataFrame) -> DataFrame:
    """One row per order's customer row.

    The raw ``customer_id`` is issued per order; the person is
    ``customer_unique_id``. Grouping by the raw id would make everyone a
    one-time buyer, so the two are renamed here: from staging on,
    ``customer_id`` means the person and ``customer_order_id`` the per-order key.
    """
    return order_customers.select(
        F.col("customer_id").alias("customer_order_id"),
        F.col("customer_unique_id").alias("customer_id"),
        "customer_zip_code_prefix", "customer_city", "customer_state")


def stg_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order, the per-order customer key renamed, timestamps typed."""
    ts = "timestamp_ntz"
    return order_headers.select(
        "order_id",
        F.col("customer_id").alias("customer_order_id"),
        "order_status",
        F.col("order_purchase_timestamp").cast(ts).alias("order_purchase_timestamp"),
        F.col("order_approved_at").cast(ts).alias("order_approved_at"),
        F.col("order_delivered_carrier_date").cast(ts).alias("order_delivered_carrier_date"),
        F.col("order_delivered_customer_date").cast(ts).alias("order_delivered_customer_date"),
        F.col("order_estimated_delivery_date").cast(ts).alias("order_estimated_delivery_date"))


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """One row per order line, repeats kept; shipping limit, price and freight typed."""
    return order_items.select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id", "seller_id",
        F.col("shipping_limit_date").cast("timestamp_ntz").alias("shipping_limit_date"),
        F.col("price").cast(MONEY).alias("price"),
        F.col("freight_value").cast(MONEY).alias("freight_value"))


def stg_order_payments(order_payments: DataFrame) -> DataFrame:
    """One row per payment row; integer sequence and instalments, decimal value.

    Payments are staged for checks and the payment report only: an order can
    have several payment rows, so joining them into revenue would multiply it.
    """
    return order_payments.select(
        "order_id",
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").cast("int").alias("payment_installments"),
        F.col("payment_value").cast(MONEY).alias("payment_value"))


def stg_order_reviews(order_reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: mean score (double) and number of review rows.

    Null scores are left out of the mean but counted as rows; an order whose
    scores are all null gets a null mean.
    """
    return (order_reviews.groupBy("order_id")
            .agg(F.avg(F.col("review_score").cast("int")).cast("double").alias("review_score"),
                 F.count(F.lit(1)).alias("review_count")))


def stg_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """One row per product with its English category, or 'unknown'.

    The lookup is a small seed; Catalyst broadcasts it when its measured size
    is under the broadcast threshold and shuffles otherwise. The two
    misspelt length columns of the source are renamed, and the measures are
    cast to decimal(12,2).
    """
    lookup = category_translation.select(
        F.col("product_category_name").alias("_pt"),
        F.col("product_category_name_english").alias("_en"))
    joined = products.join(lookup, products["product_category_name"] == lookup["_pt"], "left")
    return joined.select(
        "product_id",
        F.col("product_category_name").alias("category_name_pt"),
        F.coalesce(F.col("_en"), F.lit("unknown")).alias("category_name"),
        F.col("product_name_lenght").cast("int").alias("product_name_length"),
        F.col("product_description_lenght").cast("int").alias("product_description_length"),
        F.col("product_photos_qty").cast("int").alias("product_photos_qty"),
        *[F.col(c).cast(MONEY).alias(c) for c in
          ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")])


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller with id, zip prefix, city and state as stored."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
