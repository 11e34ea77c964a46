"""Intermediate models: revenue per order and lifetime figures per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses whose orders never count as purchases.
EXCLUDED_STATUSES = ("canceled", "unavailable")


def int_order_revenue(stg_order_items: DataFrame) -> DataFrame:
    """Per order with lines: merchandise, freight, their total and the line count.

    Aggregating before any join keeps revenue at order grain; the partial
    aggregate runs map-side, so a hot order id is combined before the shuffle.
    """
    return (stg_order_items.groupBy("order_id")
            .agg(F.sum("price").alias("merchandise_revenue"),
                 F.sum("freight_value").alias("freight_revenue"),
                 F.count(F.lit(1)).alias("item_count"))
            .select("order_id", "merchandise_revenue", "freight_revenue",
                    (F.col("merchandise_revenue") + F.col("freight_revenue")).alias("order_total_revenue"),
                    "item_count"))


def is_valid(exclude=EXCLUDED_STATUSES) -> Column:
    """Whether an order's status is set and not excluded."""
    return F.col("order_status").isNotNull() & ~F.col("order_status").isin(*exclude)


def valid_orders(stg_orders: DataFrame, exclude=EXCLUDED_STATUSES) -> DataFrame:
    """Orders whose status is set and not excluded."""
    return stg_orders.where(is_valid(exclude))


def purchases(stg_orders: DataFrame, stg_customers: DataFrame, order_revenue: DataFrame,
              also: tuple[str, ...] = ()) -> DataFrame:
    """Valid orders that have a customer row and at least one line, with person, revenue and the columns ``also``."""
    people = stg_customers.select("customer_order_id", "customer_id")
    return (valid_orders(stg_orders)
            .select("order_id", "customer_order_id", "order_purchase_timestamp", *also)
            .join(people, "customer_order_id")
            .join(order_revenue.select("order_id", "order_total_revenue"), "order_id"))


def purchases_among(orders: DataFrame) -> DataFrame:
    """The rows of ``purchases``, from orders already joined to their person and revenue (``marts.order_base``)."""
    return (valid_orders(orders).where(F.col("item_count").isNotNull())
            .select("order_id", "customer_id", "order_purchase_timestamp", "order_total_revenue"))


def int_customer_orders(purchased: DataFrame) -> DataFrame:
    """Per person over valid orders with lines: count, lifetime and mean value, first and last purchase.

    Order ids are unique in the order table and the revenue table has one row
    per order, so counting the joined rows counts distinct orders.
    """
    return (purchased
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("order_total_revenue").alias("total_revenue"),
                 F.min("order_purchase_timestamp").alias("first_order_date"),
                 F.max("order_purchase_timestamp").alias("last_order_date"))
            .select("customer_id", "order_count", "total_revenue",
                    (F.col("total_revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
                    "first_order_date", "last_order_date"))
