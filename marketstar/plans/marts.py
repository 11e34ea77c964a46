"""Mart models: the calendar, person, product and seller dimensions and the order facts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.calendar import day_difference
from marketstar.functions.delivery import on_time_flag
from marketstar.operators.ranking import with_group_position
from marketstar.plans.intermediate import is_valid


@dataclass(frozen=True)
class Calendar:
    """Calendar bounds: days in [start, end) and the reporting period [core_start, core_end)."""

    start: dt.date = dt.date(2016, 1, 1)
    end: dt.date = dt.date(2019, 1, 1)
    core_start: dt.date = dt.date(2017, 1, 1)
    core_end: dt.date = dt.date(2018, 9, 1)

    @property
    def days(self) -> int:
        return (self.end - self.start).days


DEFAULT_CALENDAR = Calendar()


def date_spine(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per day in [start, end); the end is exclusive."""
    return spark.range(calendar.days).select(
        F.date_add(F.lit(calendar.start), F.col("id").cast("int")).alias("date_key"))


def in_core_period(day, calendar: Calendar = DEFAULT_CALENDAR):
    """True for days in the half-open reporting period."""
    return (day >= F.lit(calendar.core_start)) & (day < F.lit(calendar.core_end))


def dim_date(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Calendar dimension: date parts, period starts and the reporting-period flag.

    Its size is fixed by the calendar bounds, not by the data. Days of the
    week run from 0 (Sunday) to 6.
    """
    d = F.col("date_key")
    return date_spine(spark, calendar).select(
        d,
        F.year(d).alias("year_number"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.trunc(d, "month").alias("month_start_date"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        in_core_period(d, calendar).alias("is_core_analysis_period"))


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Product dimension: categories, weight, size and photo count."""
    return stg_products.select(
        "product_id", "category_name", "category_name_pt", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm", "product_photos_qty")


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Seller dimension: id, city, state and zip prefix."""
    return stg_sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")


def orders_with_person(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Orders of any status joined to their customer row; orders without one are dropped."""
    return stg_orders.join(
        stg_customers.select("customer_order_id", "customer_id", "customer_zip_code_prefix",
                             "customer_city", "customer_state"),
        "customer_order_id")


def latest_location(located_orders: DataFrame) -> DataFrame:
    """City, state and zip from each person's most recent order of any status.

    The latest order is the greatest purchase time, ties broken by the
    greatest order id. ``max_by`` is an ordinary aggregate with a map-side
    partial step, so a person with millions of orders costs one row per task
    before the shuffle, unlike a window that sorts the whole person in one task.
    """
    return (located_orders.groupBy("customer_id").agg(_latest_place().alias("_loc"))
            .select("customer_id", "_loc.customer_city", "_loc.customer_state",
                    "_loc.customer_zip_code_prefix"))


def _latest_place() -> Column:
    return F.max_by(F.struct("customer_city", "customer_state", "customer_zip_code_prefix"),
                    F.struct("order_purchase_timestamp", "order_id"))


def persons_among(orders: DataFrame) -> DataFrame:
    """``latest_location`` and ``int_customer_orders`` side by side, from one grouping of the full order table.

    ``orders`` is an ``order_base`` with city and zip code. Persons without purchases have null figures.
    """
    bought = is_valid() & F.col("item_count").isNotNull()
    revenue, placed = (F.when(bought, F.col(c)) for c in ("order_total_revenue", "order_purchase_timestamp"))
    count = F.count_if(bought)
    return (orders.groupBy("customer_id")
            .agg(_latest_place().alias("_loc"), F.when(count > 0, count).alias("order_count"),
                 F.sum(revenue).alias("total_revenue"), F.min(placed).alias("first_order_date"),
                 F.max(placed).alias("last_order_date"))
            .select("customer_id", "_loc.customer_city", "_loc.customer_state", "_loc.customer_zip_code_prefix",
                    "order_count", "total_revenue",
                    (F.col("total_revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
                    "first_order_date", "last_order_date"))


LIFETIME_COLUMNS = ("order_count", "total_revenue", "avg_order_value", "first_order_date", "last_order_date")


def dim_customers(located_orders: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Person dimension: latest location, lifetime metrics and the repeat-buyer flag.

    A person whose orders are all canceled, unavailable or without lines keeps
    a row with null metrics and is not a repeat buyer.
    """
    return _with_repeat_flag(latest_location(located_orders).join(customer_orders, "customer_id", "left"))


def _with_repeat_flag(persons: DataFrame) -> DataFrame:
    return persons.select("customer_id", "customer_city", "customer_state", "customer_zip_code_prefix",
                          *LIFETIME_COLUMNS,
                          F.coalesce(F.col("order_count") > 1, F.lit(False)).alias("is_repeat_customer"))


def models_of_persons(persons: DataFrame) -> dict[str, DataFrame]:
    """``int_customer_orders`` and ``dim_customers`` from the rows of ``persons_among``.

    Orders without a person have figures of their own in the former; in the dimension these stay null.
    """
    known = F.col("customer_id").isNotNull()
    figures = {c: F.when(known, F.col(c)) for c in LIFETIME_COLUMNS}
    return {"int_customer_orders": persons.where(F.col("order_count").isNotNull())
            .select("customer_id", *LIFETIME_COLUMNS),
            "dim_customers": _with_repeat_flag(persons.withColumns(figures))}


FCT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "customer_order_id", "order_status", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date", "delivery_days",
    "delivery_vs_estimate_days", "is_on_time_delivery", "order_total_revenue", "merchandise_revenue",
    "freight_revenue", "item_count", "review_score", "customer_order_sequence", "customer_order_type",
    "order_date_key")


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each person's orders by purchase time, then order id, from 1.

    Counts orders of every status. Orders are numbered within a person's day,
    so one person with a third of all orders still spreads over many tasks.
    """
    person = F.unhex(F.md5("customer_id")).alias("person")  # half as long as the ids, which only tell persons apart
    narrow = orders.select("order_id", person, "order_purchase_timestamp")
    numbered = with_group_position(narrow, "person", "order_purchase_timestamp", "order_id", "_sequence")
    return numbered.select("order_id", F.col("_sequence").cast("int").alias("customer_order_sequence"))


def first_orders(located_orders: DataFrame) -> DataFrame:
    """The id of each person's first order: the least by purchase time, then order id.

    An ordinary aggregate, so reports that need only the order type number no orders.
    """
    placed = F.col("order_purchase_timestamp")
    return (located_orders.groupBy("customer_id")
            .agg(F.min(F.struct(placed.isNull(), placed, F.col("order_id"))).alias("_first"))
            .select("_first.order_id"))


def with_order_type(base: DataFrame, first: DataFrame) -> DataFrame:
    """The order fact with 'New' for each person's first order and 'Returning' for the others."""
    return (base.join(first.withColumn("_type", F.lit("New")), "order_id", "left")
            .withColumn("customer_order_type", F.coalesce("_type", F.lit("Returning"))).drop("_type"))


def order_base(stg_orders: DataFrame, stg_customers: DataFrame, order_revenue: DataFrame,
               order_reviews: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The order fact without the per-person sequence, plus the state at order time and the columns ``also``.

    Delivery and revenue reports read this; only reports that need the
    sequence pay for ranking each person's orders. The joins on ``order_id``
    share one shuffle of the orders.
    """
    located = orders_with_person(stg_orders, stg_customers)
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return (located
            .join(order_revenue, "order_id", "left")
            .join(order_reviews.select("order_id", "review_score"), "order_id", "left")
            .select(
                "order_id", "customer_id", "customer_order_id", "order_status", "order_purchase_timestamp",
                "order_delivered_customer_date", "order_estimated_delivery_date",
                day_difference(delivered, F.col("order_purchase_timestamp")).alias("delivery_days"),
                day_difference(estimated, delivered).alias("delivery_vs_estimate_days"),
                on_time_flag(delivered, estimated).alias("is_on_time_delivery"),
                "order_total_revenue", "merchandise_revenue", "freight_revenue", "item_count",
                "review_score", F.to_date("order_purchase_timestamp").alias("order_date_key"),
                "customer_state", *also))


def fct_orders_wide(base: DataFrame, located_orders: DataFrame) -> DataFrame:
    """The order fact with sequence and type, plus the state at order time.

    The sequence is numbered over the orders joined to their person only,
    without the revenue and review joins it does not need.
    """
    sequence = F.col("customer_order_sequence")
    return (base.join(order_sequence(located_orders), "order_id", "left")
            .withColumn("customer_order_type", F.when(sequence == 1, "New").otherwise("Returning"))
            .select(*FCT_ORDERS_COLUMNS, "customer_state"))


def fct_orders(wide: DataFrame) -> DataFrame:
    """Order fact over every status: person, delivery timing, revenue, review and sequence.

    Revenue, item count and review stay null for orders without lines or
    reviews; ``customer_order_type`` is 'New' for a person's first order.
    """
    return wide.select(*FCT_ORDERS_COLUMNS)


FCT_ORDER_ITEMS_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "customer_id", "customer_order_id",
    "order_status", "order_purchase_timestamp", "order_date_key", "delivery_days",
    "is_on_time_delivery", "review_score", "customer_order_type", "category_name", "customer_state",
    "price", "freight_value", "item_total_revenue")


ORDER_SIDE_COLUMNS = ("order_id", "customer_id", "customer_order_id", "order_status",
                      "order_purchase_timestamp", "order_date_key", "delivery_days", "is_on_time_delivery",
                      "review_score", "customer_state")


def _lines(stg_order_items: DataFrame, orders: DataFrame, stg_products: DataFrame | None, columns) -> DataFrame:
    order_side = orders.select(*ORDER_SIDE_COLUMNS, *[c for c in ("customer_order_type",) if c in columns])
    lines = stg_order_items
    if stg_products is not None:  # before the orders, while a line is still short
        lines = lines.join(stg_products.select("product_id", "category_name"), "product_id", "left")
    return lines.join(order_side, "order_id").withColumn("item_total_revenue", F.col("price") + F.col("freight_value")).select(*columns)


def order_lines(stg_order_items: DataFrame, base: DataFrame, stg_products: DataFrame | None = None) -> DataFrame:
    """The order-line fact without the order type: what the revenue reports read.

    Without products it has no category either, and the lines, the largest
    table, are not shuffled a second time on a skewed product key.
    """
    left_out = {"customer_order_type"} | ({"category_name"} if stg_products is None else set())
    return _lines(stg_order_items, base, stg_products, [c for c in FCT_ORDER_ITEMS_COLUMNS if c not in left_out])


def fct_order_items(stg_order_items: DataFrame, orders_wide: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Order-line fact: each line with its order fact, category and state at order time.

    Lines whose order has no fact row are dropped; a product missing from the
    product table gives a null category (not 'unknown'). The state is the one
    on the order's own customer row, not the person's latest.
    """
    return _lines(stg_order_items, orders_wide, stg_products, list(FCT_ORDER_ITEMS_COLUMNS))
