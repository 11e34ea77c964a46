"""Every figure of the revenue and delivery dashboard page, for each setting of its category slicer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.calendar import month_start
from marketstar.functions.numeric import ratio
from marketstar.plans.marts import DEFAULT_CALENDAR, Calendar, in_core_period


def revenue_operations_page(stg_order_items: DataFrame, stg_products: DataFrame, orders: DataFrame,
                            calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per slicer setting, visual and item: revenue, orders, on-time rate and mean review.

    The slicer is set to all lines once (``all_categories``) and to every category, the null
    one included. The visuals are revenue by ``month`` of the reporting period, by ``category``
    and by ``state`` at order time, and ``delivery`` on time or late. Revenue sums lines, the other
    figures count an order once per row, however many lines it has there.

    The lines are read once and reduced to one row per order, which lists its revenue by category.
    Such a list is no longer than the number of categories. From it, each order adds to all
    rows it belongs to, and these sums are combined before the shuffle.
    """
    categories = stg_products.select("product_id", "category_name")
    value = (F.col("price") + F.col("freight_value")).alias("value")
    by_category = (stg_order_items.select("order_id", "product_id", value)
                   .join(categories, "product_id", "left")
                   .groupBy("order_id", "category_name").agg(F.sum("value").alias("revenue")))
    by_order = by_category.groupBy("order_id").agg(
        F.collect_list(F.struct("category_name", "revenue")).alias("categories"), F.sum("revenue").alias("revenue"))

    day, on_time = F.col("order_date_key"), F.col("is_on_time_delivery")
    facts = by_order.join(orders.select("order_id", "order_date_key", "customer_state", "is_on_time_delivery",
                                        "review_score"), "order_id")
    month = F.when(in_core_period(day, calendar), _item("month", F.date_format(month_start(day), "yyyy-MM-dd")))
    delivery = F.when(on_time.isNotNull(), _item("delivery", F.when(on_time, "on time").otherwise("late")))
    everywhere = F.array_compact(F.array(month, _item("state", F.col("customer_state")), delivery))

    def category(entry: Column) -> Column:
        return F.array(_item("category", entry.category_name))

    def within_category(entry: Column) -> Column:
        return _setting(False, entry.category_name, entry.revenue, F.concat(F.col("everywhere"), category(entry)))

    nothing = F.lit(None).cast("string")
    settings = F.concat(
        F.array(_setting(True, nothing, F.col("revenue"), F.col("everywhere"))),
        F.transform("categories", lambda c: _setting(True, nothing, c.revenue, category(c))),
        F.transform("categories", within_category))
    rows = (facts.withColumn("everywhere", everywhere)
            .select("is_on_time_delivery", "review_score", F.explode(settings).alias("set"))
            .select("is_on_time_delivery", "review_score", "set.*")
            .select("*", F.explode("items").alias("shown")))
    return (rows.groupBy("all_categories", "category_name", "shown.visual", "shown.item")
            .agg(F.sum("revenue").cast("decimal(23,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"),
                 ratio(F.count_if(on_time), F.count(on_time)).alias("on_time_rate"),
                 F.avg("review_score").alias("avg_review_score")))


def _item(visual: str, item: Column) -> Column:
    return F.struct(F.lit(visual).alias("visual"), item.alias("item"))


def _setting(every: bool, category: Column, revenue: Column, items: Column) -> Column:
    """The order's share in one slicer setting, and the items it belongs to there."""
    return F.struct(F.lit(every).alias("all_categories"), category.alias("category_name"),
                    revenue.cast("decimal(33,2)").alias("revenue"), items.alias("items"))
