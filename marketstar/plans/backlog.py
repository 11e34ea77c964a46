"""Orders on their way: how many were undelivered on each day, where they waited and how many were overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.plans.intermediate import valid_orders
from marketstar.plans.marts import DEFAULT_CALENDAR, Calendar

#: What is counted on each day, in the order of the starting days below.
COUNTS = ("open", "approved", "handed_over", "overdue")


def delivery_backlog(located_orders: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """For each day and customer state with undelivered orders: their number, by stage, and those overdue.

    An order is open from its purchase day until the day before its delivery, or without end if it
    has none. It waits for approval, then for the seller to hand it over, then it is in transit; a
    hand-over also ends the wait of an order that was never approved. It is overdue from its
    estimated day on. Canceled and unavailable orders, and delivered ones without a
    date, are left out. The report ends with the day of the latest purchase.

    Each order adds one where a stage begins and takes it away at delivery. Only the sums of
    these changes are kept for each state and day, so an order that is open for a year costs
    no more than one delivered overnight.
    """
    orders = (valid_orders(located_orders)
              .where("order_status != 'delivered' OR order_delivered_customer_date IS NOT NULL")
              .select("customer_state", F.to_date("order_purchase_timestamp").alias("placed"),
                      F.to_date("order_approved_at").alias("approved"),
                      F.to_date("order_delivered_carrier_date").alias("carried"),
                      F.to_date("order_estimated_delivery_date").alias("due"),
                      F.to_date("order_delivered_customer_date").alias("delivered")))
    begun = [F.col("placed"), F.least("approved", "carried"), F.col("carried"), F.col("due")]
    starts = F.array(*(F.when(day.isNotNull(), F.greatest(day, F.col("placed"))) for day in begun))
    spans = (orders.select("customer_state", "delivered", F.posexplode(starts).alias("count", "start"))
             .where("start < delivered OR (start IS NOT NULL AND delivered IS NULL)"))
    ends = F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
                             F.struct(F.col("delivered").alias("day"), F.lit(-1).alias("change")))).alias("at")
    changes = (spans.select("customer_state", "count", ends).where("at.day IS NOT NULL")
               .groupBy("customer_state", F.col("at.day").alias("day"))
               .agg(*(F.sum(F.when(F.col("count") == i, F.col("at.change")).otherwise(0)).alias(name)
                      for i, name in enumerate(COUNTS))))

    # A state has at most one row for each day from here on.
    by_day = Window.partitionBy("customer_state").orderBy("day")
    last_day = F.least(orders.agg(F.max("placed")).scalar(), F.date_sub(F.lit(calendar.end), 1))
    levels = changes.select("customer_state", *(F.sum(name).over(by_day).alias(name) for name in COUNTS),
                            F.greatest("day", F.lit(calendar.start)).alias("first"),
                            F.least(F.date_sub(F.lead("day").over(by_day), 1), last_day).alias("last"))
    return (levels.where("open > 0 AND first <= last")
            .select(F.explode(F.sequence("first", "last")).alias("day"), "customer_state", F.col("open").alias("open_orders"),
                    (F.col("open") - F.col("approved")).alias("awaiting_approval"),
                    (F.col("approved") - F.col("handed_over")).alias("awaiting_handover"),
                    F.col("handed_over").alias("in_transit"), F.col("overdue").alias("overdue_orders")))
