"""Business measures over the marts: revenue, retention, delivery and segments.

Every measure aggregates on the executors and returns a small DataFrame.
Shares that need a grand total take it from a window over the already
aggregated rows (a few segments, categories, states or months), never over
order-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.functions.calendar import day_difference, month_start, months_between_starts
from marketstar.functions.numeric import ratio
from marketstar.functions.scoring import rfm_segment
from marketstar.operators.ranking import with_global_position
from marketstar.plans.marts import DEFAULT_CALENDAR, Calendar, in_core_period

AT_RISK_HIGH_VALUE = "At Risk (High Value)"


def _everything():
    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _one_row(spark: SparkSession, **columns) -> DataFrame:
    """One row whose columns are scalar subqueries over the data."""
    return spark.range(1).select(*[c.alias(name) for name, c in columns.items()])


# headline counts -----------------------------------------------------------

def customer_count(dim_customers: DataFrame) -> DataFrame:
    """Number of persons in the person dimension."""
    return dim_customers.agg(F.count(F.lit(1)).alias("customer_count"))


def one_time_customer_count(customer_orders: DataFrame) -> DataFrame:
    """Persons with exactly one valid order; no scores are needed to count them."""
    return customer_orders.agg(F.count_if(F.col("order_count") == 1).alias("one_time_customers"))


def total_revenue(items: DataFrame) -> DataFrame:
    """Line revenue over the item fact, all statuses, rounded half away from zero to cents."""
    return items.agg(F.round(F.sum("item_total_revenue"), 2).alias("total_revenue"))


#: What each step from all raw lines to lifetime revenue leaves out; lines belong to the first group that fits.
BRIDGE_GROUPS = ((1, "no order"), (2, "no customer"), (3, "canceled"), (4, "unavailable"), (5, "valid"))


def revenue_bridge(stg_order_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Why revenue totals differ: lines, orders and revenue that each step leaves out, and what remains.

    ``remaining_revenue`` counts a group and all later ones. It is the raw total at step 1, the
    line fact's total at step 3 and lifetime revenue at step 5. All five groups are always present.

    Lines are summed per order first, so an order is joined and counted once however many lines it has.
    """
    spark = stg_order_items.sparkSession
    by_order = stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    people = stg_customers.select("customer_order_id", F.lit(True).alias("has_person"))
    orders = (stg_orders.select("order_id", "customer_order_id", "order_status", F.lit(True).alias("has_order"))
              .join(people, "customer_order_id", "left"))
    status = F.col("order_status")
    step = (F.when(F.col("has_order").isNull(), 1).when(F.col("has_person").isNull(), 2)
            .when(status == "canceled", 3).when(status == "unavailable", 4).otherwise(5))
    grouped = (by_order.join(orders, "order_id", "left").groupBy(step.alias("step"))
               .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
                    F.sum("revenue").alias("revenue")))
    groups = spark.createDataFrame(BRIDGE_GROUPS, "step int, group_name string")
    later = Window.orderBy("step").rowsBetween(Window.currentRow, Window.unboundedFollowing)  # five rows
    money = "decimal(23,2)"
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("lines", "orders")]
    return (groups.join(grouped, "step", "left")
            .select("step", "group_name", *counts, F.coalesce("revenue", F.lit(0)).cast(money).alias("revenue"))
            .withColumn("remaining_revenue", F.sum("revenue").over(later).cast(money)))


def business_checks_summary(spark: SparkSession, dim_customers: DataFrame, customer_orders: DataFrame,
                            items: DataFrame) -> DataFrame:
    """People, one-time buyers and total revenue in one row."""
    return _one_row(spark,
                    customer_count=customer_count(dim_customers).scalar(),
                    one_time_customers=one_time_customer_count(customer_orders).scalar(),
                    total_revenue=total_revenue(items).scalar())


def single_purchase_rate(spark: SparkSession, customer_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One-time buyers over all persons; persons without a valid order count only below the line."""
    once = one_time_customer_count(customer_orders).scalar()
    everyone = customer_count(dim_customers).scalar()
    return _one_row(spark, one_time_customers=once, customer_count=everyone,
                    single_purchase_rate=ratio(once, everyone))


# segments ------------------------------------------------------------------

def _segment_totals(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("segment_count"),
                                               F.sum("monetary").alias("_monetary"))


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Persons and lifetime revenue per segment, largest revenue first (``segment_rank``)."""
    rounded = _segment_totals(rfm).withColumn("monetary", F.round("_monetary", 2))
    order = Window.orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())
    return rounded.select("customer_segment", "segment_count", "monetary",
                          F.row_number().over(order).alias("segment_rank"))


def segment_share(rfm: DataFrame) -> DataFrame:
    """Each segment's share of persons and revenue, with the running revenue share.

    The running share at rank 2 is the revenue share of the top two segments.
    """
    totals = _segment_totals(rfm)
    order = Window.orderBy(F.col("_monetary").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = totals.select(
        "customer_segment", "_monetary",
        ratio(F.col("segment_count"), F.sum("segment_count").over(_everything())).alias("person_share"),
        ratio(F.col("_monetary"), F.sum("_monetary").over(_everything())).alias("revenue_share"))
    return shares.select(
        "customer_segment", F.row_number().over(order).alias("segment_rank"), "person_share",
        "revenue_share", F.sum("revenue_share").over(running).alias("cumulative_revenue_share"))


def rfm_cell_counts(rfm: DataFrame) -> DataFrame:
    """Persons and lifetime revenue per (recency, frequency, spend) score cell that occurs."""
    return (rfm.groupBy("recency_score", "frequency_score", "monetary_score")
            .agg(F.count(F.lit(1)).alias("persons"), F.sum("monetary").alias("monetary"))
            .withColumn("customer_segment",
                        rfm_segment(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"))))


def lapsing_value(rfm: DataFrame) -> DataFrame:
    """Number and lifetime value of lapsing high-value persons (null value when none)."""
    return (rfm.where(F.col("customer_segment") == AT_RISK_HIGH_VALUE)
            .agg(F.count(F.lit(1)).alias("persons"), F.sum("monetary").alias("lifetime_value")))


def at_risk_customers(rfm: DataFrame, dim_customers: DataFrame, k: int | None = None) -> DataFrame:
    """Lapsing high-value persons by lifetime value, highest first, with their latest location.

    With ``k`` the top k come from a per-partition top-k merge; without it the
    ranks of the whole list are exact positions computed in parallel.
    """
    people = (rfm.where(F.col("customer_segment") == AT_RISK_HIGH_VALUE)
              .select("customer_id", "monetary", "frequency", "recency_days")
              .join(dim_customers.select("customer_id", "customer_city", "customer_state"), "customer_id", "left"))
    order = [F.col("monetary").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    if k is not None:
        top = people.orderBy(*order).limit(k)
        ranked = top.withColumn("value_rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = with_global_position(people, order, "value_rank")
    return ranked.select(F.col("value_rank").cast("int").alias("value_rank"), "customer_id", "monetary",
                         "frequency", "recency_days", "customer_city", "customer_state")


# revenue -------------------------------------------------------------------

def _share_of_total(grouped: DataFrame, value: str) -> DataFrame:
    """Each group's share of the grand total, taken from the few grouped rows so that the data is read once."""
    return grouped.withColumn(f"{value}_share", ratio(F.col(value), F.sum(value).over(_everything())))


def of_category(items: DataFrame, category: str | None) -> DataFrame:
    """The lines of one category, or all lines without one."""
    return items if category is None else items.where(F.col("category_name") == F.lit(category))


def orders_with_category(orders: DataFrame, items: DataFrame, category: str) -> DataFrame:
    """The orders that hold at least one line of the category, each once."""
    return orders.join(of_category(items, category).select("order_id"), "order_id", "left_semi")


def revenue_by_category(items: DataFrame) -> DataFrame:
    """Revenue, distinct orders and revenue share per category (null category as its own row)."""
    grouped = items.groupBy("category_name").agg(F.sum("item_total_revenue").alias("revenue"),
                                                 F.count_distinct("order_id").alias("orders"))
    return _share_of_total(grouped, "revenue")


def revenue_by_state(items: DataFrame) -> DataFrame:
    """Revenue, distinct orders and revenue share per customer state at order time."""
    grouped = items.groupBy("customer_state").agg(F.sum("item_total_revenue").alias("revenue"),
                                                  F.count_distinct("order_id").alias("orders"))
    return _share_of_total(grouped, "revenue")


def sliced_order_measures(items: DataFrame, category: str | None = None) -> DataFrame:
    """Revenue, distinct orders and mean order value under an optional category slicer."""
    if category is not None:
        items = items.where(F.col("category_name") == F.lit(category))
    return (items.agg(F.sum("item_total_revenue").alias("revenue"),
                      F.count_distinct("order_id").alias("orders"))
            .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders"))))


def category_monthly_revenue(items: DataFrame) -> DataFrame:
    """Revenue, distinct orders and lines per purchase month and category."""
    return (items.groupBy(month_start(F.col("order_date_key")).alias("month_start_date"), "category_name")
            .agg(F.sum("item_total_revenue").alias("revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines")))


def top_categories_per_month(items: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue categories of each month; ties by category name.

    The window runs over the month-by-category totals, whose size is bounded
    by months times categories, not by the number of lines.
    """
    monthly = category_monthly_revenue(items).where(F.col("category_name").isNotNull())
    order = Window.partitionBy("month_start_date").orderBy(F.col("revenue").desc_nulls_last(),
                                                           F.col("category_name").asc())
    return (monthly.withColumn("category_rank", F.row_number().over(order))
            .where(F.col("category_rank") <= k)
            .select("month_start_date", "category_rank", "category_name", "revenue"))


def monthly_revenue(items: DataFrame, dim_date: DataFrame, core_only: bool = True,
                    category: str | None = None) -> DataFrame:
    """Revenue per calendar month, 0 for months without sales, and month-over-month growth.

    Lines are summed per month first; the calendar months (a few dozen rows)
    are then joined to the sums. Growth is null for the first month and after
    a month with no revenue.
    """
    if category is not None:
        items = items.where(F.col("category_name") == F.lit(category))
    per_month = items.groupBy(month_start(F.col("order_date_key")).alias("month_start_date")).agg(
        F.sum("item_total_revenue").alias("_revenue"))
    months = dim_date
    if core_only:
        months = months.where("is_core_analysis_period")
    months = months.select("month_start_date").distinct()
    joined = months.join(per_month, "month_start_date", "left").select(
        "month_start_date", F.coalesce("_revenue", F.lit(0).cast("decimal(23,2)")).alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("month_start_date"))
    return joined.select("month_start_date", "revenue",
                         ratio(F.col("revenue").cast("double") - prev.cast("double"), prev).alias("growth"))


def core_period_coverage(items: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Share of all line revenue whose purchase day lies in the reporting period.

    The period is a date range of the calendar, so it is applied as a
    predicate instead of a join to the calendar table.
    """
    core = in_core_period(F.col("order_date_key"), calendar)
    return (items.agg(F.sum("item_total_revenue").alias("total_revenue"),
                      F.coalesce(F.sum(F.when(core, F.col("item_total_revenue"))),
                                 F.lit(0).cast("decimal(23,2)")).alias("core_revenue"))
            .withColumn("core_share", ratio(F.col("core_revenue"), F.col("total_revenue"))))


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and revenue share per month for first against repeat orders."""
    grouped = (orders.groupBy(month_start(F.col("order_date_key")).alias("month_start_date"),
                              "customer_order_type")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.coalesce(F.sum("order_total_revenue"), F.lit(0).cast("decimal(33,2)")).alias("revenue")))
    month = Window.partitionBy("month_start_date")
    return grouped.withColumn("revenue_share", ratio(F.col("revenue"), F.sum("revenue").over(month)))


# persons over time -----------------------------------------------------------

def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Orders, distinct persons and first-time persons per purchase month; ``orders`` needs the order type.

    Orders are first reduced to one row per (month, person), so a person with
    many orders is combined map-side; every person has one order of type 'New',
    so counting those counts new persons.
    """
    per_person = (orders.groupBy(month_start(F.col("order_date_key")).alias("month_start_date"), "customer_id")
                  .agg(F.count(F.lit(1)).alias("_orders"),
                       F.count_if(F.col("customer_order_type") == "New").alias("_new")))
    return per_person.groupBy("month_start_date").agg(
        F.sum("_orders").alias("orders"), F.count(F.lit(1)).alias("active_persons"),
        F.sum("_new").alias("new_persons"))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again in each later month.

    Purchases are reduced to distinct (person, month) pairs first, so the
    per-person window that finds the cohort sees at most one row per month.
    """
    months = (purchases.select("customer_id", month_start(F.col("order_purchase_timestamp")).alias("_month"))
              .distinct())
    with_cohort = months.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    active = (with_cohort.withColumn("month_offset", months_between_starts(F.col("_month"), F.col("cohort_month")))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_persons")))
    sizes = active.where(F.col("month_offset") == 0).select("cohort_month",
                                                           F.col("active_persons").alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_persons",
                    ratio(F.col("active_persons"), F.col("cohort_size")).alias("retention_rate")))


# delivery ------------------------------------------------------------------

def _orders_with_lines(orders: DataFrame) -> DataFrame:
    """Order facts that have at least one line: exactly the distinct orders of the item fact."""
    return orders.where(F.col("item_count").isNotNull())


def on_time_rate(orders: DataFrame) -> DataFrame:
    """On-time orders over delivered orders, each order with lines counted once."""
    flag = F.col("is_on_time_delivery")
    return (_orders_with_lines(orders)
            .agg(F.count(flag).alias("delivered_orders"), F.count_if(flag).alias("on_time_orders"))
            .withColumn("on_time_rate", ratio(F.col("on_time_orders"), F.col("delivered_orders"))))


def review_by_delivery(orders: DataFrame) -> DataFrame:
    """Orders, reviewed orders and mean review, on time against late, each order once."""
    return (_orders_with_lines(orders).where(F.col("is_on_time_delivery").isNotNull())
            .groupBy("is_on_time_delivery")
            .agg(F.count(F.lit(1)).alias("orders"), F.count("review_score").alias("reviewed_orders"),
                 F.avg("review_score").cast("double").alias("avg_review_score")))


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Orders delivered after the estimate (or without one), with calendar days late."""
    return (orders.where(F.col("is_on_time_delivery") == F.lit(False))
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_estimated_delivery_date", "order_delivered_customer_date",
                    day_difference(F.col("order_delivered_customer_date"),
                                   F.col("order_estimated_delivery_date")).alias("days_late"),
                    "review_score"))


def delivery_performance_by_state(orders_wide: DataFrame) -> DataFrame:
    """Delivered orders, on-time rate and mean delivery times per state at order time."""
    delivered = orders_wide.where(F.col("order_delivered_customer_date").isNotNull())
    return (delivered.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(F.col("is_on_time_delivery")).alias("on_time_orders"),
                 F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
                 F.avg("delivery_vs_estimate_days").cast("double").alias("avg_days_vs_estimate"))
            .select("customer_state", "delivered_orders", "on_time_orders",
                    ratio(F.col("on_time_orders"), F.col("delivered_orders")).alias("on_time_rate"),
                    "avg_delivery_days", "avg_days_vs_estimate"))


def seller_scorecard(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: revenue, lines, orders, on-time rate and mean review over its orders.

    Lines are reduced to (seller, order) first, so each order's flag and
    review count once per seller and the large seller is combined map-side.
    """
    per_order = (items.groupBy("seller_id", "order_id")
                 .agg(F.sum("item_total_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_lines"),
                      F.max("is_on_time_delivery").alias("_on_time"), F.max("review_score").alias("_review")))
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("_revenue").cast("decimal(23,2)").alias("revenue"), F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
        ratio(F.count_if(F.col("_on_time")), F.count("_on_time")).alias("on_time_rate"),
        F.avg("_review").cast("double").alias("avg_review_score"))
    return (per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "seller_state", "revenue", "lines", "orders", "on_time_rate",
                    "avg_review_score"))


# payments ------------------------------------------------------------------

def payment_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders, value, mean instalments and value share per payment type."""
    grouped = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").cast("double").alias("avg_installments"))
    return _share_of_total(grouped, "total_value").withColumnRenamed("total_value_share", "value_share")


def payment_reconciliation(items: DataFrame, payments: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Orders whose payments and line revenue differ by more than the tolerance, or have only one side."""
    item_totals = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("payments_total"))
    both = item_totals.join(paid, "order_id", "full_outer").withColumn(
        "difference", F.col("payments_total") - F.col("items_total"))
    one_side = F.col("items_total").isNull() != F.col("payments_total").isNull()
    return (both.where(one_side | (F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(3,2)")))
            .select("order_id", "items_total", "payments_total", "difference"))
