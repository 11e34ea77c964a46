"""Runnable reports: each takes a session and the folder of raw Parquet tables.

These are the entry points a scheduler or notebook calls. Each builds the
star schema lazily over ``source_dir`` and returns the report as a DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketstar.plans import approximate, backlog, dashboard, history, lanes, measures, quality, warehouse
from marketstar.plans.freshness import source_freshness as _freshness
from marketstar.plans.intermediate import purchases
from marketstar.plans.marts import orders_with_person
from marketstar.plans.star import StarSchema
from marketstar.session import shared_work_dir


def _star(spark: SparkSession, source_dir: str) -> StarSchema:
    return StarSchema.from_parquet(spark, source_dir)


def _lines(star: StarSchema, category: str | None):
    """The line fact, with the products only where a category is asked for."""
    return star.revenue_lines if category is None else star.order_lines


# models ----------------------------------------------------------------------

def stg_customers(spark, source_dir): return _star(spark, source_dir).stg_customers
def stg_orders(spark, source_dir): return _star(spark, source_dir).stg_orders
def stg_order_items(spark, source_dir): return _star(spark, source_dir).stg_order_items
def stg_order_payments(spark, source_dir): return _star(spark, source_dir).stg_order_payments
def stg_order_reviews(spark, source_dir): return _star(spark, source_dir).stg_order_reviews
def stg_products(spark, source_dir): return _star(spark, source_dir).stg_products
def stg_sellers(spark, source_dir): return _star(spark, source_dir).stg_sellers
def int_order_revenue(spark, source_dir): return _star(spark, source_dir).int_order_revenue
def int_customer_orders(spark, source_dir): return _star(spark, source_dir).int_customer_orders
def dim_date(spark, source_dir): return _star(spark, source_dir).dim_date
def dim_customers(spark, source_dir): return _star(spark, source_dir).dim_customers
def dim_products(spark, source_dir): return _star(spark, source_dir).dim_products
def dim_sellers(spark, source_dir): return _star(spark, source_dir).dim_sellers
def fct_orders(spark, source_dir): return _star(spark, source_dir).fct_orders
def fct_order_items(spark, source_dir): return _star(spark, source_dir).fct_order_items
def fct_customer_rfm(spark, source_dir): return _star(spark, source_dir).fct_customer_rfm


# headline figures and segments ----------------------------------------------

def customer_count(spark, source_dir):
    return measures.customer_count(_star(spark, source_dir).dim_customers)


def one_time_customer_count(spark, source_dir):
    return measures.one_time_customer_count(_star(spark, source_dir).int_customer_orders)


def total_revenue(spark, source_dir):
    return measures.total_revenue(_star(spark, source_dir).revenue_lines)


def business_checks_summary(spark, source_dir):
    s = _star(spark, source_dir)
    return measures.business_checks_summary(spark, s.dim_customers, s.int_customer_orders, s.revenue_lines)


def revenue_bridge(spark, source_dir):
    s = _star(spark, source_dir)
    return measures.revenue_bridge(s.stg_order_items, s.stg_orders, s.stg_customers)


def revenue_operations_page(spark, source_dir):
    s = _star(spark, source_dir)
    return dashboard.revenue_operations_page(s.stg_order_items, s.stg_products, s.order_base, s.calendar)


def single_purchase_rate(spark, source_dir):
    s = _star(spark, source_dir)
    return measures.single_purchase_rate(spark, s.int_customer_orders, s.dim_customers)


def segment_summary(spark, source_dir):
    return measures.segment_summary(_star(spark, source_dir).fct_customer_rfm)


def segment_share(spark, source_dir):
    return measures.segment_share(_star(spark, source_dir).fct_customer_rfm)


def rfm_cell_counts(spark, source_dir):
    return measures.rfm_cell_counts(_star(spark, source_dir).fct_customer_rfm)


def lapsing_value(spark, source_dir):
    return measures.lapsing_value(_star(spark, source_dir).fct_customer_rfm)


def at_risk_customers(spark, source_dir, k: int | None = None):
    s = _star(spark, source_dir)
    return measures.at_risk_customers(s.fct_customer_rfm, s.dim_customers, k)


# revenue -----------------------------------------------------------------------

def monthly_revenue(spark, source_dir, core_only: bool = True, category: str | None = None):
    s = _star(spark, source_dir)
    return measures.monthly_revenue(_lines(s, category), s.dim_date, core_only, category)


def revenue_by_category(spark, source_dir, category: str | None = None):
    return measures.revenue_by_category(measures.of_category(_star(spark, source_dir).order_lines, category))


def revenue_by_state(spark, source_dir, category: str | None = None):
    return measures.revenue_by_state(measures.of_category(_lines(_star(spark, source_dir), category), category))


def sliced_order_measures(spark, source_dir, category: str | None = None):
    return measures.sliced_order_measures(_lines(_star(spark, source_dir), category), category)


def category_monthly_revenue(spark, source_dir):
    return measures.category_monthly_revenue(_star(spark, source_dir).order_lines)


def top_categories_per_month(spark, source_dir, k: int = 5):
    return measures.top_categories_per_month(_star(spark, source_dir).order_lines, k)


def core_period_coverage(spark, source_dir):
    s = _star(spark, source_dir)
    return measures.core_period_coverage(s.revenue_lines, s.calendar)


def new_vs_returning_revenue(spark, source_dir):
    return measures.new_vs_returning_revenue(_star(spark, source_dir).typed_orders)


# persons over time -----------------------------------------------------------------

def monthly_active_customers(spark, source_dir):
    return measures.monthly_active_customers(_star(spark, source_dir).typed_orders)


def cohort_retention(spark, source_dir):
    s = _star(spark, source_dir)
    return measures.cohort_retention(purchases(s.stg_orders, s.stg_customers, s.int_order_revenue))


def segment_migration(spark, source_dir):
    s = _star(spark, source_dir)
    return history.segment_migration(purchases(s.stg_orders, s.stg_customers, s.int_order_revenue), s.calendar)


def customer_location_history(spark, source_dir):
    s = _star(spark, source_dir)
    return history.customer_location_history(orders_with_person(s.stg_orders, s.stg_customers))


def return_after_first_order(spark, source_dir):
    s = _star(spark, source_dir)
    return history.return_after_first_order(purchases(
        s.stg_orders, s.stg_customers, s.int_order_revenue,
        also=("order_delivered_customer_date", "order_estimated_delivery_date")))


def approx_monthly_active_customers(spark, source_dir, relative_error: float = 0.01):
    s = _star(spark, source_dir)
    return approximate.approx_monthly_active_customers(orders_with_person(s.stg_orders, s.stg_customers),
                                                       relative_error)


def approx_rfm_scores(spark, source_dir):
    return approximate.approx_rfm_scores(_star(spark, source_dir).int_customer_orders)


# delivery -------------------------------------------------------------------------------

def _orders(star: StarSchema, category: str | None):
    """The order fact, of orders with a line of the category if one is given."""
    return star.order_base if category is None else measures.orders_with_category(star.order_base, star.order_lines,
                                                                                  category)


def on_time_rate(spark, source_dir, category: str | None = None):
    return measures.on_time_rate(_orders(_star(spark, source_dir), category))


def review_by_delivery(spark, source_dir, category: str | None = None):
    return measures.review_by_delivery(_orders(_star(spark, source_dir), category))


def late_deliveries(spark, source_dir):
    return measures.late_deliveries(_star(spark, source_dir).order_base)


def delivery_performance_by_state(spark, source_dir):
    return measures.delivery_performance_by_state(_star(spark, source_dir).order_base)


def delivery_lanes(spark, source_dir):
    s = _star(spark, source_dir)
    return lanes.delivery_lanes(s.stg_order_items, orders_with_person(s.stg_orders, s.stg_customers), s.stg_sellers,
                                s.raw["geolocation"])


def delivery_backlog(spark, source_dir):
    s = _star(spark, source_dir)
    return backlog.delivery_backlog(orders_with_person(s.stg_orders, s.stg_customers), s.calendar)


def approx_delivery_days_quantiles(spark, source_dir):
    s = _star(spark, source_dir)
    return approximate.approx_delivery_days_quantiles(orders_with_person(s.stg_orders, s.stg_customers))


def seller_scorecard(spark, source_dir):
    s = _star(spark, source_dir)
    return measures.seller_scorecard(s.revenue_lines, s.stg_sellers)


# payments -------------------------------------------------------------------------------

def payment_mix(spark, source_dir):
    return measures.payment_mix(_star(spark, source_dir).stg_order_payments)


def payment_reconciliation(spark, source_dir):
    s = _star(spark, source_dir)
    return measures.payment_reconciliation(s.stg_order_items, s.stg_order_payments)


# data tests --------------------------------------------------------------------------------

def check_not_null(spark, source_dir): return quality.check_not_null(_star(spark, source_dir))
def check_unique_keys(spark, source_dir): return quality.check_unique_keys(_star(spark, source_dir))
def check_composite_keys(spark, source_dir): return quality.check_composite_keys(_star(spark, source_dir))
def check_relationships(spark, source_dir): return quality.check_relationships(_star(spark, source_dir))
def check_accepted_values(spark, source_dir): return quality.check_accepted_values(_star(spark, source_dir))
def check_review_score_range(spark, source_dir): return quality.check_review_score_range(_star(spark, source_dir))
def check_delivery_after_purchase(spark, source_dir):
    return quality.check_delivery_after_purchase(_star(spark, source_dir))
def check_no_negative_revenue(spark, source_dir): return quality.check_no_negative_revenue(_star(spark, source_dir))
def check_revenue_reconciles(spark, source_dir): return quality.check_revenue_reconciles(_star(spark, source_dir))
def check_rfm_reconciles(spark, source_dir): return quality.check_rfm_reconciles(_star(spark, source_dir))


def quality_report(spark, source_dir):
    """Every declared data test, one row per rule with its failures and status.

    The marts are built and stored first, in a new folder under the shared checkpoint folder,
    so each is computed once for all its tests. The 86 rows are kept in a reliable checkpoint.
    """
    stored = warehouse.build_marts(_star(spark, source_dir), shared_work_dir(spark, "report"))
    return quality.quality_report(stored).checkpoint(eager=True)


def warehouse_quality_failures(spark, source_dir, target_dir: str | None = None):
    """Build and store the marts, then list the offending rows of every data test that fails on them."""
    target = target_dir or shared_work_dir(spark, "warehouse")
    return quality.quality_failures(warehouse.build_marts(_star(spark, source_dir), target))


def warehouse_build(spark, source_dir, target_dir: str | None = None):
    """Build the sixteen models, store the seven marts and run all data tests.

    ``target_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    target = target_dir or shared_work_dir(spark, "warehouse")
    return warehouse.warehouse_build(_star(spark, source_dir), target)


# operations ---------------------------------------------------------------------------------

# Default as-of time and thresholds of the freshness report.
FRESHNESS_AS_OF = dt.datetime(2018, 10, 18)
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 168


def source_freshness(spark, source_dir, as_of: dt.datetime = FRESHNESS_AS_OF,
                     warn_hours: int = FRESHNESS_WARN_HOURS, error_hours: int = FRESHNESS_ERROR_HOURS):
    s = _star(spark, source_dir)
    return _freshness(spark, s.raw, as_of, warn_hours, error_hours)
