"""Plan shapes that must hold at any scale: pruned scans, no pair-producing joins, no row-at-a-time Python."""

import re

import pytest

from marketstar import jobs
from tests.conftest import data_dir

REPORTS = ["fct_orders", "fct_order_items", "dim_customers", "fct_customer_rfm", "segment_summary",
           "business_checks_summary", "monthly_revenue", "revenue_by_category", "seller_scorecard",
           "cohort_retention", "payment_reconciliation", "delivery_performance_by_state",
           "check_revenue_reconciles", "approx_rfm_scores", "approx_monthly_active_customers"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_products_or_python_row_udfs(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan  # no row-at-a-time Python UDF anywhere


def test_revenue_report_reads_only_needed_columns(spark):
    plan = physical_plan(jobs.revenue_by_state(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", jobs.revenue_by_state(spark, data_dir("sf0.001"))
                         ._jdf.queryExecution().explainString(
                             spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert schemas, plan
    for schema in schemas:
        assert "review_comment_message" not in schema
        assert "order_approved_at" not in schema
        assert "product_name_lenght" not in schema


def test_status_filter_reaches_the_scan(spark):
    text = jobs.int_customer_orders(spark, data_dir("sf0.001"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert re.search(r"PushedFilters: \[[^\]]*Not\(In\(order_status", text)


GROWING_JOINS = ["stg_products", "int_customer_orders", "dim_customers", "fct_order_items", "revenue_by_category",
                 "payment_reconciliation", "seller_scorecard", "cohort_retention", "check_relationships"]


@pytest.mark.parametrize("name", GROWING_JOINS)
def test_no_forced_broadcast_of_growing_tables(spark, name):
    # With automatic broadcasting off (as for tables above the threshold at scale), no join of
    # order-, line-, person- or product-sized data may still be a broadcast.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
