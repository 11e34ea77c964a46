"""Each data test catches a planted fault and passes the near miss beside it."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketstar.plans import quality
from marketstar.plans.star import StarSchema
from marketstar.sources.schemas import RAW_SCHEMAS
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def raw(spark):
    return golden_tables(spark)


def star_with(spark, raw, **tables):
    return StarSchema(spark, raw.with_tables(**tables))


def add_rows(spark, raw, name, rows):
    return raw[name].unionByName(spark.createDataFrame(rows, RAW_SCHEMAS[name]))


def test_not_null_catches_null_state_only(spark, raw):
    customers = raw["order_customers"].withColumn(
        "customer_state", F.when(F.col("customer_id") == "k3", None).otherwise(F.col("customer_state")))
    got = {(r.model_name, r.column_name): r.null_rows for r in
           quality.check_not_null(star_with(spark, raw, order_customers=customers)).collect()}
    assert len(got) == 23
    assert got[("stg_customers", "customer_state")] == 1
    assert sum(got.values()) == 1  # null delivery dates have no rule


def test_unique_keys_catch_repeats_not_nulls(spark, raw):
    when = dt.datetime(2017, 1, 1)
    headers = add_rows(spark, raw, "order_headers", [
        ("o1", "k1", "delivered", when, None, None, None, None),
        (None, "k9", "delivered", when, None, None, None, None),
        (None, "k9", "delivered", when, None, None, None, None)])
    got = quality.check_unique_keys(star_with(spark, raw, order_headers=headers)).collect()
    assert [(r.model_name, r.key_value, r.occurrences) for r in got] == [("stg_orders", "o1", 2)]


def test_composite_keys_catch_repeated_pairs(spark, raw):
    items = add_rows(spark, raw, "order_items",
                     [("o1", 1, "p1", "s1", dt.datetime(2017, 1, 1), Decimal("1.00"), Decimal("0.00"))])
    got = {(r.model_name, r.order_id, r.sequence_number): r.occurrences for r in
           quality.check_composite_keys(star_with(spark, raw, order_items=items)).collect()}
    assert got == {("stg_order_items", "o1", 1): 2, ("fct_order_items", "o1", 1): 2}


def test_relationships_catch_missing_product_not_null_product(spark, raw):
    items = add_rows(spark, raw, "order_items", [
        ("o2", 2, "p9", "s1", dt.datetime(2017, 1, 1), Decimal("1.00"), Decimal("0.00")),
        ("o2", 3, None, "s1", dt.datetime(2017, 1, 1), Decimal("1.00"), Decimal("0.00"))])
    got = {(r.rule, r.key_value): r.child_rows for r in
           quality.check_relationships(star_with(spark, raw, order_items=items)).collect()}
    assert got == {("stg_order_items.product_id", "p9"): 1}


def test_accepted_values_catch_unknown_status_not_null(spark, raw):
    headers = raw["order_headers"].withColumn(
        "order_status", F.when(F.col("order_id") == "o2", "lost").when(F.col("order_id") == "o3", None)
        .otherwise(F.col("order_status")))
    got = [(r.column_name, r.bad_value, r.rows) for r in
           quality.check_accepted_values(star_with(spark, raw, order_headers=headers)).collect()]
    assert got == [("order_status", "lost", 1)]


def test_review_range_catches_0_and_6_passes_bounds_and_means(spark, raw):
    when = dt.datetime(2017, 5, 1)
    reviews = add_rows(spark, raw, "order_reviews", [
        ("x1", "o3", 0, None, None, when, when), ("x2", "o4", 6, None, None, when, when),
        ("x3", "o5", 0, None, None, when, when), ("x4", "o5", 5, None, None, when, when),
        ("x5", "o6", 1, None, None, when, when), ("x6", "o7", 5, None, None, when, when)])
    got = {r.order_id: r.review_score for r in
           quality.check_review_score_range(star_with(spark, raw, order_reviews=reviews)).collect()}
    assert got == {"o3": 0.0, "o4": 6.0}


def test_delivery_before_purchase_by_one_second(spark, raw):
    headers = raw["order_headers"].withColumn(
        "order_delivered_customer_date",
        F.when(F.col("order_id") == "o1", F.col("order_purchase_timestamp") - F.expr("INTERVAL 1 SECOND"))
        .when(F.col("order_id") == "o2", F.col("order_purchase_timestamp"))
        .otherwise(F.col("order_delivered_customer_date")))
    got = [r.order_id for r in quality.check_delivery_after_purchase(star_with(spark, raw, order_headers=headers))
           .collect()]
    assert got == ["o1"]


def test_negative_revenue_caught_zero_and_null_pass(spark, raw):
    items = raw["order_items"].withColumn(
        "price", F.when(F.col("order_id") == "o7", F.lit(Decimal("-0.01")))
        .when(F.col("order_id") == "o8", F.lit(Decimal("0.00"))).otherwise(F.col("price"))).withColumn(
        "freight_value", F.when(F.col("order_id").isin("o7", "o8"), F.lit(Decimal("0.00")))
        .otherwise(F.col("freight_value")))
    got = {r.order_id: r.order_total_revenue for r in
           quality.check_no_negative_revenue(star_with(spark, raw, order_items=items)).collect()}
    assert got == {"o7": Decimal("-0.01")}


@pytest.mark.parametrize("gap,fails", [("0.06", True), ("0.05", False), ("0.00", False)])
def test_revenue_reconciliation_tolerance(spark, raw, gap, fails):
    star = StarSchema(spark, raw)
    orders = star.order_base.withColumn(
        "order_total_revenue",
        F.when(F.col("order_id") == "o1", F.col("order_total_revenue") + F.lit(Decimal(gap)))
        .otherwise(F.col("order_total_revenue")))
    out = quality.check_revenue_reconciles(star, orders=orders, items=star.order_lines).collect()
    assert bool(out) == fails


def test_revenue_reconciliation_with_an_empty_side_returns_nothing(spark, raw):
    star = StarSchema(spark, raw)
    assert quality.check_revenue_reconciles(star, orders=star.order_base.limit(0)).collect() == []


def test_rfm_reconciliation_catches_a_missing_row(spark, raw):
    star = StarSchema(spark, raw)
    assert quality.check_rfm_reconciles(star).collect() == []
    star.__dict__["fct_customer_rfm"] = star.fct_customer_rfm.where("customer_id <> 'u1'")
    assert [(r.expected_count, r.actual_count) for r in quality.check_rfm_reconciles(star).collect()] == [(3, 2)]


def test_quality_report_counts_every_rule(spark, raw):
    report = quality.quality_report(StarSchema(spark, raw)).collect()
    assert len(report) == 86
    failing = {(r.model_name, r.test_name, r.column_name) for r in report if r.status == "fail"}
    # The golden marketplace has products with untranslated categories, but no broken key.
    assert ("fct_order_items", "not_null", "category_name") not in failing
    assert all(r.failures >= 0 for r in report)
