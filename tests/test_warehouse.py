"""Warehouse build and the per-rule report agree with the individual checks, rebuild cleanly and recover."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketstar.operators import checks
from marketstar.plans import intermediate, marts, quality, warehouse
from marketstar.plans.star import MODEL_ORDER, StarSchema
from marketstar.sources.schemas import RAW_SCHEMAS
from marketstar.sources.stored import publish_table, read_table
from marketstar.sources.tables import RawTables
from tests.conftest import data_dir
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def odd_star(spark):
    return StarSchema.from_parquet(spark, data_dir("odd"))


def test_report_matches_the_individual_checks(spark, odd_star, tmp_path):
    stored = warehouse.build_marts(odd_star, str(tmp_path / "marts"))
    report = {(r.model_name, r.test_name, r.column_name): r.failures for r in quality.quality_report(stored).collect()}
    assert len(report) == 86
    for r in quality.check_not_null(odd_star).collect():
        assert report[(r.model_name, "not_null", r.column_name)] == r.null_rows
    unique = {}
    for r in quality.check_unique_keys(odd_star).collect():
        unique[(r.model_name, r.column_name)] = unique.get((r.model_name, r.column_name), 0) + 1
    for model, col in quality.STAGING_KEYS:
        assert report[(model, "unique", col)] == unique.get((model, col), 0)
    orphans = {}
    for r in quality.check_relationships(odd_star).collect():
        orphans[r.rule] = orphans.get(r.rule, 0) + r.child_rows
    for child, col, _, _ in quality.STAGING_RELATIONSHIPS:
        assert report[(child, "relationship", col)] == orphans.get(f"{child}.{col}", 0)
    bad = quality.check_delivery_after_purchase(odd_star).count()
    assert report[("fct_orders", "delivery_after_purchase", "order_delivered_customer_date")] == bad


def with_planted_faults(spark) -> RawTables:
    """The golden tables with made-up faults: nulls, repeats, orphans, bad values, deliveries before the purchase."""
    raw = golden_tables(spark)

    def rows(name, *values):
        return raw[name].unionByName(spark.createDataFrame(values, RAW_SCHEMAS[name]))

    bought = dt.datetime(2017, 4, 1)
    return raw.with_tables(
        order_headers=rows("order_headers", ("o8", "k8", "lost", bought, None, None, None, None),
                           ("o9", "nobody", "delivered", bought, None, None, bought - dt.timedelta(1), None),
                           ("o10", "k10", "delivered", bought, None, None, bought - dt.timedelta(1), None)),
        order_customers=rows("order_customers", ("k10", "u6", "01234", "city", None)),
        order_items=rows("order_items", ("o10", 1, "gone", "s1", bought, Decimal("-5.00"), Decimal("1.00")),
                         ("o10", 1, "gone", "s1", bought, Decimal("-5.00"), Decimal("1.00")),
                         ("o11", 2, None, "s9", bought, None, Decimal("1.00"))),
        order_payments=rows("order_payments", ("o1", 1, "shells", 1, None)),
        order_reviews=rows("order_reviews", ("r9", "o2", 9, None, None, bought, bought),
                           ("r9", "o7", None, None, None, bought, bought)),
        products=rows("products", ("p1", "brinquedos", 1, 1, 1, 1.0, 1.0, 1.0, 1.0)),
        sellers=rows("sellers", ("s1", "01001", "city", None)),
        category_translation=rows("category_translation", ("other", "toys")))


@pytest.mark.parametrize("planted", [True, False])
def test_offending_rows_add_up_to_the_report(spark, odd_star, tmp_path, planted):
    star = StarSchema(spark, with_planted_faults(spark)) if planted else odd_star
    stored = warehouse.build_marts(star, str(tmp_path / "marts"))
    found = {}
    for row in quality.quality_failures(stored).collect():
        found.setdefault((row.model_name, row.test_name, row.column_name), []).append(row)
    report = {(r.model_name, r.test_name, r.column_name): r.failures for r in quality.quality_report(stored).collect()}
    assert set(found) <= set(report)
    for rule, failures in report.items():
        rows = found.get(rule, [])
        assert failures == (len(rows) if rule[1].startswith("unique") else sum(r.failing_rows for r in rows)), rule
    if planted:
        assert len(found) >= 20
        assert [tuple(r)[3:] for r in found["stg_order_items", "relationship", "product_id"]] == [("o10", 1, "gone", 2)]
        assert [tuple(r)[3:] for r in found["stg_orders", "accepted_values", "order_status"]] == [
            ("o8", None, "lost", 1)]
        assert [tuple(r)[3:] for r in found["stg_order_reviews", "accepted_range", "review_score"]] == [
            ("o2", None, None, 1)]
        assert [tuple(r)[3:] for r in found["stg_products", "unique", "product_id"]] == [("p1", None, None, 2)]


def test_keys_with_equal_hashes_are_told_apart(spark, tmp_path, monkeypatch):
    """The offending rows stay the same if all keys share their first hash, sent to every task or not."""
    stored = warehouse.build_marts(StarSchema(spark, with_planted_faults(spark)), str(tmp_path / "marts"))
    want = sorted(map(str, quality.quality_failures(stored).collect()))
    digest = checks.key_digest
    monkeypatch.setattr(checks, "key_digest", lambda *c: [F.lit(7).cast("long").alias("_key0"), digest(*c)[1]])
    for few in (quality.FEW_KEYS, 0):
        monkeypatch.setattr(quality, "FEW_KEYS", few)
        assert sorted(map(str, quality.quality_failures(stored).collect())) == want


def test_only_keys_that_fail_are_grouped_as_text(spark, tmp_path, monkeypatch):
    """Keys that pass are compared by short hashes; the ids themselves, most of a shuffle, stay where they are."""
    raw = golden_tables(spark)
    twice = raw["sellers"].unionByName(raw["sellers"].where("seller_id = 's1'"))
    stored = warehouse.build_marts(StarSchema(spark, raw.with_tables(sellers=twice)), str(tmp_path / "marts"))
    grouped = []
    for name in ("repeated_values", "repeated_combinations"):
        monkeypatch.setattr(checks, name, lambda df, key, f=getattr(checks, name): grouped.append(key) or f(df, key))
    found = [(r.model_name, r.key_value, r.failing_rows) for r in quality.quality_failures(stored).collect()
             if r.test_name.startswith("unique")]
    assert sorted(found) == [("dim_sellers", "s1", 2), ("stg_sellers", "s1", 2)]
    assert grouped == ["seller_id", "seller_id"]


def test_persons_of_a_build_equal_the_models(spark, tmp_path):
    """Also for persons without purchases and for orders whose customer row, made up here, names no person."""
    raw, bought = with_planted_faults(spark), dt.datetime(2017, 4, 2)
    raw = raw.with_tables(
        order_headers=raw["order_headers"].unionByName(spark.createDataFrame(
            [("o20", "k20", "delivered", bought, None, None, None, None)], RAW_SCHEMAS["order_headers"])),
        order_customers=raw["order_customers"].unionByName(spark.createDataFrame(
            [("k20", None, "01234", "city", "SP")], RAW_SCHEMAS["order_customers"])),
        order_items=raw["order_items"].unionByName(spark.createDataFrame(
            [("o20", 1, "p1", "s1", bought, Decimal("5.00"), Decimal("1.00"))], RAW_SCHEMAS["order_items"])))
    star = StarSchema(spark, raw)
    stored = warehouse.build_marts(star, str(tmp_path / "marts"))
    for name in ("int_customer_orders", "dim_customers"):
        want = star.model(name)
        assert stored.model(name).dtypes == want.dtypes
        assert sorted(map(str, stored.model(name).collect())) == sorted(map(str, want.collect()))
    assert stored.int_customer_orders.where("customer_id IS NULL").count() == 1


def stored_marts(spark, folder):
    return {name: read_table(spark, f"{folder}/{name}") for name, kind in MODEL_ORDER if kind == "table"}


def test_two_builds_give_identical_marts_and_a_failed_build_recovers(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    first = {r.model: r.row_count for r in
             warehouse.warehouse_build(StarSchema.from_parquet(spark, data_dir("sf0.001")), target).collect()}
    assert len(first) == 16
    snapshot = {name: sorted(df.collect()) for name, df in stored_marts(spark, target).items()}

    class Broken(StarSchema):
        @property
        def fct_customer_rfm(self):
            raise RuntimeError("stopped midway")

    with pytest.raises(RuntimeError):
        warehouse.warehouse_build(Broken.from_parquet(spark, data_dir("sf0.001")), target)
    again = {r.model: r.row_count for r in
             warehouse.warehouse_build(StarSchema.from_parquet(spark, data_dir("sf0.001")), target).collect()}
    assert again == first
    assert {name: sorted(df.collect()) for name, df in stored_marts(spark, target).items()} == snapshot
    for name, df in stored_marts(spark, target).items():
        assert df.count() == first[name]


def test_report_job_equals_report_over_stored_marts(spark, odd_star, tmp_path):
    from marketstar import jobs

    direct = sorted(tuple(r) for r in jobs.quality_report(spark, data_dir("odd")).collect())
    stored = warehouse.build_marts(odd_star, str(tmp_path / "marts"))
    assert direct == sorted(tuple(r) for r in quality.quality_report(stored).collect())


def test_a_rebuild_that_stops_during_its_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    publish_table(spark.range(100), path)
    with pytest.raises(Exception, match="stopped midway"):
        publish_table(spark.range(0, 200, 1, 4).selectExpr(
            "if(id = 199, cast(raise_error('stopped midway') as bigint), id) AS id"), path)
    assert read_table(spark, path).count() == 100
    assert publish_table(spark.range(7), path).count() == 7


def test_a_build_joins_orders_to_persons_once(spark, odd_star, tmp_path, monkeypatch):
    """Marts, data tests and row counts share one table of orders and the grouped models."""
    built = []
    joined, grouped = marts.orders_with_person, intermediate.int_order_revenue
    monkeypatch.setattr(marts, "orders_with_person", lambda *a: built.append("orders") or joined(*a))
    monkeypatch.setattr(intermediate, "int_order_revenue", lambda *a: built.append("revenue") or grouped(*a))
    star = StarSchema(spark, odd_star.raw)
    warehouse.warehouse_build(star, str(tmp_path / "marts"))
    assert sorted(built) == ["orders", "revenue"]


def test_digests_tell_nulls_and_columns_apart(spark):
    rows = [("a", None), (None, "a"), ("a", "b"), ("b", "a"), (None, None), ("ab", ""), ("a", "b")]
    digests = spark.createDataFrame(rows, "x string, y string").select(*checks.key_digest("x", "y")).collect()
    assert len(set(digests)) == len(set(rows)) == 6
