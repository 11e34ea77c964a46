"""Later batches and deliveries: merged marts equal a rebuild, and tables change together or not at all."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketstar.plans.incremental import MART_KEYS, IncrementalWarehouse
from marketstar.plans.star import StarSchema
from marketstar.sources.csv import write_csv
from marketstar.sources.landing import land_release
from marketstar.sources.release import ReleasedTables
from marketstar.sources.schemas import RAW_SCHEMAS
from marketstar.sources.tables import RAW_TABLE_NAMES
from tests.conftest import rows_of
from tests.golden import golden_tables


def contents(df):
    return rows_of(map(tuple, df.select(sorted(df.columns)).collect()))


def test_late_orders_moved_persons_and_new_categories(spark, tmp_path):
    raw = golden_tables(spark)
    bought = dt.datetime(2016, 12, 1)

    def rows(name, *values):
        return spark.createDataFrame(values, RAW_SCHEMAS[name])

    # Made-up batch: an order placed before all others of u1, a later status, an order that now belongs to
    # another person, a product that changes its category, and one more line of a known order.
    batch = {
        "order_headers": rows("order_headers", ("o0", "k0", "delivered", bought, None, None, bought, bought),
                              ("o7", "k7", "canceled", dt.datetime(2017, 4, 1, 8), None, None, None, None)),
        "order_customers": rows("order_customers", ("k0", "u1", "09999", "city", "SP"), ("k4", "u3", "01234", "x", "MG")),
        "order_items": rows("order_items", ("o0", 1, "p1", "s1", bought, Decimal("9.00"), Decimal("1.00")),
                            ("o2", 2, "p2", "s1", bought, Decimal("1.00"), Decimal("1.00"))),
        "products": rows("products", ("p2", "brinquedos", 1, 1, 1, 1.0, 1.0, 1.0, 1.0))}
    replaced = {"order_headers": "order_id", "order_customers": "customer_id", "products": "product_id"}
    final = {name: (raw[name].join(new, replaced[name], "left_anti").select(new.columns) if name in replaced else raw[name])
             .unionByName(new) for name, new in batch.items()}
    full = StarSchema(spark, raw.with_tables(**final))

    store = IncrementalWarehouse(spark, str(tmp_path / "state"))
    store.merge({name: raw[name] for name in RAW_TABLE_NAMES})
    before = store.tables.parts()
    report = {row.model: tuple(row)[1:] for row in store.merge(batch).collect()}
    after = store.tables.parts()
    assert after["stg_order_reviews"] == before["stg_order_reviews"]  # the batch has no reviews
    assert after["int_order_revenue"] != before["int_order_revenue"]
    assert contents(store.mart("int_order_revenue")) == contents(full.int_order_revenue)
    for name in MART_KEYS:
        assert contents(store.mart(name)) == contents(full.model(name)), name
    assert report["fct_orders"] == (9, 1, 5)  # o1 is no first order any more; o2, o4, o7 and o8 change too
    assert report["dim_date"] == (1096, 0, 0)
    assert report["dim_products"] == (3, 0, 1)

    some = IncrementalWarehouse(spark, str(tmp_path / "state"), marts=["dim_sellers"])
    some.merge({"order_items": batch["order_items"].where("order_id = 'o2'")})
    assert "int_order_revenue" not in some.tables.parts()  # out of date, and made again when it is next read


def test_only_changed_months_are_written(spark, tmp_path):
    raw = golden_tables(spark)
    store = IncrementalWarehouse(spark, str(tmp_path / "state"), marts=["fct_orders"])
    store.merge({name: raw[name] for name in RAW_TABLE_NAMES})
    before = store.tables.parts()["fct_orders"]
    assert set(before) == {"2017-01", "2017-03", "2017-04"}
    when = dt.datetime(2017, 5, 1)
    review = spark.createDataFrame([("r8", "o2", 5, None, None, when, when)], RAW_SCHEMAS["order_reviews"])
    assert [tuple(row) for row in store.merge({"order_reviews": review}).collect()] == [("fct_orders", 8, 0, 1)]
    after = store.tables.parts()["fct_orders"]
    assert {month for month in before if before[month] != after[month]} == {"2017-03"}


@pytest.fixture
def delivery(spark, tmp_path):
    raw = golden_tables(spark)
    manifest = {}
    for name in ("order_headers", "sellers", "order_items"):
        manifest[name] = str(tmp_path / name)
        write_csv(raw[name], manifest[name])
    return manifest


def test_a_bad_file_or_a_stop_keeps_the_previous_delivery(spark, tmp_path, delivery, monkeypatch):
    tables = ReleasedTables(spark, str(tmp_path / "landed"))
    assert land_release(spark, delivery, tables.root) == {}
    before = {name: contents(tables.read(name)) for name in delivery}

    sellers = spark.read.option("header", True).csv(delivery["sellers"])
    write_csv(sellers.union(sellers), str(tmp_path / "more"))
    items = spark.read.option("header", True).csv(delivery["order_items"])
    write_csv(items.withColumn("price", F.lit("abc")), str(tmp_path / "bad"))
    changed = delivery | {"sellers": str(tmp_path / "more")}
    failed = land_release(spark, changed | {"order_items": str(tmp_path / "bad")}, tables.root)
    assert set(failed) == {"order_items"} and "price" in failed["order_items"]
    assert {name: contents(tables.read(name)) for name in delivery} == before

    write = ReleasedTables.write

    def stopped(self, table, df):
        if table == "order_items":
            raise RuntimeError("stopped midway")
        return write(self, table, df)

    with monkeypatch.context() as patch:
        patch.setattr(ReleasedTables, "write", stopped)
        with pytest.raises(RuntimeError):
            land_release(spark, changed, tables.root)
    assert {name: contents(tables.read(name)) for name in delivery} == before
    assert land_release(spark, changed, tables.root) == {}
    assert tables.read("sellers").count() == 2


def test_tables_of_one_batch_are_read_without_moving_rows(spark, tmp_path):
    sellers = golden_tables(spark)["sellers"]
    store = IncrementalWarehouse(spark, str(tmp_path / "state"), marts=["dim_sellers"])
    store.merge({"sellers": sellers.union(sellers)})
    landed = store.raw()["sellers"]
    assert "Exchange" not in landed._jdf.queryExecution().executedPlan().toString()
    assert contents(landed) == contents(sellers) and contents(store.mart("dim_sellers")) == contents(
        StarSchema(spark, golden_tables(spark)).dim_sellers)


def test_the_query_behind_a_batch_runs_once(spark, tmp_path):
    """The rows that a batch is known by are the stored ones, also where its query gives others each time."""
    warehouse = IncrementalWarehouse(spark, str(tmp_path / "store"), marts=["dim_sellers"])
    made_up = spark.range(5).selectExpr("cast(id AS string) AS seller_id", "'01000' AS seller_zip_code_prefix",
                                        "uuid() AS seller_city", "'SP' AS seller_state")
    warehouse.merge({"sellers": made_up})
    warehouse.merge({"sellers": warehouse.raw()["sellers"]})
    assert len(warehouse.tables.parts()["batches"]) == 1
