"""The models and reports stay exact when one person, one order and one product hold a third of the rows."""

import datetime as dt
from decimal import Decimal

import pytest

from marketstar import jobs
from marketstar.plans.statements import statement
from marketstar.sources.schemas import RAW_SCHEMAS
from tests.conftest import assert_same_rows, duck_for

CHECKED = ["fct_orders", "fct_order_items", "dim_customers", "int_customer_orders", "fct_customer_rfm",
           "segment_summary", "revenue_by_category", "monthly_active_customers", "seller_scorecard",
           "check_composite_keys", "quality_report", "segment_migration", "customer_location_history",
           "revenue_operations_page", "delivery_lanes", "revenue_bridge"]


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    # A made-up marketplace: person "whale" places a third of the orders, order "big" holds a third of
    # the lines, product "hit" appears on a third of the lines; purchase times tie often.
    folder = tmp_path_factory.mktemp("skewed")
    orders, customers, items, reviews = [], [], [], []
    start = dt.datetime(2017, 1, 1)
    for i in range(1500):
        person = "whale" if i % 3 == 0 else f"p{i % 211:03d}"
        status = "canceled" if i % 17 == 0 else "delivered"
        bought = start + dt.timedelta(hours=(i * 37) % 9000)
        delivered = bought + dt.timedelta(days=i % 20) if status == "delivered" else None
        orders.append((f"o{i:05d}", f"k{i:05d}", status, bought, bought, None, delivered,
                       bought + dt.timedelta(days=10)))
        customers.append((f"k{i:05d}", person, f"{i % 90:05d}", "city", ["SP", "RJ", None][i % 3]))
        if i % 4 == 0:
            reviews.append((f"r{i}", f"o{i:05d}", 1 + i % 5, None, None, bought, bought))
    orders.append(("big", "kbig", "delivered", start, start, None, start, start))
    customers.append(("kbig", "whale", "00001", "city", "SP"))
    for j in range(3000):
        order = "big" if j % 3 == 0 else f"o{j % 1500:05d}"
        product = "hit" if j % 3 == 1 else f"x{j % 50}"
        items.append((order, j, product, f"s{j % 7}", start, Decimal(f"{j % 100}.{j % 97:02d}"),
                      Decimal(f"{j % 9}.50")))
    tables = {
        "order_headers": orders, "order_customers": customers, "order_items": items, "order_reviews": reviews,
        "order_payments": [("big", 1, "voucher", 1, Decimal("10.00"))],
        "products": [("hit", "brinquedos", 5, 50, 1, 100.0, 1.0, 1.0, 1.0)]
                    + [(f"x{k}", None if k % 9 == 0 else "beleza", 5, 50, 1, 10.0, 1.0, 1.0, 1.0) for k in range(50)],
        "sellers": [(f"s{k}", "01000", "city", "SP") for k in range(7)],
        "category_translation": [("brinquedos", "toys"), ("beleza", "beauty")],
        "geolocation": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", CHECKED)
def test_exact_under_skew_with_hot_groups_spread(spark, skewed_folder, name):
    got = getattr(jobs, name)(spark, skewed_folder)
    if name == "quality_report":
        assert got.count() == 86
        return
    assert_same_rows(got, duck_for(skewed_folder).sql(statement(name)))
