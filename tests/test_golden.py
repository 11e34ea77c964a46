"""The whole star schema and its measures on the hand-sized golden marketplace."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from marketstar.plans import dashboard, history, lanes, measures
from marketstar.plans.intermediate import purchases
from marketstar.plans.marts import orders_with_person
from marketstar.plans.star import StarSchema
from marketstar.sources.schemas import RAW_SCHEMAS
from tests.golden import golden_tables, ts


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema(spark, golden_tables(spark))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_order_fact(star):
    f = by_key(star.fct_orders, "order_id")
    expected = {  # revenue, delivery days, days vs estimate, on time, review, type
        "o1": (Decimal("165.00"), 1, 8, True, 4.5, "New"),
        "o2": (Decimal("20.00"), 9, 0, False, 2.0, "Returning"),
        "o3": (Decimal("77.00"), None, None, None, None, "New"),
        "o4": (Decimal("33.00"), 15, 0, True, None, "Returning"),
        "o5": (None, None, None, None, None, "New"),
        "o6": (None, None, None, None, None, "New"),
        "o7": (Decimal("11.00"), None, None, None, None, "New"),
        "o8": (Decimal("11.01"), 24, -5, False, 1.0, "Returning"),
    }
    assert set(f) == set(expected)
    for order, want in expected.items():
        r = f[order]
        assert (r.order_total_revenue, r.delivery_days, r.delivery_vs_estimate_days, r.is_on_time_delivery,
                r.review_score, r.customer_order_type) == want, order


def test_person_dimension_and_rfm(star):
    d = by_key(star.dim_customers, "customer_id")
    assert {p: (r.customer_state, r.order_count, r.total_revenue, r.is_repeat_customer) for p, r in d.items()} == {
        "u1": ("RJ", 2, Decimal("185.00"), True), "u2": ("MG", 1, Decimal("33.00"), False),
        "u3": ("BA", None, None, False), "u4": ("SP", None, None, False),
        "u5": ("SC", 2, Decimal("22.01"), True)}
    rfm = by_key(star.fct_customer_rfm, "customer_id")
    assert {p: (r.recency_days, r.recency_score, r.frequency_score, r.monetary_score, r.customer_segment)
            for p, r in rfm.items()} == {
        "u1": (31, 1, 2, 3, "At Risk (High Value)"), "u2": (27, 2, 1, 2, "Lost / Low Value"),
        "u5": (0, 3, 2, 1, "Needs Attention")}


def test_revenue_measures(spark, star):
    assert measures.total_revenue(star.order_lines).first().total_revenue == Decimal("317.01")
    cats = by_key(measures.revenue_by_category(star.order_lines), "category_name")
    assert {c: r.revenue for c, r in cats.items()} == {"toys": Decimal("174.00"), "unknown": Decimal("143.01")}
    assert measures.on_time_rate(star.order_base).first().on_time_rate == 0.5
    months = by_key(measures.monthly_revenue(star.order_lines, star.dim_date), "month_start_date")
    jan_to_apr = [months[m] for m in sorted(months)][:4]
    assert [r.revenue for r in jan_to_apr] == [Decimal("242.00"), Decimal("0.00"), Decimal("53.00"),
                                               Decimal("22.01")]
    assert jan_to_apr[2].growth is None
    lifetime = sum(r.monetary for r in measures.segment_summary(star.fct_customer_rfm).collect())
    assert lifetime == Decimal("240.01")


def test_revenue_bridge(star):
    bridge = measures.revenue_bridge(star.stg_order_items, star.stg_orders, star.stg_customers).collect()
    total, valid, none = Decimal("317.01"), Decimal("240.01"), Decimal("0.00")
    assert sorted(map(tuple, bridge)) == [
        (1, "no order", 0, 0, none, total), (2, "no customer", 0, 0, none, total),
        (3, "canceled", 1, 1, Decimal("77.00"), total), (4, "unavailable", 0, 0, none, valid),
        (5, "valid", 6, 5, valid, valid)]
    nothing = measures.revenue_bridge(star.stg_order_items.limit(0), star.stg_orders, star.stg_customers).collect()
    assert sorted(map(tuple, nothing)) == [(n, name, 0, 0, none, none) for n, name in measures.BRIDGE_GROUPS]


def test_dashboard_counts_an_order_with_two_categories_once(star):
    page = dashboard.revenue_operations_page(star.stg_order_items, star.stg_products, star.order_base)
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in page.collect()}

    def shown(every, category, visual):
        return {key[3]: value for key, value in rows.items() if key[:3] == (every, category, visual)}

    toys = (Decimal("174.00"), 4, 2 / 3, 3.25)
    unknown = (Decimal("143.01"), 3, 0.5, 2.75)
    assert shown(True, None, "category") == {"toys": toys, "unknown": unknown}
    assert shown(False, "toys", "category") == {"toys": toys}
    assert shown(True, None, "month") == {
        "2017-01-01": (Decimal("242.00"), 2, 1.0, 4.5), "2017-03-01": (Decimal("53.00"), 2, 0.5, 2.0),
        "2017-04-01": (Decimal("22.01"), 2, 0.0, 1.0)}
    assert shown(True, None, "delivery") == {
        "on time": (Decimal("198.00"), 2, 1.0, 4.5), "late": (Decimal("31.01"), 2, 0.0, 1.5)}
    assert shown(False, "unknown", "state") == {
        "SP": (Decimal("55.00"), 1, 1.0, 4.5), "MG": (Decimal("77.00"), 1, None, None),
        "SC": (Decimal("11.01"), 1, 0.0, 1.0)}


def test_delivery_lanes(spark, star):
    # Made-up points: customers lie at latitude 0, longitude 1 (the repeated point counts once), the seller at 0, 0.
    points = [("01234", 0.0, 0.0), ("01234", 0.0, 0.0), ("01234", 0.0, 2.0), ("01001", 0.0, 0.0)]
    geolocation = spark.createDataFrame([(*p, "city", "SP") for p in points], RAW_SCHEMAS["geolocation"])
    located = orders_with_person(star.stg_orders, star.stg_customers)
    found = lanes.delivery_lanes(star.stg_order_items, located, star.stg_sellers, geolocation).collect()
    assert {r.customer_state: (r.lines, r.avg_freight, r.avg_delivery_days, r.late_lines) for r in found} == {
        "SP": (2, 7.5, 1.0, 0), "RJ": (1, 0.0, 9.0, 1), "MG": (2, 5.0, 15.0, 0), "PR": (1, 1.0, None, 0),
        "SC": (1, 1.01, 24.0, 1)}
    assert all(r.seller_state == "SP" and math.isclose(r.avg_distance_km, 6371 * math.pi / 180) for r in found)
    unknown = lanes.delivery_lanes(star.stg_order_items, located, star.stg_sellers, star.raw["geolocation"]).collect()
    assert [r.avg_distance_km for r in unknown] == [None] * 5


def test_segment_migration(star):
    moves = history.segment_migration(purchases(star.stg_orders, star.stg_customers, star.int_order_revenue)).collect()
    found = {}
    for row in moves:
        found.setdefault(row.month_start_date, set()).add(tuple(row)[1:])
    low, risk, attention = "Lost / Low Value", "At Risk (High Value)", "Needs Attention"
    figures = {low: Decimal("33.00"), risk: Decimal("185.00"), attention: Decimal("22.01")}
    expected = {
        dt.date(2017, 1, 1): {(None, low, 1, Decimal("165.00"))}, dt.date(2017, 2, 1): {(low, low, 1, Decimal("165.00"))},
        dt.date(2017, 3, 1): {(low, low, 1, Decimal("185.00")), (None, low, 1, Decimal("33.00"))},
        dt.date(2017, 4, 1): {(low, risk, 1, figures[risk]), (low, low, 1, figures[low]),
                              (None, attention, 1, figures[attention])}}
    for month in range(16):  # nobody buys any more, so everybody stays
        expected[dt.date(2017 + (month + 4) // 12, (month + 4) % 12 + 1, 1)] = {(s, s, 1, v) for s, v in figures.items()}
    assert found == expected


def test_location_history(spark):
    placed = [("a", "o1", "2017-01-01 10:00", "11111", "city"), ("a", "o3", "2017-01-01 12:00", "22222", None),
              ("a", "o2", "2017-01-01 12:00", "11111", "City "), ("a", "o4", "2017-01-05 09:00", "22222", "town"),
              ("a", "o5", "2017-02-01 09:00", "11111", "city"), ("b", "o6", "2017-01-01 10:00", "11111", "city")]
    orders = spark.createDataFrame([(p, o, ts(t), z, c, "SP") for p, o, t, z, c in placed],
                                   "customer_id string, order_id string, order_purchase_timestamp timestamp_ntz, "
                                   "customer_zip_code_prefix string, customer_city string, customer_state string")
    assert sorted(map(tuple, history.customer_location_history(orders).collect())) == [
        ("a", 1, "11111", "City ", "SP", ts("2017-01-01 10:00"), ts("2017-01-01 12:00"), 2),
        ("a", 2, "22222", "town", "SP", ts("2017-01-01 12:00"), ts("2017-02-01 09:00"), 2),
        ("a", 3, "11111", "city", "SP", ts("2017-02-01 09:00"), None, 1),
        ("b", 1, "11111", "city", "SP", ts("2017-01-01 10:00"), None, 1)]
