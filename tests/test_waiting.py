"""Hand-worked cases of the delivery backlog and of returns after a first order."""

from __future__ import annotations

import datetime as dt

import pytest

from marketstar.plans.backlog import delivery_backlog
from marketstar.plans.history import return_after_first_order


def day(number: int | None, hour: int = 12):
    return None if number is None else dt.datetime(2017, 3, number, hour)


def test_backlog_by_stage(spark):
    rows = [  # state, status, then the days of purchase, approval, hand-over, delivery and estimate
        ("SP", "delivered", 1, 2, 3, 5, 4),
        ("SP", "shipped", 2, None, 3, None, None),
        ("SP", "delivered", 2, 2, 2, 2, 9),  # delivered on the same day: never open
        ("SP", "canceled", 1, 1, None, None, 1),
        ("SP", "delivered", 1, 1, 1, None, 1),
        (None, "created", 5, None, None, None, 4)]
    schema = ("customer_state string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
              "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
              "order_estimated_delivery_date timestamp_ntz")
    orders = spark.createDataFrame([(*r[:2], *map(day, r[2:])) for r in rows], schema)
    found = {(r[0].day, r[1]): tuple(r)[2:] for r in delivery_backlog(orders).collect()}
    assert found == {(1, "SP"): (1, 1, 0, 0, 0), (2, "SP"): (2, 1, 1, 0, 0), (3, "SP"): (2, 0, 0, 2, 0),
                     (4, "SP"): (2, 0, 0, 2, 1), (5, "SP"): (1, 0, 0, 1, 0), (5, None): (1, 1, 0, 0, 1)}
    assert delivery_backlog(orders.where("false")).count() == 0


def test_returns_after_first_order(spark):
    rows = [  # person, order, then the days of purchase, delivery and estimate
        ("a", "1", 1, 3, 4), ("a", "2", 5, 9, 6), ("a", "3", 6, None, 7),
        ("b", "4", 1, 2, 4), ("b", "5", 1, 2, 1),  # both on one day; the smaller order id is the first
        ("c", "6", 2, 3, 4), ("d", "7", 9, 10, 11), ("e", "8", 3, 8, 5), ("e", "9", 11, None, 5), ("f", "10", 4, None, 5)]
    schema = ("customer_id string, order_id string, order_purchase_timestamp timestamp_ntz, "
              "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    bought = spark.createDataFrame([(*r[:2], *map(day, r[2:])) for r in rows], schema)
    found = sorted(tuple(r) for r in return_after_first_order(bought).collect())
    # On time: a returns after 4 days, b after 0; c is observed for 9 days, d for 2. Late: e returns after 8.
    assert [r[:4] for r in found] == [(False, 8, 1, 1), (True, 0, 4, 1), (True, 4, 2, 1)]
    assert [r[4] for r in found] == pytest.approx([1.0, 0.25, 1 - 0.75 * 0.5])
    assert return_after_first_order(bought.where("false")).count() == 0
