"""Approximate reports stay within their stated error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from marketstar import jobs
from marketstar.functions.numeric import tile_of_position
from marketstar.plans.approximate import approx_tile
from marketstar.plans.rfm import monetary_order, recency_order
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rfm_within_one_near_boundaries(spark, folder):
    path = data_dir(folder)
    exact = jobs.fct_customer_rfm(spark, path)
    approx = jobs.approx_rfm_scores(spark, path)
    n = exact.count()
    assert approx.count() == n
    for score, order in (("recency_score", recency_order()), ("monetary_score", monetary_order())):
        positions = {r.customer_id: i + 1 for i, r in enumerate(exact.orderBy(*order).select("customer_id").collect())}
        q, m = divmod(n, 4)
        boundaries = [b * q + min(b, m) for b in (1, 2, 3)]
        rows = exact.select("customer_id", F.col(score).alias("e")).join(
            approx.select("customer_id", F.col(score).alias("a")), "customer_id").collect()
        for r in rows:
            if r.e != r.a:
                assert abs(r.e - r.a) == 1
                assert min(abs(positions[r.customer_id] - b) for b in boundaries) <= 0.01 * n
    assert approx.where(F.col("frequency_score") < 1).count() == 0


def test_approx_tile_is_exact_on_heavy_ties(spark):
    # Made-up keys: one value holds a third of the rows, the rest are spread.
    rows = [(f"c{i:05d}", 7 if i % 3 == 0 else i) for i in range(3001)]
    df = spark.createDataFrame(rows, "customer_id string, v int")
    got = approx_tile(df, F.col("v"), 4, "tile")
    exact = sorted(rows, key=lambda r: (r[1], r[0]))
    n = len(exact)
    want = {cid: i + 1 for i, (cid, _) in enumerate(exact)}
    q, m = divmod(n, 4)

    def tile(p):
        c = m * (q + 1)
        return (p - 1) // (q + 1) + 1 if p <= c else m + (p - 1 - c) // max(q, 1) + 1

    mismatches = [r for r in got.collect() if r.tile != tile(want[r.customer_id])]
    assert all(min(abs(want[r.customer_id] - b) for b in (q + (m > 0), 2 * q + min(2, m), 3 * q + min(3, m)))
               <= 0.01 * n for r in mismatches)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_active_persons_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = {r.month_start_date: r for r in jobs.monthly_active_customers(spark, path).collect()}
    approx = {r.month_start_date: r for r in jobs.approx_monthly_active_customers(spark, path).collect()}
    assert set(exact) == set(approx)
    for month, e in exact.items():
        a = approx[month]
        assert a.orders == e.orders
        if e.active_persons <= 100:
            assert a.active_persons_estimate == e.active_persons
        else:
            assert abs(a.active_persons_estimate - e.active_persons) <= 0.05 * e.active_persons


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_delivery_quantiles_rank_error(spark, folder):
    path = data_dir(folder)
    days = (jobs.fct_orders(spark, path).where(F.col("delivery_days").isNotNull())
            .join(jobs.stg_customers(spark, path).select("customer_order_id", "customer_state"), "customer_order_id")
            .select("customer_state", "delivery_days").collect())
    by_state = {}
    for r in days:
        by_state.setdefault(r.customer_state, []).append(r.delivery_days)
    out = jobs.approx_delivery_days_quantiles(spark, path).collect()
    assert len(out) == len(by_state)
    for r in out:
        values = by_state[r.customer_state]
        n = len(values)
        assert r.delivered_orders == n
        for q, v in ((0.5, r.median_days), (0.9, r.p90_days)):
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n
