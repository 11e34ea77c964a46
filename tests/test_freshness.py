"""Freshness statuses at and around their thresholds, whatever the session time zone."""

import datetime as dt

import pytest

from marketstar.plans.freshness import source_freshness
from marketstar.sources.schemas import RAW_SCHEMAS
from marketstar.sources.tables import RawTables


@pytest.fixture
def raw(spark):
    # Made-up event times.
    def empty_except(name, column, values):
        fields = [f.name for f in RAW_SCHEMAS[name].fields]
        rows = [tuple(v if f == column else None for f in fields) for v in values]
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawTables({
        "order_headers": empty_except("order_headers", "order_purchase_timestamp",
                                      [dt.datetime(2018, 10, 16, 23, 59, 59), None]),
        "order_items": empty_except("order_items", "shipping_limit_date", [dt.datetime(2018, 10, 20, 0, 30)]),
        "order_reviews": empty_except("order_reviews", "review_answer_timestamp", []),
    })


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_statuses_and_ages(spark, raw, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.table_name: (r.age_hours, r.status) for r in
               source_freshness(spark, raw, dt.datetime(2018, 10, 18), warn_hours=24, error_hours=48).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {"order_headers": (24, "pass"),   # 24 h 0 min 1 s rounds down to 24
                   "order_items": (-49, "pass"),    # newest event after the as-of time
                   "order_reviews": (None, "error")}


def test_warn_and_error_bands(spark, raw):
    got = {r.table_name: r.status for r in
           source_freshness(spark, raw, dt.datetime(2018, 10, 19, 12), warn_hours=12, error_hours=36).collect()}
    assert got["order_headers"] == "error"
    got = {r.table_name: r.status for r in
           source_freshness(spark, raw, dt.datetime(2018, 10, 18, 6), warn_hours=12, error_hours=36).collect()}
    assert got["order_headers"] == "warn"


def test_thresholds_must_be_ordered(spark, raw):
    with pytest.raises(ValueError):
        source_freshness(spark, raw, dt.datetime(2018, 10, 18), warn_hours=48, error_hours=24)
