"""Recency, frequency and spend scoring of persons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.calendar import day_difference
from marketstar.functions.scoring import frequency_score, rfm_segment
from marketstar.operators.ranking import with_tiles

RFM_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary", "recency_score",
               "frequency_score", "monetary_score", "rfm_total", "customer_segment")



def recency_order():
    """Most days since the last purchase first; ties by ascending person id."""
    return [F.col("recency_days").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]


def monetary_order():
    """Lowest lifetime spend first; ties by ascending person id."""
    return [F.col("monetary").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]


def rfm_base(customer_orders: DataFrame) -> DataFrame:
    """Frequency, spend and recency per person.

    Recency counts days from the person's last purchase to the latest last
    purchase of anyone, not to today, so a rerun on the same data gives the
    same scores. The latest purchase is a scalar subquery: one value, no join.
    """
    latest = customer_orders.select(F.max("last_order_date")).scalar()
    return customer_orders.select(
        "customer_id",
        day_difference(latest, F.col("last_order_date")).alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("total_revenue").alias("monetary"))


def score(customer_orders: DataFrame, tiles: int = 4) -> DataFrame:
    """Exact quartile scores for recency (4 = most recent) and spend (4 = highest), plus recency days.

    Ties are broken by ascending person id. Only persons near a quartile
    boundary are sorted, never all persons and never in a single task. Recency
    is ranked by the last purchase day, which orders persons exactly as the day
    count does, so the latest purchase (a scalar subquery) is only read
    afterwards, from the checkpointed rows.
    """
    last_day = F.datediff(F.to_date("last_order_date"), F.lit("1970-01-01").cast("date"))
    base = customer_orders.select("customer_id", F.col("order_count").alias("frequency"),
                                  F.col("total_revenue").alias("monetary"), "last_order_date",
                                  last_day.alias("_last_day"))
    scored = with_tiles(base, {"recency_score": "_last_day", "monetary_score": "monetary"}, "customer_id", tiles)
    latest = scored.select(F.max("last_order_date")).scalar()
    return scored.withColumn("recency_days", day_difference(latest, F.col("last_order_date")))


def finish(scored: DataFrame) -> DataFrame:
    """Add the frequency score, total and segment, and order the columns."""
    r, m = F.col("recency_score"), F.col("monetary_score")
    f = frequency_score(F.col("frequency"))
    return (scored.withColumn("frequency_score", f)
            .withColumn("rfm_total", (r + F.col("frequency_score") + m).cast("int"))
            .withColumn("customer_segment", rfm_segment(r, F.col("frequency_score"), m))
            .select(*RFM_COLUMNS))


def fct_customer_rfm(customer_orders: DataFrame, tiles: int = 4) -> DataFrame:
    """One scored and segmented row per person with valid purchases."""
    return finish(score(customer_orders, tiles))
