"""Approximate reports for very large populations, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.calendar import day_difference, month_start
from marketstar.functions.numeric import tile_of_position
from marketstar.functions.scoring import frequency_score, rfm_segment
from marketstar.operators.ranking import with_global_position
from marketstar.session import checkpoint_root


def approx_monthly_active_customers(located_orders: DataFrame, relative_error: float = 0.01,
                                    exact_below: int = 200) -> DataFrame:
    """Orders and an estimate of distinct ordering persons per purchase month.

    The estimate is a HyperLogLog++ sketch (``approx_count_distinct``) merged
    across partitions, so no (month, person) pairs are shuffled. Sketches do
    not depend on row order or partitioning. With a 1% standard error a 5%
    miss is a five-sigma event. Months whose estimate is small (below
    ``exact_below``) are recounted exactly over just their rows, so small
    counts are exact.
    """
    keyed = located_orders.select(month_start(F.col("order_purchase_timestamp")).alias("month_start_date"),
                                  "customer_id")
    estimated = keyed.groupBy("month_start_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", relative_error).alias("_estimate"))
    small_months = estimated.where(F.col("_estimate") <= exact_below).select("month_start_date")
    exact = (keyed.join(F.broadcast(small_months), "month_start_date")
             .groupBy("month_start_date").agg(F.count_distinct("customer_id").alias("_exact")))
    return (estimated.join(exact, "month_start_date", "left")
            .select("month_start_date", "orders",
                    F.coalesce(F.col("_exact"), F.col("_estimate")).cast("double").alias("active_persons_estimate")))


def approx_delivery_days_quantiles(located_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivered orders and approximate median and 90th-percentile delivery days per state.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per state;
    its rank error is at most 1/``accuracy`` of the state's orders, and it
    returns values that occur in the data.
    """
    days = day_difference(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
    delivered = located_orders.select("customer_state", days.alias("delivery_days")).where(
        F.col("delivery_days").isNotNull())
    quantiles = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (delivered.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), quantiles.alias("_q"))
            .select("customer_state", "delivered_orders",
                    F.col("_q")[0].cast("int").alias("median_days"), F.col("_q")[1].cast("int").alias("p90_days")))


def approx_tile(df: DataFrame, key, tiles: int, out_col: str, accuracy: int = 10_000) -> DataFrame:
    """Tile (1..tiles) of each row over ``key`` ascending, ties broken by ``customer_id``.

    Cut points are approximate quantiles of ``key`` (one pass of mergeable
    sketches, rank error at most n/``accuracy``); a row strictly between two
    cuts is scored by comparison, so no global sort is needed. Rows whose key
    equals a cut value get exact positions (rows below the cut plus their
    rank inside the tie, ordered by ``customer_id``), so equal keys are split
    exactly as the exact tiles split them. A score can therefore differ from
    the exact one only for rows within n/``accuracy`` positions of a tile
    boundary, and only by one.
    """
    fractions = [b / tiles for b in range(1, tiles)]
    # The input is read by several subqueries below; a reliable checkpoint makes each of them a
    # scan of the stored rows instead of a copy of the whole upstream plan.
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("_k", key).checkpoint(eager=True)
    cuts = keyed.select(F.percentile_approx("_k", fractions, accuracy)).scalar()
    flagged = keyed.withColumn("_cuts", cuts).withColumn("_at_cut", F.array_contains("_cuts", F.col("_k")))
    counts = flagged.select(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.count_if(~F.col("_at_cut") & (F.col("_k") < F.col("_cuts")[i])) for i in range(tiles - 1)])
        .alias("below"))).scalar()
    total, below = counts["n"], counts["below"]
    between = (flagged.where(~F.col("_at_cut"))
               .withColumn(out_col, (F.lit(1) + sum(F.when(F.col("_cuts")[i] < F.col("_k"), 1).otherwise(0)
                                                    for i in range(tiles - 1))).cast("int")))
    ties = with_global_position(flagged.where(F.col("_at_cut")),
                                [F.col("_k").asc(), F.col("customer_id").asc_nulls_last()], "_tie_pos")
    rows_below = F.coalesce(*[F.when(F.col("_k") == F.col("_cuts")[i], below[i]) for i in range(tiles - 1)])
    at_cut = ties.withColumn(out_col, tile_of_position(F.col("_tie_pos") + rows_below, total, tiles)).drop("_tie_pos")
    return between.unionByName(at_cut).drop("_k", "_cuts", "_at_cut")


def approx_rfm_scores(customer_orders: DataFrame, tiles: int = 4, accuracy: int = 10_000) -> DataFrame:
    """RFM scores and segments from approximate quartile cut points.

    Frequency is scored exactly; recency (fewest days since the last purchase
    scores highest) and spend (highest scores highest) use ``approx_tile``.
    """
    base = customer_orders.select("customer_id", F.col("order_count").alias("frequency"),
                                  F.col("total_revenue").alias("monetary"), "last_order_date")
    # Most days since the last purchase first is the same order as earliest last-purchase day first.
    last_day = F.datediff(F.to_date("last_order_date"), F.lit("1970-01-01").cast("date"))
    scored = approx_tile(base, last_day, tiles, "recency_score", accuracy)
    scored = approx_tile(scored, F.col("monetary").cast("double"), tiles, "monetary_score", accuracy)
    r, m = F.col("recency_score"), F.col("monetary_score")
    f = frequency_score(F.col("frequency"))
    return scored.select("customer_id", "recency_score", f.alias("frequency_score"), "monetary_score",
                         rfm_segment(r, f, m).alias("customer_segment"))
