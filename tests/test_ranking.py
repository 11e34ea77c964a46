"""Exact positions and tiles equal Spark's row_number and ntile, whatever the partitioning and skew."""

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketstar.operators.ranking import tile_ends, with_global_position, with_group_position, with_tiles


def made_up_rows(n, hot_share):
    # Made-up persons: one person ("hot") holds the given share of rows; values repeat a lot.
    rows = []
    for i in range(n):
        person = "hot" if i < n * hot_share else f"p{i % 97:03d}"
        placed = None if i % 53 == 0 else dt.datetime(2017, 1, 1) + dt.timedelta(hours=(i * 7919) % 400)
        rows.append((f"o{i:06d}", None if i % 89 == 0 else person, placed, (i * 7919) % 50,
                     None if i % 41 == 0 else float(i % 13)))
    return rows


@pytest.fixture(scope="module", params=[(0, 0.0), (3, 0.0), (2000, 0.34), (5000, 0.0)])
def frame(request, spark):
    n, hot = request.param
    schema = "order_id string, person string, placed timestamp_ntz, v int, w double"
    return spark.createDataFrame(made_up_rows(n, hot), schema).repartition(7)


def test_global_position_matches_row_number(frame):
    order = [F.col("v").desc(), F.col("order_id").asc()]
    got = with_global_position(frame, order, "pos", "total").select("order_id", "pos", "total")
    want = frame.select("order_id", F.row_number().over(Window.orderBy(*order)).alias("pos"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("total"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_group_position_matches_row_number_with_a_hot_group_and_nulls(frame):
    order = [F.col("placed").asc_nulls_last(), F.col("order_id").asc()]
    want = frame.select("order_id", F.row_number().over(Window.partitionBy("person").orderBy(*order)).alias("seq"))
    got = with_group_position(frame, "person", "placed", "order_id", "seq").select("order_id", "seq")
    assert sorted(got.collect()) == sorted(want.collect())


def test_group_position_never_sorts_a_whole_group(frame):
    """Rows are sorted within a group's day; only one count for each day is ordered within the group."""
    plan = with_group_position(frame, "person", "placed", "order_id", "seq")._jdf.queryExecution().optimizedPlan()
    windows = [line for line in plan.toString().splitlines() if "Window [" in line]
    assert len(windows) == 2
    numbered = next(line for line in windows if "row_number()" in line)
    assert re.search(r"windowspecdefinition\(person#\d+, \w+#\d+, placed#\d+ ASC", numbered)


def test_group_position_deals_the_rows_out_once(spark, frame):
    """The rows, their daily counts, the counts by group and those of earlier days: each moves once."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = with_group_position(frame, "person", "placed", "order_id", "seq")
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert plan.count("Exchange hashpartitioning") == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize(("tiles", "accuracy"), [(1, 10_000), (4, 10_000), (4, 20), (7, 50)])
def test_tiles_equal_ntile_for_all_keys_at_once(frame, tiles, accuracy):
    got = with_tiles(frame, {"by_v": "v", "by_w": "w"}, "order_id", tiles, accuracy).select("order_id", "by_v", "by_w")
    ranks = [F.ntile(tiles).over(Window.orderBy(F.col(key).asc_nulls_last(), "order_id")) for key in ("v", "w")]
    assert sorted(got.collect()) == sorted(frame.select("order_id", *ranks).collect())


def test_tiles_with_a_key_that_is_mostly_null(spark):
    rows = [(i, i if i % 10 == 0 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, k int").repartition(5)
    want = df.select("id", F.ntile(4).over(Window.orderBy(F.col("k").asc_nulls_last(), "id")))
    assert sorted(with_tiles(df, {"t": "k"}, "id", 4).select("id", "t").collect()) == sorted(want.collect())


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_tile_ends_of_many_groups_match_ntile(spark, accuracy):
    # Made-up groups of 1 to 3000 rows; values repeat a lot, and one group holds a single value.
    sizes = {1: 1, 2: 3, 3: 4, 4: 90, 5: 3000, 6: 2000}
    rows = [(group, 7 if group == 6 else (i * 7919) % 40, f"p{(i * 31) % 5003:05d}") for group, n in sizes.items()
            for i in range(n)]
    df = spark.createDataFrame(rows, "part int, value int, person string").repartition(5)
    ends = tile_ends(df, "part", "value", "person", 4, accuracy)
    assert set(ends) == set(sizes)
    tile = F.ntile(4).over(Window.partitionBy("part").orderBy("value", "person"))
    for row in df.withColumn("tile", tile).collect():
        assert row.tile == 1 + sum((row.value, row.person) > end for end in ends[row.part]), row
