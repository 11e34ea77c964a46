"""Exact positions and quantile tiles without funnelling rows into one task.

Spark's ``row_number`` and ``ntile`` over a window with no partition move every
row into a single task, and a window partitioned by a key puts all rows of a hot
key into one task. Both break when one person holds a third of the orders or when
there are billions of persons. The functions here give the same results and work
the same way at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import checkpoint_root

# monotonically_increasing_id() holds the partition index in the upper 31 bits
# and the record number inside the partition in the lower 33 bits.
_ROW_MASK = (1 << 33) - 1

# Stands for the day of rows without a time; later than any date.
_NO_DAY = (1 << 31) - 1


def with_global_position(df: DataFrame, order_by: list[Column], position_col: str = "position",
                         total_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in the order ``order_by``.

    The rows are range-partitioned and sorted on the full key, so a hot value
    spreads over many partitions, and checkpointed in the shared folder. The
    checkpoint fixes which rows sit in which partition. A row's position is the
    rows of earlier partitions plus its place in its own. Outside the sort, the
    only data is one row per partition, which is broadcast.

    The key must be a total order (break ties with a unique column), otherwise
    the positions of tied rows are arbitrary.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order_by).checkpoint()
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK))))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(everything).alias("_grand_total"))
    out = (tagged.join(F.broadcast(offsets), "_pid")
           .withColumn(position_col, (F.col("_offset") + F.col("_row") + 1).cast("long")))
    out = out.withColumnRenamed("_grand_total", total_col) if total_col else out.drop("_grand_total")
    return out.drop("_pid", "_row", "_offset")


def with_group_position(df: DataFrame, group_col: str, time_col: str, id_col: str,
                        position_col: str = "position") -> DataFrame:
    """Add the 1-based position of each row within its group, by time and then by id.

    Same result as ``row_number()`` over the group, nulls last. The rows are
    numbered within each group and day, and the rows of the group's earlier days
    are added. One task sees a group's rows of one day, or one count for each of
    its days, never the whole group.
    """
    # Group and day are made never null, so that the numbering and the join deal the rows out alike, and only once.
    day = F.coalesce(F.unix_date(F.to_date(time_col)), F.lit(_NO_DAY))
    keyed = df.withColumns({group_col: F.struct(F.col(group_col).alias("value")), "_day": day})
    order = [F.col(time_col).asc_nulls_last(), F.col(id_col).asc_nulls_last()]
    daily = keyed.groupBy(group_col, "_day").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group_col).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select(group_col, "_day", F.sum("_rows").over(earlier).alias("_before")).where("_before > 0")
    numbered = keyed.withColumn("_place", F.row_number().over(Window.partitionBy(group_col, "_day").orderBy(*order)))
    columns = [F.col(group_col)["value"].alias(c) if c == group_col else F.col(c) for c in df.columns]
    return (numbered.join(before, [group_col, "_day"], "left")  # a group's first day, often its only, has no row there
            .select(*columns, (F.coalesce("_before", F.lit(0)) + F.col("_place")).alias(position_col)))


def with_tiles(df: DataFrame, keys: dict[str, str], id_col: str, tiles: int, accuracy: int = 10_000) -> DataFrame:
    """Add NTILE(``tiles``) columns: ``keys`` gives the key column of each, ranked ascending, nulls last.

    Ties are broken by ``id_col``, which must be unique. A row's tile follows from
    comparing it with the last row of every tile, so only these rows are searched
    for. Approximate quantiles give a narrow band of key values around each, one
    exact count shows how many rows lie before the band, and only the rows of the
    bands are sorted. All keys share each of these passes, and the rows are
    checkpointed once.
    """
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()
    total, *filled = rows.agg(F.count(F.lit(1)), *(F.count(key) for key in keys.values())).first()
    size, larger = divmod(total, tiles)
    ends = [end for end in (size * tile + min(tile, larger) for tile in range(1, tiles)) if 0 < end < total]
    known = dict(zip(keys.values(), filled))
    wanted = [(key, end) for key in keys.values() for end in ends]
    last_rows = _rows_at(rows, wanted, known, id_col, accuracy) if wanted else {}
    return rows.select("*", *(
        (F.lit(1) + sum((F.when(_after(F.col(key), F.col(id_col), *last_rows[key, end]), 1).otherwise(0)
                         for end in ends), F.lit(0))).cast("int").alias(tile) for tile, key in keys.items()))


def _rows_at(rows: DataFrame, wanted: list[tuple[str, int]], filled: dict[str, int], id_col: str,
             accuracy: int) -> dict[tuple[str, int], tuple]:
    """The key and id of the row at each wanted (key column, position)."""
    cuts = {}
    for key, count in filled.items():
        slack = 2 * count // accuracy + 2
        shares = [min(1.0, max(0.0, (end + step) / max(count, 1))) for name, end in wanted if name == key
                  for step in (-slack, slack)]
        cuts[key] = F.percentile_approx(key, shares, accuracy).alias(key)
    found = rows.agg(*cuts.values()).first().asDict()
    bands = []
    for key in filled:
        ends = [end for name, end in wanted if name == key]
        for i, end in enumerate(ends):
            if end > filled[key]:
                bands.append((key, end, F.col(key).isNull(), F.col(key).isNotNull()))
            else:
                low, high = (F.lit(x) for x in found[key][2 * i:2 * i + 2])
                bands.append((key, end, F.col(key).between(low, high), F.col(key) < low))
    counts = rows.agg(*(F.count_if(x) for _, _, inside, before in bands for x in (inside, before))).first()

    marks, places, offset = [], {}, 0
    for number, (key, end, inside, _) in enumerate(bands):
        held, before = counts[2 * number:2 * number + 2]
        if not before < end <= before + held:  # the sketch missed its error bound: search all rows
            inside, held, before = F.lit(True), sum(rows.agg(F.count(F.lit(1))).first()), 0
        places[offset + end - before] = (key, end)
        marks.append(F.when(inside, F.struct(F.lit(number).alias("band"), *(
            F.when(F.lit(name == key), F.col(name)).alias(name) for name in filled))))
        offset += held
    near = (rows.select(F.col(id_col).alias("_id"), F.explode(F.array_compact(F.array(*marks))).alias("_mark"))
            .select("_id", "_mark.*"))
    order = [F.col("band"), *(F.col(name).asc_nulls_last() for name in filled), F.col("_id").asc_nulls_last()]
    picked = with_global_position(near, order, "_position").where(F.col("_position").isin(list(places)))
    return {places[row["_position"]]: (row[places[row["_position"]][0]], row["_id"]) for row in picked.collect()}


def _after(key: Column, id_value: Column, last_key, last_id) -> Column:
    """Whether a row stands after the row with ``last_key`` and ``last_id``, nulls last."""
    def beyond(value: Column, bound) -> Column:
        return F.lit(False) if bound is None else value.isNull() | (value > F.lit(bound))

    return beyond(key, last_key) | (key.eqNullSafe(F.lit(last_key)) & beyond(id_value, last_id))


def tile_ends(df: DataFrame, group_col: str, key_col: str, id_col: str, tiles: int,
              accuracy: int = 10_000) -> dict[object, list[tuple]]:
    """Where the NTILE(``tiles``) of each group end: key and id of the last row of every tile but the highest.

    The rows of a group are ranked by key, then id; neither may be null. A row's tile is one
    more than the number of ends it stands after. The groups may be of any size, but their
    number must be bounded, as a few values for each come to the driver.

    As in ``with_tiles``, only rows near an end are ever sorted, and all groups share the
    passes: one sketch of the keys, one exact count, one sort.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(group_col).alias("group"), F.col(key_col).alias("key"), F.col(id_col).alias("id"))
    slack = 3 / accuracy
    shares = [min(1.0, max(0.0, tile / tiles + step)) for tile in range(1, tiles) for step in (-slack, slack)]
    sketched = rows.groupBy("group").agg(F.percentile_approx("key", shares, accuracy).alias("cuts"),
                                         F.count(F.lit(1)).alias("total")).collect()
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("group", "key")}
    cuts = df.sparkSession.createDataFrame([(row.group, row.cuts) for row in sketched],
                                           f"group {kinds['group']}, cuts array<{kinds['key']}>")
    key = F.col("key")
    tests = []
    for tile in range(1, tiles):
        low, high = (F.col("cuts")[2 * tile - 2 + at] for at in (0, 1))
        tests += [F.count_if(key < low).alias(f"before{tile}"),
                  F.count_if(key.between(low, high)).alias(f"inside{tile}")]
    counted = rows.join(F.broadcast(cuts), "group").groupBy("group").agg(*tests).collect()
    counts = {row.group: row for row in counted}

    bands, places, offset = [], {}, 0
    for row in sorted(sketched, key=lambda row: row.group):
        size, larger = divmod(row.total, tiles)
        ends = {tile: size * tile + min(tile, larger) for tile in range(1, tiles)}
        for tile in (tile for tile, end in ends.items() if ends.get(tile - 1, 0) < end < row.total):
            before, inside = (counts[row.group][f"{name}{tile}"] for name in ("before", "inside"))
            band = (len(bands), row.group, *row.cuts[2 * tile - 2:2 * tile])
            if not before < ends[tile] <= before + inside:  # a small group, or a sketch beyond its error bound
                before, inside, band = 0, row.total, (len(bands), row.group, None, None)
            places[offset + ends[tile] - before] = row.group
            bands.append(band)
            offset += inside
    found = {row.group: [] for row in sketched}
    if bands:
        wanted = df.sparkSession.createDataFrame(
            bands, f"band int, group {kinds['group']}, low {kinds['key']}, high {kinds['key']}")
        inside = F.col("low").isNull() | key.between(F.col("low"), F.col("high"))
        near = rows.join(F.broadcast(wanted), "group").where(inside).select("band", "key", "id")
        picked = with_global_position(near, [F.col("band"), key, F.col("id")], "place")
        for row in sorted(picked.where(F.col("place").isin(list(places))).collect(), key=lambda row: row.place):
            found[places[row.place]].append((row.key, row.id))
    return found
