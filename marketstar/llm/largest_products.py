"""Exact search for the vectors with the largest inner products.

A product is never larger than the product of both lengths. So long vectors come
first, and a query stops where no shorter vector can still enter its result:

1. Every query meets the few longest vectors of all. Its k-th best product there is
   a floor that any result has to reach.
2. The vectors are cut into bands of falling length, and each band into shards of
   bounded size by a hash. A query goes only to bands whose longest vector can reach its
   floor. Queries that need the same number of bands are grouped in blocks, so a band is
   sent only to blocks that need it.
3. A shard and a block meet in one task. A rotation from the shard's singular value
   decomposition moves most of each product into the leading coordinates. The product of
   these, plus the lengths of what is left (Cauchy-Schwarz), bounds the whole product, and
   only pairs that can reach the floor are computed in full. The floor rises on the way.

Bounds only ever rule out pairs that cannot belong to the result, with a margin for
rounding, so the result is exact. How much they rule out depends on the data.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import shared_work_dir

#: Bands of falling length at most; vectors of one shard and queries of one block.
BANDS, SHARD_ROWS, QUERY_ROWS = 32, 20_000, 4_000

#: Numbers in the longest vectors that all queries meet first: a bound on what is sent to every task.
FIRST_NUMBERS = 1 << 18

#: Vectors of a shard that are compared at once, the share of coordinates that count as leading,
#: and the margin for rounding, as a share of the product of both lengths.
CHUNK, LEADING, MARGIN = 512, 0.25, 1e-9

LOWEST = np.iinfo(np.int64).min  # the floor of a query that has not met k vectors yet

RESULT = "query_id long, vec_id long, score long"


def whole(vector: Column) -> Column:
    """Whether a vector is not null and has finite components only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
           vector_column: str = "vector", shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS,
           first_numbers: int = FIRST_NUMBERS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` largest products for each query.

    Both tables have an id and a vector of whole numbers. Products are exact as long as
    they fit in 64 bits. Ties go to the smaller id. A vector never finds a row with its
    own id. Fewer than ``k`` rows are returned only if there are fewer candidates.

    Null vectors, vectors with null components, rows without an id and vectors of another
    dimension than most take no part; all-zero vectors do. Rows that share an id count as
    one, with the smallest of their vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    stored = f"{shared_work_dir(spark, 'largest-products')}/vectors"
    _tidy(vectors, id_column, vector_column).write.parquet(stored)
    known, asked = spark.read.parquet(stored), _tidy(queries, id_column, vector_column)
    common = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, rows = (common["size"], common["count"]) if common else (0, 0)
    known, asked = known.where(F.size("vector") == size), asked.where(F.size("vector") == size)

    first = known.orderBy(F.desc("length"), "id").limit(max(k + 1, first_numbers // max(size, 1))).toArrow()
    floors = functools.partial(_with_floor, first=(first["id"].to_numpy(), _matrix(first["vector"], size)), k=k)
    asked = asked.mapInArrow(floors, "id long, vector array<long>, length double, floor long")

    band, bands = _bands(known, min(BANDS, -(-rows // shard_rows)))
    shards = [-(-held // shard_rows) for held, _ in bands]
    reach = [F.lit(longest) * F.col("length") * (1 + MARGIN) >= F.col("floor") for _, longest in bands]
    depth = F.when(F.col("floor").isNull(), len(bands)).otherwise(
        sum((F.when(test, 1).otherwise(0) for test in reach), F.lit(0)))
    path = stored.replace("/vectors", "/queries")
    asked.withColumn("depth", depth).write.parquet(path)
    asked = spark.read.parquet(path)

    # Blocks are numbered from the queries that need most bands, shards from the longest vectors. So a band
    # meets the first blocks, up to those that reach it, and a query the first shards.
    waiting = {row["depth"]: -(-row["count"] // query_rows) for row in asked.groupBy("depth").count().collect()}
    blocks = [waiting.get(d, 0) for d in range(len(bands) + 1)]
    index = (known.withColumn("band", band)
             .withColumn("shard", _place("band", [sum(shards[:b]) for b in range(len(bands))], shards))
             .withColumn("block", _up_to(F.col("band"), [sum(blocks[b + 1:]) for b in range(len(bands))])))
    wanted = (asked.withColumn("block", _place("depth", [sum(blocks[d + 1:]) for d in range(len(blocks))], blocks))
              .withColumn("shard", _up_to(F.col("depth"), [sum(shards[:d]) for d in range(len(blocks))])))
    found = (index.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block"))
             .applyInArrow(functools.partial(_meet, k=k), RESULT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _tidy(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = rows[vector_column].cast("array<long>")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (rows.select(rows[id_column].cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)))
            .groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.sqrt(squares)))


def _bands(known: DataFrame, number: int) -> tuple[Column, list[tuple[int, float]]]:
    """The number of a vector's band, from the longest, and the rows and longest vector of each band."""
    shares = [i / number for i in range(1, number)]
    cuts = known.agg(F.percentile_approx("length", shares)).first()[0] if shares else None
    cuts = sorted(set(cuts or []), reverse=True)
    band = sum((F.when(F.col("length") < cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    rows = known.groupBy(band.alias("band")).agg(F.count(F.lit(1)), F.max("length")).collect()
    return band, [(count, longest) for _, count, longest in sorted(rows)]


def _place(group: str, earlier: list[int], parts: list[int]) -> Column:
    """One of the parts of the row's group, chosen by its id; the groups' parts are numbered through."""
    own = F.greatest(_entry(parts, F.col(group)), F.lit(1))
    return (_entry(earlier, F.col(group)) + F.pmod(F.xxhash64("id"), own)).cast("int")


def _up_to(group: Column, numbers: list[int]) -> Column:
    """A row for every number from 0 to below the entry of the row's group."""
    end = _entry(numbers, group)
    return F.explode(F.when(end > 0, F.sequence(F.lit(0), end - 1)))


def _entry(values: list[int], number: Column) -> Column:
    return F.array(*map(F.lit, values or [0]))[number]


def _matrix(lists: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), size)


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """All inner products, exactly: floating point holds every sum below 2**53."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * one.shape[1]
    if largest < 2.0 ** 53:
        return (one.astype(float) @ other.astype(float).T).astype(np.int64)
    return one @ other.T


def _with_floor(batches: Iterator[pa.RecordBatch], first: tuple[np.ndarray, np.ndarray], k: int) -> Iterator:
    """Add each query's k-th best product with the first vectors, or null if there are fewer."""
    ids, vectors = first
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            part = batch.slice(start, CHUNK)
            floors = np.full(part.num_rows, LOWEST)
            if len(ids) >= k:
                scores = _products(_matrix(part["vector"], vectors.shape[1]), vectors)
                scores[part["id"].to_numpy()[:, None] == ids] = LOWEST
                floors = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(floors, mask=floors == LOWEST)],
                                             ["id", "vector", "length", "floor"])


def _meet(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one shard for each query of one block."""
    best = [np.zeros(0, np.int64)] * 3  # number of the query, vector id, score
    if index.num_rows and queries.num_rows:
        size = len(index["vector"][0])
        index = index.sort_by([("length", "descending"), ("id", "ascending")])
        ids, vectors, lengths = index["id"].to_numpy(), _matrix(index["vector"], size), index["length"].to_numpy()
        asked, questions = queries["id"].to_numpy(), _matrix(queries["vector"], size)
        reach = queries["length"].to_numpy()
        floors = queries["floor"].fill_null(LOWEST).to_numpy().copy()

        leading = max(1, int(size * LEADING))
        plain = vectors.astype(float)
        turn = np.linalg.svd(plain.T @ plain)[0]
        turned, turned_questions = plain @ turn, questions @ turn
        rest, rest_asked = (np.linalg.norm(x[:, leading:], axis=1) for x in (turned, turned_questions))
        for start in range(0, len(ids), CHUNK):
            open_ = np.flatnonzero(reach * lengths[start] * (1 + MARGIN) >= floors)
            if not len(open_):
                break  # all later vectors are shorter still
            chunk = slice(start, start + CHUNK)
            bound = turned_questions[open_, :leading] @ turned[chunk, :leading].T
            bound += np.outer(rest_asked[open_], rest[chunk]) + MARGIN * np.outer(reach[open_], lengths[chunk])
            possible = bound >= floors[open_, None]
            rows, columns = open_[possible.any(1)], start + np.flatnonzero(possible.any(0))
            scores = _products(questions[rows], vectors[columns])
            row, column = np.nonzero((scores >= floors[rows, None]) & (asked[rows, None] != ids[columns]))
            found = rows[row], ids[columns[column]], scores[row, column]
            best = _best([np.concatenate(pair) for pair in zip(best, found)], floors, k)
        best[0] = asked[best[0]]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, best))))


def _best(found: list[np.ndarray], floors: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best of each query; a query that has ``k`` raises its floor to the last of them."""
    query, ids, scores = found
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    full = place == k - 1
    floors[query[full]] = np.maximum(floors[query[full]], scores[full])
    return [x[place < k] for x in (query, ids, scores)]
