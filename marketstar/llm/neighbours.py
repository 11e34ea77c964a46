"""Nearest neighbours by cosine with multiprobe p-stable hashing.

The vectors are dealt into shards of bounded size. Every shard keeps several hash
tables: a table projects unit vectors on random normal directions and cuts each
projection into cells of one width, so that near vectors often share a bucket. A
query does not stop at its own bucket. It visits the buckets of a table in the
order of their squared distance from the query's projections, which is the order
in which they are likely to hold a neighbour, until it has seen ``visits``
vectors. The candidates of all tables are merged, and their exact cosines decide.

Shards are even whatever the data: equal vectors are spread over all of them and
count once in each. Queries meet shards in blocks, so a task holds one shard and
one block of queries.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import checkpoint_root

#: Vectors in one shard, and queries that meet a shard at once.
SHARD_ROWS, QUERY_ROWS = 20_000, 4_000

#: Tables of a shard, projections of a table, and the width of a cell in standard deviations.
TABLES, PROJECTIONS, WIDTH = 8, 10, 1.5

#: Distinct vectors that a query looks at in each table.
VISITS = 3_000

RESULT = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector is not null, has finite components only, and one that is not zero."""
    infinite = F.lit(float("inf"))
    least, greatest = F.array_min(vector), F.array_max(vector)  # these skip nulls; NaN is the greatest number
    finite = ~F.array_contains(vector, infinite) & (greatest < infinite) & (least > -infinite)  # null if one is null
    return F.coalesce(finite & ((least < 0) | (greatest > 0)), F.lit(False))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
           vector_column: str = "embedding", visits: int = VISITS, shard_rows: int = SHARD_ROWS,
           query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` nearest vectors found for each query.

    Both tables have an id and a vector column. ``score`` is the cosine in double
    precision, and ties go to the smaller id. A vector never finds a row with its
    own id. Fewer than ``k`` rows are returned only if there are fewer candidates.

    Unusable vectors (see ``usable``), rows without an id and vectors of another
    length than most take no part. Rows that share an id count as one, with the
    smallest of their vectors. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    # Checkpointed, as they are counted first and dealt out afterwards.
    known, asked = (_tidy(rows, id_column, vector_column).checkpoint() for rows in (vectors, queries))
    length = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (length["size"], length["count"]) if length else (0, 0)
    known, asked = known.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asked.count() // query_rows))

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    index = (known.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
             .withColumn("block", every(blocks)))
    wanted = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
              .withColumn("shard", every(shards)))
    found = (index.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block"))
             .applyInArrow(functools.partial(_meet, k=k, visits=visits), RESULT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _tidy(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return (rows.select(rows[id_column].cast("long").alias("id"), rows[vector_column].cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & usable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def _meet(index: pa.Table, queries: pa.Table, k: int, visits: int) -> pa.Table:
    if not index.num_rows or not queries.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})
    index = index.sort_by("id")
    ids, vectors = index["id"].to_numpy(), _matrix(index["vector"])
    asked, questions = queries["id"].to_numpy(), _matrix(queries["vector"])
    distinct, holder = np.unique(vectors, axis=0, return_inverse=True)
    holder = holder.ravel()
    order = np.argsort(holder, kind="stable")  # the ids of each distinct vector, smallest first
    bounds = np.searchsorted(holder[order], np.arange(len(distinct) + 1))
    candidates = _candidates(_unit(distinct), _unit(questions), visits)

    query_ids, found_ids, scores = [], [], []
    norms = np.sqrt((distinct * distinct).sum(1))
    for number, question in enumerate(questions):
        near = np.flatnonzero(candidates[number])
        cosine = (distinct[near] * question).sum(1) / (norms[near] * np.sqrt((question * question).sum()))
        if len(near) > k + 1:  # the query's own vector may take one place; equal scores all stay
            cut = np.partition(cosine, len(cosine) - k - 1)[len(cosine) - k - 1]
            near, cosine = near[cosine >= cut], cosine[cosine >= cut]
        members = [order[bounds[i]:min(bounds[i + 1], bounds[i] + k + 1)] for i in near]
        found = ids[np.concatenate(members)]
        score = np.repeat(cosine, [len(x) for x in members])
        other = found != asked[number]
        found, score = found[other], score[other]
        best = np.lexsort((found, -score))[:k]
        query_ids.append(np.full(len(best), asked[number]))
        found_ids.append(found[best])
        scores.append(score[best])
    return pa.table({"query_id": np.concatenate(query_ids), "vec_id": np.concatenate(found_ids),
                     "score": np.concatenate(scores)})


def _candidates(vectors: np.ndarray, questions: np.ndarray, visits: int) -> np.ndarray:
    """For each question and vector whether one of the tables leads from one to the other."""
    seen = np.zeros((len(questions), len(vectors)), bool)
    random = np.random.default_rng(17)
    for _ in range(TABLES):
        directions = random.standard_normal((vectors.shape[1], PROJECTIONS))
        shift = random.random(PROJECTIONS)
        cells = np.floor(vectors @ directions / WIDTH + shift)
        buckets, bucket, sizes = np.unique(cells, axis=0, return_inverse=True, return_counts=True)
        places = questions @ directions / WIDTH + shift
        # Buckets share few cells in each projection, so a question's distance is measured once for each cell.
        gaps = []
        for place, column in zip(places.T[:, :, None], buckets.T):
            cell, held = np.unique(column, return_inverse=True)
            gaps.append((np.maximum(np.maximum(cell - place, place - cell - 1), 0) ** 2, held))
        for number in range(len(questions)):
            distance = sum(gap[number].take(held) for gap, held in gaps)
            visited = _nearest(distance, max(visits, 1))  # no bucket is empty, so more are never visited
            visited = visited[:np.searchsorted(np.cumsum(sizes[visited]), visits) + 1]
            mark = np.zeros(len(buckets), bool)
            mark[visited] = True
            seen[number] |= mark[bucket.ravel()]
    return seen


def _nearest(distance: np.ndarray, number: int) -> np.ndarray:
    """Where the smallest distances are, at least ``number`` of them, in rising order; equal ones stay in place."""
    near = np.arange(len(distance))
    if len(distance) > number:
        near = np.flatnonzero(distance <= np.partition(distance, number - 1)[number - 1])
    return near[np.argsort(distance[near], kind="stable")]


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(
        vectors).max(1, keepdims=True)
