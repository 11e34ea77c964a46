"""The largest inner products against all products, computed one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketstar.llm import largest_products

SCHEMA = "vec_id long, vector array<long>, id string, length int, block string, score double"


def frame(spark, rows):
    """Vectors with extra columns whose names the search uses itself."""
    return spark.createDataFrame([(i, v, "x", 1, "y", 0.5) for i, v in rows], SCHEMA).repartition(3)


def plain(rows, asked, k, size):
    def usable(pairs):
        kept = {}
        for i, v in pairs:
            if i is not None and v is not None and None not in v and len(v) == size:
                kept[i] = min(kept.get(i, v), v)
        return kept

    known, found = usable(rows), []
    for i, q in usable(asked).items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in known.items() if j != i)
        found += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)]
    return sorted(found)


def vectors(kind):
    rng = np.random.default_rng(3)
    rows = [(i, [int(x) for x in rng.normal(0, 20, 6) * (1 + i % 9)]) for i in range(700)]
    if kind == "copies":  # a third of the rows is one long vector, another part all zeros
        rows = [(i, [90, -90, 10, 0, 0, 5] if i % 3 == 0 else [0] * 6 if i % 10 == 1 else v) for i, v in rows]
    if kind == "one direction":
        rows = [(i, [i % 50 - 5, 2 * (i % 50), 1, 0, 0, 0]) for i, _ in rows]
    if kind == "large":  # products beyond what floating point holds exactly
        rows = [(i, [x * 300_007 + i for x in v]) for i, v in rows]
    odd = [(900, None), (901, [1, None, 2, 3, 4, 5]), (902, [1, 2]), (None, [9] * 6), (5, [1] * 6), rows[8], (903, [])]
    return rows + odd


@pytest.mark.parametrize("kind", ["random", "copies", "one direction", "large"])
@pytest.mark.parametrize("first_numbers", [60, 1 << 18])
def test_equals_all_products(spark, kind, first_numbers):
    rows = vectors(kind)
    asked = [row for row in rows if row[0] is None or row[0] % 7 == 0 or row[0] > 890]
    found = largest_products.search(frame(spark, rows), frame(spark, asked), k=8, shard_rows=60, query_rows=20,
                                    first_numbers=first_numbers)
    assert sorted(map(tuple, found.collect())) == plain(rows, asked, 8, 6)


def test_few_or_no_vectors(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (3, [0, 0])]
    found = largest_products.search(frame(spark, rows), frame(spark, rows), k=8)
    assert sorted(map(tuple, found.collect())) == plain(rows, rows, 8, 2)
    assert largest_products.search(frame(spark, []), frame(spark, rows)).count() == 0
    assert largest_products.search(frame(spark, rows), frame(spark, [])).count() == 0


def test_short_vectors_are_not_compared(monkeypatch):
    import pyarrow as pa
    rng = random.Random(1)
    rows = [[rng.randrange(900, 1000) if i < 30 else rng.randrange(3) for _ in range(4)] for i in range(3000)]
    table = pa.table({"id": range(3000), "vector": pa.array(rows, pa.list_(pa.int64())),
                      "length": [float(np.linalg.norm(row)) for row in rows]})
    asked = table.slice(0, 5).append_column("floor", pa.array([None] * 5, pa.int64()))
    compared = []
    products = largest_products._products
    monkeypatch.setattr(largest_products, "_products", lambda a, b: compared.append(len(b)) or products(a, b))
    assert largest_products._meet(table, asked, 10).num_rows == 50
    assert sum(compared) <= largest_products.CHUNK
