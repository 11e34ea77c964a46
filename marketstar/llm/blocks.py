"""Corpus-wide lookups of n-gram hashes, packed by block of documents.

Every n-gram of a corpus has to meet its equals in other documents. One row
for each occurrence would shuffle several times the corpus. Here documents are
grouped in blocks of bounded size, and a block sends each distinct hash once:

1. Blocks are ranges of document ids, so the order of blocks is the order of
   documents.
2. A block's sorted distinct hashes are cut by hash range into buckets, one row
   for each block and bucket.
3. A bucket meets in one task, sees every block's hashes of its range and
   answers each of them with a number.
4. The answers return to their block, beside its documents.

A frequent n-gram costs one entry for each block, however many documents hold
it, so no task grows with the frequency of a key. Blocks are a function of the
id alone, so a task that runs again after an executor is lost gets the same
documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes of the documents in one block; a task's memory is a small multiple of it.
BLOCK_BYTES = 16 << 20

REQUEST = "bucket int, block int, size long, keys binary, counts binary"
ANSWER = "block int, bucket int, answers binary"


def id_blocks(docs: DataFrame, id_column: str, text_column: str,
              block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The documents with a ``block`` number that rises with the id, and the number of blocks.

    Only the block bounds, one id for each block, come to the driver. A null id
    counts as the smallest.
    """
    total = docs.agg(F.sum(F.octet_length(text_column)).alias("bytes")).first()["bytes"] or 0
    count = max(1, -(-total // block_bytes))
    bounds = np.zeros(0, np.int64)
    if count > 1:
        shares = [i / count for i in range(1, count)]
        found = docs.agg(F.percentile_approx(id_column, shares, max(10_000, 20 * count)).alias("ids")).first()["ids"]
        bounds = np.unique(np.array(found or [], np.int64))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        at = np.searchsorted(bounds, ids.where(known, 0).astype("int64").to_numpy(), side="left")
        return pd.Series(np.where(known, at, 0).astype(np.int32))

    return docs.withColumn("block", block_of(F.col(id_column).cast("long"))), len(bounds) + 1


def look_up(blocked: DataFrame, buckets: int, keys_of: Callable, answer: Callable, finish: Callable,
            schema: str | StructType, bits: int = 64) -> DataFrame:
    """Ask the whole corpus about each block's keys, then finish each block with the answers.

    ``keys_of(table)`` gives a block's distinct keys in rising order and a count
    for each (or None). ``answer(keys, counts)`` gets one bucket: all its keys,
    block after block in order, and returns an unsigned array beside them.
    ``finish(table, answers)`` gets the block again with the answers in the order
    of its keys, and returns the result as a table of ``schema``. Keys are
    below 2**``bits``; fewer bits shuffle fewer bytes.
    """
    edges = np.array([-(-(i << bits) // buckets) for i in range(1, buckets)], np.uint64)

    def ask(table: pa.Table) -> pa.Table:
        keys, counts = keys_of(table)
        cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        block = table["block"][0].as_py()
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.table({
            "bucket": pa.array([i for i, _, _ in parts], pa.int32()),
            "block": pa.array([block] * len(parts), pa.int32()),
            "size": pa.array([b - a for _, a, b in parts], pa.int64()),
            "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
            "counts": pa.array([None if counts is None else _pack(counts[a:b]) for _, a, b in parts], pa.binary()),
        })

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        sizes = table["size"].to_numpy()
        keys = np.concatenate([np.cumsum(_unpack(x.as_buffer(), np.uint64), dtype=np.uint64) for x in table["keys"]])
        counts = None
        if table["counts"].null_count == 0:
            counts = np.concatenate([_unpack(x.as_buffer(), np.uint32) for x in table["counts"]])
        ends = np.cumsum(sizes)
        found = answer(keys, counts)
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "answers": pa.array([_pack(found[e - n:e]) for n, e in zip(sizes, ends)], pa.binary()),
        })

    def close(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [np.zeros(0, np.uint32)]
        if answers.num_rows:
            parts = [_unpack(x.as_buffer(), np.uint32) for x in answers.sort_by("bucket")["answers"]]
        return finish(table, np.concatenate(parts))

    requests = blocked.groupBy("block").applyInArrow(ask, REQUEST)
    answers = requests.groupBy("bucket").applyInArrow(meet, ANSWER)
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(close, schema)


def _pack(values: np.ndarray) -> bytes:
    """The numbers byte plane by byte plane: planes of zeros all but vanish in a compressed shuffle."""
    values = values.astype(np.uint64 if values.dtype == np.uint64 else np.uint32)
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()
