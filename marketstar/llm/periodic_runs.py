"""Find stretches of a text that repeat themselves with a fixed period.

A run is a stretch of words in which every word equals the one ``period`` words
later, and which cannot grow on either side. Generated or broken texts hold such
runs: one phrase over and over.

A run that is long enough must hold two equal k-grams exactly one period apart, for
a k that depends on the period only. So each text is read once for every band of
periods, with the k that the band guarantees (5, 18, 57 and so on by default):

1. All k-grams of the text are indexed by hash. An occurrence is paired with the next
   one only, which is enough because k is never below the period. A k-gram that
   occurs a thousand times gives a thousand pairs, not a million.
2. A pair is the seed of a run. Comparing words along its diagonal, backwards from the
   first and onwards from the last, gives the run's exact ends.
3. For every lag, the furthest word covered so far is kept. Seeds before it lie on
   a run that is known already and are skipped.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketstar.llm import text as words_of

#: Text bytes that are worked through together; a longer text stands alone.
SLICE_BYTES = 4 << 20

FOUND = "id long, runs array<struct<start: int, length: int, period: int>>, collapsed string"


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = 6,
              min_repeats: int = 4) -> DataFrame:
    """``id_column``, ``runs`` and ``collapsed``, one row per document.

    ``runs`` lists start (word number from 0), length and smallest period in words of every
    run of at least ``min_length`` words and ``min_repeats`` periods, by start and then
    period. ``collapsed`` holds the words joined by one space, without those that a run
    repeats after its first period.

    Null and empty texts have no runs and an empty ``collapsed``. Repeated rows give
    repeated results; a null id stays null; other columns are ignored.
    """
    if min_repeats < 2 or min_length < 2:
        raise ValueError("a run needs at least two words and two periods")
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    work = functools.partial(_find, min_length=min_length, min_repeats=min_repeats)
    return rows.mapInArrow(work, FOUND).withColumnRenamed("id", id_column)


def _find(batches: Iterator[pa.RecordBatch], min_length: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words_of.slices(batch, "text", SLICE_BYTES):
            codes, bounds = words_of.word_hashes(part["text"])
            start, length, period = runs_in(codes, bounds, min_length, min_repeats)
            owner = np.searchsorted(bounds, start, side="right") - 1
            structs = pa.StructArray.from_arrays(
                [pa.array(x, pa.int32()) for x in (start - bounds[owner], length, period)],
                ["start", "length", "period"])
            ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                 _collapsed(part["text"], start + period, start + length)], ["id", "runs", "collapsed"])


def runs_in(codes: np.ndarray, bounds: np.ndarray, min_length: int, min_repeats: int) -> tuple[np.ndarray, ...]:
    """Start, length and period of all runs by start and period; ``bounds`` separates the texts."""
    found = []
    longest = int(np.diff(bounds).max(initial=0))
    shortest = 1
    while max(min_length, min_repeats * shortest) <= longest:
        size = _guaranteed(shortest, min_length, min_repeats)
        found += _runs_of_band(codes, bounds, shortest, size, min_length, min_repeats)
        shortest = size + 1
    table = np.array(sorted(found), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 2], table[:, 1]


def _guaranteed(shortest: int, min_length: int, min_repeats: int) -> int:
    """How many words a run equals itself for, one period on, if its period is ``shortest`` or more."""
    def overlap(period: int) -> int:
        return max(min_length, min_repeats * period) - period

    turn = max(shortest, min_length // min_repeats)  # up to here the overlap falls, from here on it grows
    return min(overlap(turn), overlap(turn + 1))


def _runs_of_band(codes: np.ndarray, bounds: np.ndarray, shortest: int, size: int, min_length: int,
                  min_repeats: int) -> Iterator[tuple[int, int, int]]:
    """Start, period and length of the runs with a period from ``shortest`` to ``size``."""
    keys, starts = words_of.ngrams(codes, bounds, size)
    order = np.argsort(keys, kind="stable")
    keys, starts = keys[order], starts[order]
    lags = np.diff(starts)
    seeds = np.flatnonzero((keys[1:] == keys[:-1]) & (lags >= shortest) & (lags <= size))
    starts, lags = starts[seeds], lags[seeds]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    together = starts + lags < bounds[owner + 1]
    starts, lags, owner = starts[together], lags[together], owner[together]

    order = np.lexsort((starts, lags))
    starts, lags, owner = starts[order], lags[order], owner[order]
    edges = np.flatnonzero(np.diff(lags, prepend=0, append=0))
    for first, last in zip(edges[:-1], edges[1:]):
        lag, at = int(lags[first]), first
        while at < last:
            seed, low, high = int(starts[at]), int(bounds[owner[at]]), int(bounds[owner[at] + 1])
            begin = seed - _equal(codes[low:seed][::-1], codes[low + lag:seed + lag][::-1])
            covered = seed + _equal(codes[seed:high - lag], codes[seed + lag:high])
            length = covered - begin + lag
            if length >= max(min_length, min_repeats * lag):
                yield begin, lag, length
            at += max(1, int(np.searchsorted(starts[at:last], covered)))


def _equal(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values are the same, looked at in growing steps."""
    at, step = 0, 64
    while at < len(one):
        different = np.flatnonzero(one[at:at + step] != other[at:at + step])
        if len(different):
            return at + int(different[0])
        at, step = at + step, 2 * step
    return len(one)


def _collapsed(texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts' words joined by one space, without those from each start to its end."""
    flat, bounds = words_of.words(texts)
    steps = np.zeros(len(flat) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    kept = np.cumsum(steps[:-1]) == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    words = pa.ListArray.from_arrays(pa.array(before[bounds], pa.int32()), flat.filter(pa.array(kept)))
    return pc.binary_join(words, " ")
