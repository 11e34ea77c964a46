"""Words and n-grams of whole Arrow batches as 64-bit hashes.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). A null text has no
words. Texts are worked through in slices of bounded size, so a batch of very
long texts needs no more memory than one of short ones.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are processed together up to about this many bytes.
SLICE_BYTES = 16 << 20

#: Kinds of the 256 byte values for words: white space separates, all others belong together.
WORDS = (~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])).astype(np.uint8)

#: Base of the rolling polynomial over word hashes, modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def slices(batch: pa.RecordBatch | pa.Table, column: str, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator:
    """The batch in consecutive slices of at most ``rows`` texts and about ``limit`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) if batch.num_rows else np.zeros(0)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        stop = min(stop, start + rows)
        yield batch.slice(start, stop - start)
        start = stop


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and the bounds of each text's words (one more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    flat = split.flatten()
    bounds = split.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    real = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))]).astype(np.int64)
    return flat.filter(real), kept[bounds]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the bounds of each text's words as in ``words``.

    ``fold_case`` reads A-Z as a-z.
    """
    return token_hashes(texts, WORDS, fold_case)


def token_hashes(texts: pa.Array, kinds: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, for tokens that are the longest runs of bytes of one kind.

    ``kinds`` gives each of the 256 byte values its kind; kind 0 only separates.
    The hash is a polynomial over the bytes, taken from running sums, so its cost
    does not depend on the number of tokens.
    """
    data, offsets = string_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), offsets
    starts, ends = token_spans(data, offsets, kinds)
    return span_hashes(data, starts, ends, _FOLDED if fold_case else _BYTES), np.searchsorted(starts, offsets)


def token_spans(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Where each token of the texts' bytes starts and ends; words by default."""
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    inked = kind != 0
    return np.flatnonzero(change[:-1] & inked), np.flatnonzero(change[1:] & inked) + 1


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in a row and where each text begins; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                table: np.ndarray | None = None) -> np.ndarray:
    """The hash of each span of bytes, a stretch of spans at a time to bound memory."""
    table = _BYTES if table is None else table
    result = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _STRETCH, side="right")))
        low, high = starts[at], ends[stop - 1]
        powers, inverse = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * powers[:high - low], out=sums[1:])
        begin, end = starts[at:stop] - low, ends[at:stop] - low
        result[at:stop] = (sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64)
        at = stop
    return mixed(result)


_STRETCH = 1 << 18


@functools.cache
def _stretch_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, np.uint64(b))]), dtype=np.uint64)
                 for b in (BASE, inverse))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; only a word longer than a stretch needs a table of its own."""
    return _stretch_powers(_STRETCH) if size <= _STRETCH else _stretch_powers.__wrapped__(size)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def repeated(values: np.ndarray) -> np.ndarray:
    """The distinct values that occur more than once, in rising order."""
    ordered = np.sort(values)
    return distinct(ordered[1:][ordered[1:] == ordered[:-1]])


def places(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each value stands in the rising array ``known``; -1 if it is not there."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def rolling(codes: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``n`` consecutive codes, by doubling the run length."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    total, length = None, 0
    power, run = codes.astype(np.uint64), 1
    while run <= n:
        if n & run:
            if total is None:
                total, length = power, run
            else:
                size = len(codes) - length - run + 1
                total = total[:size] * _power(run) + power[length:length + size]
                length += run
        if 2 * run <= n:
            size = len(codes) - 2 * run + 1
            power = power[:size] * _power(run) + power[run:run + size]
        run *= 2
    return total


def _power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 1 << 64))


def ngrams(codes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` codes that lie within one text, and where each starts in ``codes``."""
    all_runs = rolling(codes, n)
    inside = np.ones(len(all_runs), bool)
    for back in range(1, n):  # a run that starts fewer than n codes before a text's end would cross it
        crossing = bounds[1:-1] - back
        inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    starts = np.flatnonzero(inside)
    return all_runs[starts], starts


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """The values scrambled so that every output bit depends on every input bit."""
    x = values.astype(np.uint64) + np.uint64((salt * BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTES = mixed(np.arange(256), salt=1)
_FOLDED = _BYTES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
