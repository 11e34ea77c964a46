"""Find benchmark passages in documents, also where some words were replaced.

Comparing long runs of words exactly misses a passage in which one word was
changed. Spaced masks do not: a mask reads a few words of a short stretch and
ignores the ones between them, so it still fits where an ignored word was replaced.
Every place of every mask gets a hash, and a hash that a document shares with an
item gives an alignment of the two. The words around it are then compared one by one.

The masks are chosen so that no overlap is missed. For each length of passage, masks
are added until every allowed pattern of replaced words leaves at least one of them a
place where all the words that it reads are equal. Counting the patterns that
are still missed takes one pass over the passage, not a list of all patterns.

The benchmark is read in parts of bounded size. Each part is sent to all tasks
and looked up in one pass over the documents, so the documents are never shuffled.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm import text as words_of

#: Items of fewer words are compared whole and exactly.
LEAST_WORDS = 12

#: Words that a mask reads, if that few masks can be complete, and the longest stretch that it covers.
MASK_WORDS, MASK_SPAN = 5, 9

#: Benchmark text sent to the tasks at once, and shared runs that are compared at once.
PART_BYTES, PART_RUNS = 8 << 20, 1 << 17

RESULT = "id long, item_id long, n_item long, n_equal long, start long, end long"

_CODES = np.arange(256)
#: Words are runs of letters and digits; everything else separates.
_KINDS = (((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
          | (_CODES >= 128)).astype(np.uint8)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", stretch: int = 20,
               share: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item whose texts overlap.

    An overlap is a run of ``stretch`` aligned words (or the whole item, if it is
    shorter) of which at least ``share`` are equal, whatever their case and the
    signs between them. Items of fewer than ``LEAST_WORDS`` words are compared whole
    and exactly. Returns ``id_column``, ``item_column``, ``n_item`` (words of the
    item), ``n_equal`` (aligned words that are equal, of the best alignment) and
    the aligned word interval ``start`` to ``end`` of the document.

    Documents and items that are null or have no words match nothing. Rows that
    share an id give one row each. Other columns are ignored.
    """
    plain = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    found = [plain.mapInArrow(_rows(search), RESULT)
             for search in _searches(benchmark, item_column, item_text_column, stretch, share)]
    return (reduce(DataFrame.unionAll, found)
            .withColumnRenamed("id", id_column).withColumnRenamed("item_id", item_column))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text", stretch: int = 20, share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that overlap with no benchmark item, with all their columns."""
    for search in _searches(benchmark, item_column, item_text_column, stretch, share):
        docs = docs.mapInArrow(_clean(search, text_column), docs.schema)
    return docs


def _searches(benchmark: DataFrame, item_column: str, text_column: str, stretch: int, share: float) -> list[Callable]:
    """One search for each part of the benchmark."""
    items = benchmark.select(benchmark[item_column].cast("long").alias("item_id"),
                             benchmark[text_column].alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    return [_search(items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow().sort_by("item_id"),
                    stretch, share) for part in range(parts)]


def _rows(search: Callable) -> Callable:
    def run(batches):
        for batch in batches:
            for part in words_of.slices(batch, "text", 4 << 20):
                docs, *found = search(part["text"])
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(docs)), *map(pa.array, found)],
                                                 ["id", "item_id", "n_item", "n_equal", "start", "end"])
    return run


def _clean(search: Callable, text_column: str) -> Callable:
    def run(batches):
        for batch in batches:
            for part in words_of.slices(batch, text_column, 4 << 20):
                clean = np.ones(part.num_rows, bool)
                clean[search(part[text_column])[0]] = False
                yield part.filter(pa.array(clean))
    return run


def _search(items: pa.Table, stretch: int, share: float) -> Callable:
    """The search for one part of the benchmark, as a function over texts.

    It returns for each overlap the number of the text, the item's id and size,
    the number of equal words, and the start and end of the aligned words.
    """
    item_ids = items["item_id"].to_numpy()
    item_codes, item_bounds = words_of.token_hashes(items["text"], _KINDS, fold_case=True)
    sizes = np.diff(item_bounds)
    windows = np.minimum(sizes, stretch)
    needed = np.where(sizes < LEAST_WORDS, sizes, np.ceil(share * windows).astype(np.int64))
    windows = np.where(sizes < LEAST_WORDS, sizes, windows)
    readers: dict[tuple[int, ...], list[np.ndarray]] = {}  # the items that each mask is needed for
    for window, equal in sorted(set(zip(windows[sizes > 0].tolist(), needed[sizes > 0].tolist()))):
        for mask in masks(window, window - equal):
            readers.setdefault(mask, []).append((windows == window) & (needed == equal))
    seeds = []
    for mask, items_of in readers.items():
        keys, at = _read(item_codes, item_bounds, mask)
        mine = reduce(np.logical_or, items_of)[np.searchsorted(item_bounds, at, side="right") - 1]
        order = np.argsort(keys[mine], kind="stable")
        seeds.append((mask, keys[mine][order], at[mine][order]))

    def leaks(texts: pa.Array) -> tuple[np.ndarray, ...]:
        codes, bounds = words_of.token_hashes(texts, _KINDS, fold_case=True)
        pairs = [np.zeros((0, 3), np.int64)]
        for mask, keys, at in seeds:
            mine, starts = _read(codes, bounds, mask)
            hit = np.flatnonzero(words_of.places(mine, keys) >= 0)
            low, high = np.searchsorted(keys, mine[hit]), np.searchsorted(keys, mine[hit], side="right")
            ends = np.cumsum(high - low)
            done = 0
            while done < len(hit):
                reach = (ends[done - 1] if done else 0) + PART_RUNS
                stop = max(done + 1, int(np.searchsorted(ends, reach, side="right")))
                times = (high - low)[done:stop]
                item_word = at[np.repeat(low[done:stop], times) + _counting(times)]
                pairs.append(overlaps(codes, bounds, np.repeat(starts[hit[done:stop]], times), item_word, mask[-1] + 1))
                done = stop
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for doc, item, begin in np.unique(np.concatenate(pairs), axis=0).tolist():
            a, b = max(begin, bounds[doc]), min(begin + sizes[item], bounds[doc + 1])
            offset = item_bounds[item] - begin
            equal = np.count_nonzero(codes[a:b] == item_codes[a + offset:b + offset])
            found = (int(equal), int(a - bounds[doc]), int(b - bounds[doc]))
            best[doc, item] = max(best.get((doc, item), found), found)
        docs, which = np.array(list(best), np.int64).reshape(-1, 2).T
        equal, start, end = np.array(list(best.values()), np.int64).reshape(-1, 3).T
        return docs, item_ids[which], sizes[which], equal, start, end

    def overlaps(codes: np.ndarray, bounds: np.ndarray, word: np.ndarray, item_word: np.ndarray, n: int) -> np.ndarray:
        """Text, item and place of the item's first word, for each shared mask over ``n`` words that lies in an overlap."""
        item = np.searchsorted(item_bounds, item_word, side="right") - 1
        doc = np.searchsorted(bounds, word, side="right") - 1
        begin = word - (item_word - item_bounds[item])
        window = windows[item]
        first = np.maximum(np.maximum(begin, bounds[doc]), word + n - window)
        last = np.minimum(np.minimum(begin + sizes[item], bounds[doc + 1]), word + window)
        fits = np.flatnonzero(last - first >= window)
        if not len(fits):
            return np.zeros((0, 3), np.int64)
        doc, item, begin, window, first = doc[fits], item[fits], begin[fits], window[fits], first[fits]
        lengths = last[fits] - first
        at = np.repeat(first, lengths) + _counting(lengths)
        equal = codes[at] == item_codes[at + np.repeat(item_bounds[item] - begin, lengths)]
        sums = np.concatenate([[0], np.cumsum(equal)])
        places = lengths - window + 1  # of a window around the run
        left = np.repeat(np.cumsum(lengths) - lengths, places) + _counting(places)
        most = np.maximum.reduceat(sums[left + np.repeat(window, places)] - sums[left], np.cumsum(places) - places)
        good = most >= needed[item]
        return np.unique(np.stack([doc[good], item[good], begin[good]], 1), axis=0)

    return leaks


def _read(codes: np.ndarray, bounds: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the words that the mask reads, for each place within one text, and where the place starts."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(codes)) + mask[-1] < ends)
    keys = np.zeros(len(starts), np.uint64)
    for word in mask:
        keys = keys * np.uint64(words_of.BASE) + codes[starts + word]
    return keys, starts


@functools.cache
def masks(window: int, replaced: int) -> list[tuple[int, ...]]:
    """Masks of which one fits every run of ``window`` words with ``replaced`` of them replaced, wherever these stand.

    A mask lists the places that it reads. If nothing may be replaced, one mask reads all words.
    """
    if not replaced:
        return [tuple(range(window))]
    for words in range(min(MASK_WORDS, window - replaced), 1, -1):
        open_ = [(0, *between, last) for last in range(words - 1, min(window, MASK_SPAN))
                 for between in itertools.combinations(range(1, last), words - 2)]
        if missed(open_, window, replaced):
            continue  # not even all masks with so many words are enough
        chosen: list[tuple[int, ...]] = []
        while missed(chosen, window, replaced):
            chosen.append(min(open_, key=lambda mask: missed([*chosen, mask], window, replaced)))
        return chosen
    return [(0,)]


def missed(chosen: list[tuple[int, ...]], window: int, replaced: int) -> int:
    """How many ways to replace so many words of a run leave none of the masks a place."""
    span = max((mask[-1] + 1 for mask in chosen), default=1)
    recent = np.arange(1 << span)  # which of the last words are equal, the very last in the lowest bit
    fits = np.zeros(1 << span, bool)
    for mask in chosen:
        read = sum(1 << (mask[-1] - word) for word in mask)
        fits |= recent & read == read
    ways = np.zeros((replaced + 1, 1 << span))  # by words replaced so far and recent words
    ways[0, 0] = 1
    for _ in range(window):
        older = ways[:, :len(recent) // 2] + ways[:, len(recent) // 2:]
        ways = np.zeros_like(ways)
        ways[:, 1::2] = older
        ways[1:, 0::2] = older[:-1]
        ways[:, fits] = 0
    return int(ways[replaced].sum())


def _counting(times: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each number of times, one after the other."""
    return np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
