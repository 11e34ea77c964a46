"""Remove passages that already stand earlier in the corpus.

Every run of ``window`` consecutive words gets a Rabin-Karp hash. A window whose
hash also starts earlier (in a document with a smaller id, or earlier in the
same document) is a repeat, and the words it covers go. Overlapping repeats
merge into maximal intervals. All windows are judged on the texts as given, not
on what is left of them.

Hashes have 64 bits, so two different windows count as equal with a probability
of about one in 10**19 for each pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketstar.llm import text as words_of
from marketstar.llm.blocks import id_blocks, look_up

WINDOW = 20

#: Text bytes in one block. Results do not depend on it; a task holds its block's texts and their hashes several times.
BLOCK_BYTES = 8 << 20

RESULT = ("id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept string, "
          "rest string")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW, block_bytes: int = BLOCK_BYTES, carried: Sequence[str] = ()) -> DataFrame:
    """For each document its kept text and the removed word intervals.

    Returns ``id_column``, ``n_words``, ``n_removed``, ``removed`` (an array of
    word intervals, start included and end excluded), ``kept`` (the other words
    joined by one space), ``rest`` (the text as it was, line breaks included, with each
    interval and the white space after it cut out) and ``carried``, a struct of the
    columns named so.

    A null or empty text has no words and an empty ``kept``. Texts shorter than
    a window stay whole. Rows that share an id are one place in the order: the
    same start in two of them counts as the same start, and neither goes for the
    other. Other columns are ignored, whatever their names.
    """
    others = F.struct(F.lit(0).alias("_"), *(docs[c] for c in carried))
    plain = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"),
                        others.alias("carried"))
    blocked, blocks = id_blocks(plain, "id", "text", block_bytes)

    def keys_of(table: pa.Table) -> tuple[np.ndarray, None]:
        return words_of.distinct(_windows(table, window)[1]), None

    def finish(table: pa.Table, seen: np.ndarray) -> pa.Table:
        table = table.sort_by("id")
        bounds, keys, starts = _windows(table, window)
        earlier = words_of.distinct(keys)[seen.astype(bool)]
        repeat = (words_of.places(keys, earlier) >= 0) | _again(table["id"], bounds, keys, starts)
        return _without(table, starts[repeat], window)

    schema = StructType([*StructType.fromDDL(RESULT), plain.schema["carried"]])
    result = look_up(blocked, blocks, keys_of, _stands_earlier, finish, schema)
    return (result.withColumn("carried", F.col("carried").dropFields("_")) if carried else result.drop("carried")
            ).withColumnRenamed("id", id_column)


def _stands_earlier(keys: np.ndarray, _: None) -> np.ndarray:
    """1 for each key that an earlier block has too; the keys come block after block."""
    shared = np.flatnonzero(words_of.places(keys, words_of.repeated(keys)) >= 0)
    earlier = np.zeros(len(keys), np.uint32)
    earlier[shared] = 1
    earlier[shared[np.unique(keys[shared], return_index=True)[1]]] = 0
    return earlier


def _windows(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bounds of each text's words, the hash of every window and the word it starts at."""
    codes, bounds = words_of.word_hashes(table["text"])
    return bounds, *words_of.ngrams(codes, bounds, window)


def _again(ids: pa.ChunkedArray, bounds: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each window also starts earlier within the block, whose texts are in the order of their ids."""
    shared = np.flatnonzero(words_of.places(keys, words_of.repeated(keys)) >= 0)
    _, first, which = np.unique(keys[shared], return_index=True, return_inverse=True)
    owner = np.searchsorted(bounds, starts[shared], side="right") - 1
    place = starts[shared] - bounds[owner]
    _, rank = np.unique(ids.fill_null(np.iinfo(np.int64).min).to_numpy(), return_inverse=True)
    order = rank[owner] * (np.int64(1) << 32) + place
    earliest = order[first]
    if rank.max(initial=0) + 1 < len(rank):  # rows that share an id may hold the key at different places
        np.minimum.at(earliest, which, order)
    again = np.zeros(len(keys), bool)
    again[shared] = order > earliest[which]
    return again


def _without(table: pa.Table, repeats: np.ndarray, window: int) -> pa.Table:
    """Each text without the words that the windows starting at ``repeats`` cover."""
    flat, bounds = words_of.words(table["text"])
    steps = np.zeros(len(flat) + 1, np.int64)
    np.add.at(steps, repeats, 1)
    np.add.at(steps, repeats + window, -1)
    covered = np.cumsum(steps[:-1]) > 0
    before = np.concatenate([[0], np.cumsum(covered)])
    kept = flat.filter(pa.array(~covered))
    kept_bounds = bounds - before[bounds]
    lists = pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), kept)

    edge = covered.copy()  # an interval starts where a covered word follows an uncovered one or a text's start
    first_words = np.zeros(len(flat) + 1, bool)
    first_words[bounds] = True
    edge[1:] &= ~covered[:-1] | first_words[1:-1]
    begin = np.flatnonzero(edge)
    last = covered.copy()
    last[:-1] &= ~covered[1:] | first_words[1:-1]
    end = np.flatnonzero(last) + 1
    owner = np.searchsorted(bounds, begin, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begin - bounds[owner], pa.int32()),
                                        pa.array(end - bounds[owner], pa.int32())], ["start", "end"])
    return pa.table({
        "id": table["id"],
        "n_words": pa.array(np.diff(bounds), pa.int64()),
        "n_removed": pa.array(np.diff(before[bounds]), pa.int64()),
        "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, bounds), pa.int32()), spans),
        "kept": pc.binary_join(lists, " "),
        "rest": _cut(table["text"].combine_chunks(), bounds, begin, end, owner),
        "carried": table["carried"],
    })


def _cut(texts: pa.Array, bounds: np.ndarray, begin: np.ndarray, end: np.ndarray, owner: np.ndarray) -> pa.Array:
    """The texts without the bytes from each interval's first word to the next word that stays."""
    if not len(begin):
        return texts
    data, offsets = words_of.string_bytes(texts)
    starts, _ = words_of.token_spans(data, offsets)
    last = end == bounds[owner + 1]
    first_byte = starts[begin]
    next_byte = np.where(last, offsets[owner + 1], starts[np.where(last, 0, end)])
    stays = np.ones(len(data), bool)
    for a, b in zip(first_byte.tolist(), next_byte.tolist()):
        stays[a:b] = False
    lost = np.bincount(owner, next_byte - first_byte, len(texts)).astype(np.int64)
    left = np.concatenate([[0], np.cumsum(np.diff(offsets) - lost)]).astype(np.int32)
    cut = pa.StringArray.from_buffers(len(texts), pa.py_buffer(left), pa.py_buffer(data[stays]))
    return pc.if_else(pa.array(lost == 0), texts, cut)
