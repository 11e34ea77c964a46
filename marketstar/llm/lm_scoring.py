"""Score documents under an n-gram language model of the rest of the corpus.

Stupid backoff: the score of a word is the share of its context's occurrences
that it follows. If it never follows this context, the context loses its first
word and the share is multiplied by a penalty. The counts come from the whole
corpus, less the document's own, so a text cannot vouch for itself.

The n-grams of each block of documents meet the count tables, which are
partitioned by n-gram hash, and return with their counts. Their logarithms are
summed for each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketstar.llm import text as words_of
from marketstar.llm.blocks import BLOCK_BYTES, id_blocks, look_up

#: Longest n-gram, and the factor for each word that the context loses.
ORDER, PENALTY = 3, 0.4

#: Bits of an n-gram's hash. Of 10**13 different n-grams, one in 100,000 shares its hash with another.
KEY_BITS = 60

LARGE = 1 << 31  # from here on, a packed count is a logarithm

#: Text of a block that is worked through at once.
PART_BYTES = 1 << 20


def score(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER,
          penalty: float = PENALTY, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id_column``, ``n_words``, ``log_score`` (sum over the words) and ``mean_log_score`` of every document.

    Words are read in lower case (A-Z only). A word that no other document holds
    scores as if it had been seen half a time. A null or empty text has no words,
    a ``log_score`` of 0 and a null mean. Repeated rows each count and each get a
    score, and other columns are ignored.
    """
    plain = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    blocked, blocks = id_blocks(plain, "id", "text", block_bytes)

    def grams(table: pa.Table) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        codes, bounds = words_of.word_hashes(table["text"], fold_case=True)
        return bounds, [(words_of.mixed(keys, n) >> np.uint64(64 - KEY_BITS), at) for n in range(1, order + 1)
                        for keys, at in [words_of.ngrams(codes, bounds, n)]]

    def ordered_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """All n-gram hashes of the block in rising order, and where each distinct one begins."""
        ordered = np.concatenate([keys for part in words_of.slices(table, "text", PART_BYTES)
                                  for keys, _ in grams(part)[1]])
        ordered.sort()
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else ordered
        return ordered, first.astype(np.int64)

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ordered, first = ordered_keys(table)
        return ordered[first], np.diff(np.append(first, len(ordered))).astype(np.uint32)

    total = _word_count(plain)

    def finish(table: pa.Table, counts: np.ndarray) -> pa.Table:
        ordered, first = ordered_keys(table)
        known, counts = ordered[first], unpacked(counts)
        del ordered, first
        return pa.concat_tables([scores_of(part, known, counts)
                                 for part in words_of.slices(table, "text", PART_BYTES)])

    def scores_of(table: pa.Table, known: np.ndarray, counts: np.ndarray) -> pa.Table:
        bounds, orders = grams(table)
        owner = np.repeat(np.arange(table.num_rows), np.diff(bounds))
        others = []  # for each order, the occurrences of the n-gram at each word in other documents
        for keys, at in orders:
            elsewhere = np.zeros(len(owner))
            elsewhere[at] = _elsewhere(keys, owner[at], known, counts)
            others.append(elsewhere)
        result = np.log(np.maximum(others[0], 0.5) / max(total, 1)) + (order - 1) * np.log(penalty)
        for n in range(2, order + 1):
            at = orders[n - 1][1]
            seen = others[n - 1][at]
            found = seen > 0
            word = at[found] + n - 1
            result[word] = np.log(seen[found] / others[n - 2][at[found]]) + (order - n) * np.log(penalty)
        place = np.arange(len(owner)) - bounds[owner]
        result -= np.maximum(order - 1 - place, 0) * np.log(penalty)  # a text's first words have no longer context
        sums = np.concatenate([[0.0], np.cumsum(result)])
        words = np.diff(bounds)
        scores = sums[bounds[1:]] - sums[bounds[:-1]]
        means = pa.array(scores / np.maximum(words, 1), mask=words == 0)
        return pa.table({"id": table["id"], "n_words": pa.array(words, pa.int64()), "log_score": scores,
                         "mean_log_score": means})

    found = look_up(blocked, 2 * blocks, keys_of, _totals, finish,
                    "id long, n_words long, log_score double, mean_log_score double", KEY_BITS)
    return found.withColumnRenamed("id", id_column)


def _totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the counts of each key over all blocks, as ``packed`` counts."""
    _, which = np.unique(keys, return_inverse=True)
    return packed(np.bincount(which, counts))[which]


def packed(counts: np.ndarray) -> np.ndarray:
    """Counts of any size in 32 bits: below 2**31 as they are, above as logarithms with seven exact digits."""
    large = LARGE + np.round(np.log2(np.maximum(counts, 1)) * (1 << 24))
    return np.where(counts < LARGE, counts, large).astype(np.uint32)


def unpacked(counts: np.ndarray) -> np.ndarray:
    """The counts that ``packed`` has packed."""
    return np.where(counts < LARGE, counts, 2.0 ** ((counts - float(LARGE)) / (1 << 24)))


def _elsewhere(keys: np.ndarray, owner: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in other documents than its own; owners come in rising order."""
    if not len(keys):
        return np.zeros(0)
    order = np.argsort(keys, kind="stable")  # looked up in rising order, which is several times faster
    keys, owner = keys[order], owner[order]
    edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]), [True]]))
    own = np.diff(edges)
    found = counts[np.searchsorted(known, keys[edges[:-1]])] - own
    result = np.empty(len(keys))
    result[order] = np.repeat(np.maximum(found, 0), own)
    return result


def _word_count(plain: DataFrame) -> int:
    """The number of words of all texts."""
    def count(batches):
        for batch in batches:
            for part in words_of.slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"n": [len(words_of.word_hashes(part["text"])[0])]})

    return plain.select("text").mapInArrow(count, "n long").groupBy().sum("n").first()[0] or 0
