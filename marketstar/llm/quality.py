"""Score documents for quality with a linear model over hashed word n-grams.

Tokens are runs of letters, runs of digits and runs of one kind of sign, so
stray punctuation and table bars are words of their own. Besides one- and
two-token n-grams the model sees three marks: a token that repeats one of the two
before it, a word in capitals only, and the length of the text in powers of two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketstar.llm import ftrl
from marketstar.llm import text as words_of

RESULT = "id long, score double"

_CODES = np.arange(256)
_UPPER, _DIGIT = (_CODES >= 65) & (_CODES <= 90), (_CODES >= 48) & (_CODES <= 57)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_BLANK = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
#: Kinds of bytes: blank, letter, digit, and a kind of its own for each sign.
KINDS = np.select([_BLANK, _LETTER, _DIGIT], [0, 1, 2], _CODES + 3).astype(np.uint8)
#: As above, with capitals apart from other letters.
_CASED = np.where(_UPPER, 255, KINDS).astype(np.uint8)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature hashes of each text, the bounds of each text's features, and a value for each.

    The values of a text's tokens sum to the square root of their number, so
    long texts do not drown short ones. An empty text has its length mark alone.
    """
    codes, bounds = words_of.token_hashes(texts, KINDS, fold_case=True)
    pairs, at = words_of.ngrams(codes, bounds, 2)
    near = at[codes[at] == codes[at + 1]]
    _, far = words_of.ngrams(codes, bounds, 3)
    again = np.concatenate([near, far[codes[far] == codes[far + 2]]])  # also "word. word. word."
    runs, run_bounds = words_of.token_hashes(texts, _CASED)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    pieces = np.diff(run_bounds) - counts  # capitalised words fall into two runs, words in capitals do not
    size = np.log2(counts + 1).astype(np.int64)
    marks = words_of.mixed(np.stack([size, np.minimum(20, 20 * pieces // np.maximum(counts, 1)) + 100], 1).ravel(), 5)

    keys = np.concatenate([codes, words_of.mixed(pairs, 2), np.full(len(again), 77, np.uint64), marks])
    texts_of = np.concatenate([owner, owner[at], owner[again], np.repeat(np.arange(len(counts)), 2)])
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    values = scale[texts_of]
    values[len(values) - len(marks):] = 0.3
    order = np.argsort(texts_of, kind="stable")
    return keys[order], np.searchsorted(texts_of[order], np.arange(len(counts) + 1)), values[order]


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", rows: int = ftrl.SAMPLE_ROWS) -> np.ndarray:
    """Model weights learned from at most ``rows`` of the ``labels`` (ids with a label of 0 or 1)."""
    plain = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return ftrl.fit(plain, ftrl.sample(labels, id_column, label_column, rows), features)


def score(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score``, the probability that a text is of good quality, for every row of ``docs``.

    Whole texts are scored. A null text scores as an empty one, repeated rows
    each get their score, and other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            for part in words_of.slices(batch, "text", 4 << 20):
                yield pa.RecordBatch.from_pydict(
                    {"id": part["id"], "score": pa.array(ftrl.chances(weights, *features(part["text"])))})

    plain = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return plain.mapInArrow(run, RESULT).withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, weights: np.ndarray, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    names = docs.columns

    def run(batches):
        for batch in batches:
            for part in words_of.slices(batch, text_column, 4 << 20):
                good = ftrl.chances(weights, *features(part[text_column])) >= least
                yield part.filter(pa.array(good)).select(names)

    return docs.mapInArrow(run, docs.schema)
