"""Score documents for toxicity after undoing disguised spellings.

People hide insults from filters: ``l0ser``, ``l o s e r``, ``l-o-s-e-r``,
``looooser``. Such a word is treated as the output of a noisy channel. Every
character may stand for itself, for a letter it looks like, for a repeat or for
nothing, and the most likely reading under a character trigram model of the
corpus is taken (Viterbi decoding). A run of single characters may also hold several
words: ``a l o s e r`` reads as ``a loser``. A linear model then scores the words and
word beginnings of the restored text.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm import ftrl
from marketstar.llm import text as words_of

#: Letters that a sign or digit can stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou"}
#: Signs that can be put between letters without meaning anything.
FILLERS = ".-_*!#~'+|"
#: Log-probabilities of the channel: a lookalike, a dropped filler, a word that ends within a spaced run.
SWAP, FILL, GAP = -1.0, -1.0, -1.0
#: Log-probabilities of a dropped repeat: of a letter written twice, which is mostly meant, and of longer runs.
TWICE, REPEAT = -6.0, -0.5

#: Word beginnings that count as features besides the whole word, in bytes.
STEMS = (4, 5, 6)

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_TRIM = ".,;:?\"()[]{}<>"
#: What ends a word without belonging to it: punctuation, and signs three times or more, as in ``what###``.
_TAIL = r"(?:[!.,;:?\"()\[\]{}<>]|" + "|".join(rf"\{x}{{3,}}" for x in "*#$%@~+_|=-") + ")+$"
#: Words with a letter and a lookalike or filler, or with a letter three times. Plain numbers and prices are left alone.
_DISGUISED = (r"[a-z].*[0-9@$!|+(*#._~'-]|[0-9@$!|+(*#._~'-].*[a-z]|" + "|".join(x * 3 for x in _LETTERS))

#: Character classes of the language model: 0 ends a word, 1-26 are letters, the rest bytes beyond ASCII.
_CLASS = np.array([0] * 256)
_CLASS[[ord(x) for x in _LETTERS]] = np.arange(1, 27)
_CLASS[[ord(x) for x in _LETTERS.upper()]] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 32
_SIZE = 64


@dataclass(frozen=True)
class Model:
    """Trigram log-probabilities by character class, and the weights of the linear model."""

    letters: np.ndarray
    weights: np.ndarray


def letter_model(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log-probability of a character given the two before it, counted over all texts.

    Only one count for each trigram of character classes, at most 262,144 numbers,
    comes to the driver.
    """
    def count(batches):
        total = np.zeros(_SIZE ** 3, np.int64)
        for batch in batches:
            for part in words_of.slices(batch, "text", 1 << 20):
                joined = pc.binary_join(pa.ListArray.from_arrays([0, part.num_rows], pc.fill_null(part["text"], "")), " ")
                kinds = _CLASS[np.frombuffer(joined[0].as_buffer(), np.uint8)]
                if len(kinds) > 2:
                    total += np.bincount((kinds[:-2] * _SIZE + kinds[1:-1]) * _SIZE + kinds[2:], minlength=_SIZE ** 3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"trigram": pa.array(found, pa.int32()), "n": pa.array(total[found])})

    counted = (docs.select(docs[text_column].alias("text")).mapInArrow(count, "trigram int, n long")
               .groupBy("trigram").agg(F.sum("n").alias("n")))
    counts = np.zeros(_SIZE ** 3)
    for row in counted.collect():
        counts[row["trigram"]] = row["n"]
    trigrams = counts.reshape(_SIZE, _SIZE, _SIZE)
    bigrams = trigrams.sum(0)
    single = bigrams.sum(0) + 1
    low = (bigrams + 5 * single / single.sum()) / (bigrams.sum(1, keepdims=True) + 5)
    return np.log((trigrams + 5 * low) / (trigrams.sum(2, keepdims=True) + 5)).astype(np.float32)


def restore(word: str, letters: np.ndarray, spaced: bool = False) -> str:
    """The most likely plain spelling of a lower-case word, by Viterbi decoding over its possible readings.

    With ``spaced``, the characters stood apart, so that words may end between any two of
    them. The result then has a space between its words.
    """
    # A state is the last two character classes; it keeps its chance and its text as linked pairs.
    states = {(0, 0): (0.0, None)}
    for i, seen in enumerate(word):
        readings = [(x, SWAP) for x in LOOKALIKES.get(seen, "")]
        if seen.isalpha() or not (readings or seen in FILLERS):
            readings.append((seen, 0.0))
        if spaced and i:
            readings += [(" " + x, cost + GAP) for x, cost in readings]
        if seen in FILLERS:
            readings.append(("", FILL))
        if i and seen == word[i - 1]:
            readings.append(("", REPEAT if seen in (word[i - 2:i - 1], word[i + 1:i + 2]) else TWICE))
        coded = [(x, cost, [int(_CLASS[byte]) for byte in x.encode()]) for x, cost in readings]
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (chance, text) in states.items():
            for letter, cost, kinds in coded:
                c, d, total = a, b, chance + cost
                for k in kinds:
                    total += float(letters[c, d, k])
                    c, d = d, k
                if (c, d) not in reached or total > reached[c, d][0]:
                    reached[c, d] = total, (text, letter)
        states = reached
    text = max(states.items(), key=lambda x: x[1][0] + float(letters[*x[0], 0]))[1][1]
    plain = []
    while text:
        text, letter = text
        plain.append(letter)
    return "".join(reversed(plain))


def features(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's distinct restored words and word beginnings, their bounds, and a value of 1 for each."""
    flat, bounds = words_of.words(texts)
    texts_read = len(bounds) - 1
    coded = flat.dictionary_encode()
    plain = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), _TAIL, ""), _TRIM)
    codes, owner = coded.indices.to_numpy().astype(np.int64), np.repeat(np.arange(texts_read), np.diff(bounds))
    spelled, spelled_owner = _spelled_out(plain, codes, owner, letters)

    mask = pc.match_substring_regex(plain, _DISGUISED).to_numpy(zero_copy_only=False) | _oddly_doubled(plain, letters)
    if mask.any():
        restored = [restore(x, letters) for x in plain.filter(pa.array(mask)).to_pylist()]
        plain = pc.replace_with_mask(plain, pa.array(mask), pa.array(restored, pa.string()))
    plain = pa.concat_arrays([plain, pa.array([*spelled, ""], pa.string())])  # every text has the empty word

    more = np.arange(len(plain) - len(spelled) - 1, len(plain) - 1)
    owner = np.concatenate([owner, np.array(spelled_owner, np.int64), np.arange(texts_read)])
    codes = np.concatenate([codes, more, np.full(texts_read, len(plain) - 1)])
    owner, codes = np.divmod(words_of.distinct(owner * len(plain) + codes), len(plain))
    table = _word_features(plain)
    keys = table[codes].ravel()
    wide = table.shape[1]
    return keys, np.searchsorted(owner, np.arange(texts_read + 1)) * wide, np.ones(len(keys))


def _oddly_doubled(plain: pa.Array, letters: np.ndarray) -> np.ndarray:
    """Whether a word has a doubled letter that decoding would drop: the single letter is far likelier there."""
    data, offsets = words_of.string_bytes(plain)
    kinds = np.zeros(len(data) + len(plain) + 2, np.int64)  # a word end before each word and after the last
    kinds[np.arange(len(data)) + np.repeat(np.arange(len(plain)), np.diff(offsets)) + 1] = _CLASS[data]
    at = np.flatnonzero((kinds[1:-2] == kinds[2:-1]) & (kinds[1:-2] > 0) & (kinds[1:-2] <= len(_LETTERS))) + 1
    before, letter, after = kinds[at - 1], kinds[at], kinds[at + 2]
    gain = letters[before, letter, after] - letters[before, letter, letter] - letters[letter, letter, after]
    found = np.zeros(len(plain), bool)
    found[np.searchsorted(offsets[:-1] + np.arange(len(plain)) + 1, at[gain > -TWICE], side="right") - 1] = True
    return found


def _spelled_out(plain: pa.Array, codes: np.ndarray, owner: np.ndarray,
                 letters: np.ndarray) -> tuple[list[str], list[int]]:
    """Words written as three or more single characters in a row, and the text each stands in."""
    single = (pc.utf8_length(plain).to_numpy(zero_copy_only=False) == 1)[codes] if len(codes) else np.zeros(0, bool)
    change = np.flatnonzero(np.diff(np.concatenate([[0], single, [0]])))
    spelled, owners = [], []
    for begin, end in zip(change[::2], change[1::2]):
        if end - begin < 3:
            continue
        cuts = [begin, *(np.flatnonzero(np.diff(owner[begin:end])) + begin + 1), end]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a >= 3:
                run = "".join(plain.take(pa.array(codes[a:b])).to_pylist())
                found = restore(run, letters, spaced=True).split()
                spelled += found
                owners += [int(owner[a])] * len(found)
    return spelled, owners


def _word_features(plain: pa.Array) -> np.ndarray:
    """For each word the hashes of its beginnings and of the whole."""
    data, offsets = words_of.string_bytes(plain)
    starts, ends = offsets[:-1], offsets[1:]
    columns = [words_of.mixed(words_of.span_hashes(data, starts, np.minimum(starts + n, ends)), n) for n in STEMS]
    return np.stack([*columns, words_of.span_hashes(data, starts, ends)], 1)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", rows: int = ftrl.SAMPLE_ROWS) -> Model:
    """The character model of all ``docs``, and weights learned from at most ``rows`` of the ``labels``."""
    letters = letter_model(docs, text_column)
    plain = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    weights = ftrl.fit(plain, ftrl.sample(labels, id_column, label_column, rows),
                       functools.partial(features, letters=letters), ftrl.Settings(alpha=0.3, l1=4.0, passes=4))
    return Model(letters, weights)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score``, the probability that a text is toxic, for every row of ``docs``.

    Whole texts are scored. A null text scores as an empty one, repeated rows
    each get their score, and other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            for part in words_of.slices(batch, "text", 4 << 20):
                found = ftrl.chances(model.weights, *features(part["text"], model.letters))
                yield pa.RecordBatch.from_pydict({"id": part["id"], "score": pa.array(found)})

    plain = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return plain.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_column)
