"""Encode texts with a byte-pair vocabulary and decode the ids again.

Replaying every merge is slow. Most words split right when the longest known
token is taken again and again, so that split is only proposed, and then
verified: a sequence of tokens is the byte-pair encoding of its text exactly if
every adjacent pair is the encoding of the two tokens put together. All pairs of
a batch are looked up at once. Words with a failing pair are merged step by step.

The vocabulary is a JSON file of the public ``tokenizers`` format whose model is
BPE with an end-of-word suffix, and whose text is lower-cased and split into
letters, digits and signs. White space is not encoded. The driver reads the file,
and its text travels to the tasks, so executors need no copy.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from marketstar.llm import text as words_of

#: The white space that separates words; \x1c-\x1f are signs here.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")

#: Stands for the end of a word; this byte never occurs in UTF-8.
_END = b"\xff"

#: Pairs of tokens whose test result a worker keeps, and words whose ids it keeps; others are worked out again.
KNOWN_PAIRS, KNOWN_WORDS = 1 << 20, 1 << 16

#: Words of more symbols are merged with a heap.
LONG_WORD = 200
#: The rank of two symbols that never merge.
_NEVER = 1 << 62


def token_names(source: str) -> list[str]:
    """The name of each token id in a vocabulary file's text, special tokens included."""
    data = json.loads(source)
    ids = data["model"]["vocab"] | {x["content"]: x["id"] for x in data["added_tokens"]}
    names = [""] * (1 + max(ids.values()))
    for name, i in ids.items():
        names[i] = name
    return names


class Vocabulary:
    """Tokens and merges of one vocabulary file, with the tested pairs so far."""

    def __init__(self, source: str):
        data = json.loads(source)
        model = data["model"]
        suffix = model["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.size = len(token_names(source))
        plain = _plain_bytes()

        raw = {c + end: bytes([b]) + mark for c, b in plain.items() if b != _END[0]
               for end, mark in (("", b""), (suffix, _END))}
        self.ids = {x: model["vocab"][name] for name, x in raw.items() if name in model["vocab"]}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            joined = raw.setdefault(left + right, raw[left] + raw[right])
            i = self.ids.setdefault(joined, model["vocab"][left + right])
            self.merges[self.ids[raw[left]], self.ids[raw[right]]] = rank << 32 | i
        self.text = {i: x for x, i in self.ids.items()}
        self.ids = {x: i for x, i in self.ids.items() if self.merge(x) == [i]}  # others never come out of merging
        self.longest = max(map(len, self.ids))
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pairs, self.fits = np.zeros(0, np.int64), np.zeros(0, bool)
        self.words: dict[bytes, list[int]] = {}

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: again and again the pair that was learned first, the leftmost of equals."""
        symbols = [bytes([b]) for b in word.removesuffix(_END)]
        if word.endswith(_END):
            symbols[-1] += _END
        parts = [self.ids[x] for x in symbols]
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        next_pair = self.merges.get
        ranks = [next_pair(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != _NEVER:
            at = ranks.index(best)
            parts[at:at + 2] = [best & 0xFFFFFFFF]
            del ranks[at]
            if at:
                ranks[at - 1] = next_pair((parts[at - 1], parts[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = next_pair((parts[at], parts[at + 1]), _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """As ``merge``, with the waiting pairs in a heap: slower for short words, but never quadratic."""
        parts = [*parts, None]  # merged symbols and the end are None and pair with nothing
        end = len(parts) - 1
        after, before = [*range(1, end + 1), end], [end, *range(end)]
        rank = self.merges.get
        waiting = [(found, at) for at, pair in enumerate(zip(parts, parts[1:])) if (found := rank(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            best, at = heapq.heappop(waiting)
            right = after[at]
            if rank((parts[at], parts[right])) != best:
                continue  # one of the two has been merged since
            parts[at], parts[right] = best & 0xFFFFFFFF, None
            after[at] = after[right]
            before[after[at]] = at
            for left in (before[at], at):
                if (found := rank((parts[left], parts[after[left]]))) is not None:
                    heapq.heappush(waiting, (found, left))
        return [x for x in parts if x is not None]

    def propose(self, word: bytes) -> list[int]:
        """The longest known token, then the longest after it, and so on."""
        if word in self.ids:
            return [self.ids[word]]
        found, at, size = [], 0, len(word)
        while at < size:
            stop = min(size, at + self.longest)
            while True:
                i = self.ids.get(word[at:stop]) if stop != size - 1 or stop == at + 1 else None
                if i is not None:
                    break
                stop -= 1
                if stop == at:  # only the last character with its end mark is left
                    stop = size
                    i = self.ids[word[at:stop]]
                    break
            found.append(i)
            at = stop
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens stays as it is when the text of both is encoded together."""
        keys = left * self.size + right
        new = words_of.distinct(keys[words_of.places(keys, self.pairs) < 0])
        if len(new):
            a, b = np.divmod(new, self.size)
            fits = np.array([self.merge(self.text[x] + self.text[y]) == [x, y] for x, y in zip(a.tolist(), b.tolist())])
            if len(self.pairs) > KNOWN_PAIRS:
                wanted = words_of.places(self.pairs, words_of.distinct(keys)) >= 0
                self.pairs, self.fits = self.pairs[wanted], self.fits[wanted]
            pairs, fits = np.concatenate([self.pairs, new]), np.concatenate([self.fits, fits])
            order = np.argsort(pairs)
            self.pairs, self.fits = pairs[order], fits[order]
        return self.fits[words_of.places(keys, self.pairs)]

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the bounds of each piece's ids."""
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        new = [x for x in pieces if x not in self.words]
        split = [self.propose(x) for x in new]
        ids, bounds = _flat(split)
        last = np.zeros(len(ids), bool)
        last[bounds[1:] - 1] = True
        joints = np.flatnonzero(~last)
        if len(joints):
            wrong = joints[~self.compatible(ids[joints], ids[joints + 1])]
            for i in np.unique(np.searchsorted(bounds, wrong, side="right") - 1).tolist():
                split[i] = self.merge(new[i])
        self.words.update(zip(new, split))
        return _flat([self.words[x] for x in pieces])

    def pieces(self, word: str) -> list[bytes | int]:
        """The parts of a word that are encoded alone; a special token gives its id."""
        if word.isascii() and word.isalpha():
            return [word.lower().encode() + _END]
        found = []
        for part in self.splitter.split(word) if self.splitter and "<" in word else [word]:
            if part in self.special:
                found.append(self.special[part])
            else:
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += [x.encode() + _END for x in _PIECE.findall(lower)]
        return found


@functools.lru_cache(maxsize=2)
def vocabulary(source: str) -> Vocabulary:
    """The vocabulary of a file's text, read once in each process."""
    return Vocabulary(source)


def encode_texts(texts: pa.Array, model: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and the bounds of each text's ids."""
    flat, bounds = words_of.words(texts)
    coded = flat.dictionary_encode()
    table: dict[bytes, int] = {}
    parts = []
    for word in coded.dictionary.to_pylist():
        parts.append([table.setdefault(x, len(table)) if isinstance(x, bytes) else -1 - x for x in model.pieces(word)])
    specials = sorted(set(model.special.values()))
    ids, piece_bounds = model.encode(list(table))
    ids = np.concatenate([ids, np.array(specials, np.int64)])
    piece_bounds = np.concatenate([piece_bounds, piece_bounds[-1] + 1 + np.arange(len(specials))])
    piece, word_bounds = _flat(parts)
    negative = piece < 0
    piece[negative] = len(table) + np.searchsorted(specials, -1 - piece[negative])
    word_ids, at = _gather(ids, piece_bounds, piece)
    word_bounds = at[word_bounds]
    found, at = _gather(word_ids.astype(np.int32), word_bounds, coded.indices.to_numpy())
    return found, at[bounds]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.cumsum([0, *map(len, lists)])
    return np.fromiter(itertools.chain.from_iterable(lists), np.int64, bounds[-1]), bounds


def _gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the chosen groups in a row, and the bounds of each chosen group."""
    sizes = np.diff(bounds)[chosen]
    at = np.concatenate([[0], np.cumsum(sizes)])
    steps = np.repeat(bounds[:-1][chosen] - at[:-1], sizes)
    return values[steps + np.arange(at[-1])], at


def _plain_bytes() -> dict[str, int]:
    """The byte behind each printable character of a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encode(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``ids``, the token ids of each whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Special tokens that stand in a text are
    encoded as such, and none are added. Repeated rows are each encoded, and
    other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        source = file.read()

    def run(batches):
        model = vocabulary(source)
        for batch in batches:
            for part in words_of.slices(batch, "text", 4 << 20):
                ids, bounds = encode_texts(part["text"], model)
                yield pa.RecordBatch.from_pydict({"id": part["id"], "ids": _binary(ids.astype("<u4"), bounds)})

    plain = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return plain.mapInArrow(run, "id long, ids binary").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, vocabulary_file: str, ids_column: str = "ids") -> DataFrame:
    """All columns, and ``decoded``: the names of the tokens joined by one space, special tokens included."""
    with open(vocabulary_file, encoding="utf-8") as file:
        names_of = token_names(file.read())

    def run(batches):
        names = pa.array(names_of)
        for batch in batches:
            for part in words_of.slices(batch, ids_column, 4 << 20):
                data, offsets = words_of.string_bytes(part[ids_column])
                tokens = names.take(pa.array(np.frombuffer(data.tobytes(), "<u4")))
                lists = pa.ListArray.from_arrays(pa.array(offsets // 4, pa.int32()), tokens)
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(lists, " ")],
                                                 [*part.schema.names, "decoded"])

    plain = encoded.drop("decoded")
    return plain.mapInArrow(run, StructType([*plain.schema, StructField("decoded", StringType())]))


def _binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
