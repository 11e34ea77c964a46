"""Link documents whose sets of word n-grams are nearly equal, without missing a pair.

Two sets with a Jaccard similarity of at least ``percent`` differ in at most D
members, and D follows from their size. Hashing the members into more than D
segments leaves at least one segment without a difference, so similar sets share
the hash of at least one whole segment:

1. Sets are banded by size, so that partners lie in the same or the next band.
   Every set sends one signature for each segment of both bands.
2. Two sets could agree in nothing but empty segments. Each band therefore has
   some segments to spare, as many as cost the fewest signatures in all. The few
   sets with more empty segments than that also send every segment less one
   member (its one-deletion neighbourhood), which finds their partners again.
3. Sets that share a signature meet in the group of the smallest of them, and are
   compared there exactly. A large group is cut into parts of bounded size, and
   all pairs of parts are compared.

Equal sets count as one from the start. Connected sets form a component.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.llm import text as words_of
from marketstar.llm.components import components, settled
from marketstar.session import checkpoint_root

#: Sets that are compared with each other in one task.
PART_SETS = 1500

#: Bits of a member's hash that make room for the number of its text in a batch.
_OWNER_BITS = 14
_NO_ID = -(1 << 63)


def link(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
         percent: int = 90) -> DataFrame:
    """``id_column``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    A text's set holds its distinct runs of ``shingle`` words, A-Z lower-cased. A
    text with fewer words has the whole of it as its only member. Two texts link
    if 100 * intersection >= ``percent`` * union. ``component_id`` is the smallest
    id that links reach from the row, its own included.

    A text that is null or has no words has an empty set and links with nothing.
    Repeated rows link with each other like any equal texts. A null id stays
    null, and is a component's id only where it has no other. Other columns are
    ignored.
    """
    checkpoint_root(docs.sparkSession)
    plain = docs.select(F.coalesce(docs[id_column].cast("long"), F.lit(_NO_ID)).alias("id"),
                        docs[text_column].alias("text"))
    known = settled(plain.mapInArrow(_measure(shingle), "id long, n long, key long"))
    roots = components(_links(plain, known, shingle, percent))

    rooted = known.where("n > 0").join(roots, known["key"] == roots["node"], "left").select(
        "id", "n", F.coalesce("root", "key").alias("root"))
    lowest = rooted.groupBy("root").agg(
        F.coalesce(F.min(F.when(F.col("id") != _NO_ID, F.col("id"))), F.lit(_NO_ID)).alias("lowest"))
    found = rooted.join(lowest, "root").select("id", "n", "lowest").unionByName(
        known.where("n = 0").select("id", "n", F.col("id").alias("lowest")))
    return found.select(F.nullif("id", F.lit(_NO_ID)).alias(id_column), F.col("n").alias("n_shingles"),
                        F.nullif("lowest", F.lit(_NO_ID)).alias("component_id"))


def keep_first(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5,
               percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the row with the smallest id stays.

    Rows without an id all stay. All columns are kept.
    """
    groups = link(docs, id_column, text_column, shingle, percent)
    gone = groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("gone_id")).distinct()
    return docs.join(gone, docs[id_column] == gone["gone_id"], "left_anti")


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in rising order, and the bounds of each text's hashes."""
    codes, bounds = words_of.word_hashes(texts, fold_case=True)
    keys, at = words_of.ngrams(codes, bounds, shingle)
    owner = np.searchsorted(bounds, at, side="right") - 1
    sizes = np.diff(bounds)
    for n in range(1, shingle):
        short = np.flatnonzero(sizes == n)
        whole = np.zeros(len(short), np.uint64)
        for i in range(n):
            whole = whole * np.uint64(words_of.BASE) + codes[bounds[short] + i]
        keys, owner = np.concatenate([keys, words_of.mixed(whole, n)]), np.concatenate([owner, short])
    bits = np.uint64(_OWNER_BITS)
    packed = words_of.distinct(owner.astype(np.uint64) << np.uint64(64 - _OWNER_BITS) | keys >> bits)
    texts_of = (packed >> np.uint64(64 - _OWNER_BITS)).astype(np.int64)
    return packed & np.uint64((1 << 64 - _OWNER_BITS) - 1), np.searchsorted(texts_of, np.arange(len(sizes) + 1))


def set_keys(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words_of.mixed(members, 11), dtype=np.uint64)])
    return words_of.mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


@functools.cache
def bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size band its smallest size, its number of segments, and how many of these may be empty.

    Partners of similarity ``percent`` lie in the same band or in neighbours.
    """
    lows, segments, spare = [1], [], []
    while True:
        following = lows[-1] * 100 // percent + 1
        differ = (100 - percent) * 2 * (following - 1) // (100 + percent)
        costs = []
        for extra in range(differ + 12):
            count = differ + 1 + extra
            cost = 2 * count
            for size in (lows[-1], lows[-1] * percent / 100):  # a set of this band, and one of the band below
                empty = count * math.exp(-size / count)
                cost += math.erfc((extra + 0.5 - empty) / math.sqrt(2 * empty + 1e-9)) / 2 * size
            costs.append(cost)
        extra = int(np.argmin(costs))
        segments.append(differ + 1 + extra if differ else 0)  # such small sets are similar only if they are equal
        spare.append(extra)
        if lows[-1] > largest:
            return np.array(lows), np.array(segments), np.array(spare)
        lows.append(following)


def signatures(members: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each set, and the bounds of each set's signatures."""
    sizes = np.diff(bounds)
    if not len(members):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lows, segments, spare = bands(percent, 1 << int(sizes.max()).bit_length())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys, owners = [], []
    for step in (0, 1):
        band = np.searchsorted(lows, np.maximum(sizes, 1), side="right") - 1 + step
        count = np.where(sizes > 0, segments[band], 0)
        first = np.concatenate([[0], np.cumsum(count)])
        usable = count[owner] > 0
        who, mine = owner[usable], members[usable]
        segment = (words_of.mixed(mine, 21) % count[who].astype(np.uint64)).astype(np.int64)
        slot = first[who] + segment
        sums = np.zeros(first[-1], np.uint64)
        value = words_of.mixed(mine, 22)
        np.add.at(sums, slot, value)
        filled = np.bincount(slot, minlength=first[-1])
        holder = np.repeat(np.arange(len(sizes)), count)
        name = words_of.mixed((band[holder] * (1 << 32) + np.arange(first[-1]) - first[holder]).astype(np.uint64), 23)
        keys.append(words_of.mixed(sums + name)[filled > 0])
        owners.append(holder[filled > 0])

        empty = np.bincount(holder[filled == 0], minlength=len(sizes))
        many = empty > spare[band]
        again = many[who] & (filled[slot] > 1)  # every segment without one member, and each whole one beside them
        keys.append(words_of.mixed((sums[slot] - value + name[slot])[again], 24))
        owners.append(who[again])
        whole = many[holder] & (filled > 0)
        keys.append(words_of.mixed((sums + name)[whole], 24))
        owners.append(holder[whole])
        bare = np.flatnonzero(many & (2 * empty > count))  # hardly ever: most segments empty
        keys.append(words_of.mixed(band[bare].astype(np.uint64), 25))
        owners.append(bare)
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], np.searchsorted(owners[order], np.arange(len(bounds)))


def _measure(shingle: int):
    """Each text's id, the size of its set, and the set's key."""
    def run(batches):
        for batch in batches:
            for part in words_of.slices(batch, "text", 8 << 20, 1 << _OWNER_BITS):
                members, bounds = shingle_sets(part["text"], shingle)
                yield pa.RecordBatch.from_pydict({"id": part["id"], "n": pa.array(np.diff(bounds)),
                                                  "key": set_keys(members, bounds)})
    return run


def _sign(shingle: int, percent: int):
    """The signatures of each text's set beside its id; of equal sets in a batch, one text sends them."""
    def run(batches):
        for batch in batches:
            for part in words_of.slices(batch, "text", 8 << 20, 1 << _OWNER_BITS):
                members, bounds = shingle_sets(part["text"], shingle)
                keys = set_keys(members, bounds)
                signs, cuts = signatures(members, bounds, percent)
                first = np.zeros(len(keys), bool)
                first[np.unique(keys, return_index=True)[1]] = True
                times = np.diff(cuts)
                yield pa.RecordBatch.from_pydict({"id": np.repeat(part["id"].to_numpy()[first], times[first]),
                                                  "sign": signs[np.repeat(first, times)].view(np.int64)})
    return run


def _links(plain: DataFrame, known: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of set keys that link, enough to connect every component."""
    bucket = Window.partitionBy("sign")
    met = settled(plain.mapInArrow(_sign(shingle, percent), "id long, sign long")
                  .select("id", F.min("id").over(bucket).alias("hub"), F.max("id").over(bucket).alias("other"))
                  .where("hub != other").select("hub", "id").distinct())
    # Groups may merge by any rule that looks at the hub alone. Each hub joins the smallest one that it met
    # itself, so that a set stands in few groups.
    lower = met.groupBy("id").agg(F.min("hub").alias("lower")).withColumnRenamed("id", "hub")
    met = (met.join(lower, "hub").select(F.col("lower").alias("hub"), "id").distinct()
           .join(known.where("n > 0").select("id", "key"), "id").select("hub", "key").distinct())
    sizes = met.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PART_SETS).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    last = F.col("parts") - 1
    groups = (met.join(sizes, "hub").withColumn("mine", mine)
              .select("key", "hub", "mine", F.explode(F.sequence(F.lit(0), last)).alias("with"), "parts")
              .where("parts = 1 or mine != with or parts = 2 and mine = 0")
              .select("key", "hub", F.least("mine", "with").alias("low"), F.greatest("mine", "with").alias("high"))
              .distinct())
    holders = known.where("n > 0").groupBy("key").agg(F.min("id").alias("id"))
    wanted = groups.join(holders, "key")
    return (wanted.join(plain, "id").select("hub", "low", "high", "key", "text")
            .groupBy("hub", "low", "high").applyInArrow(_compare(shingle, percent), "a long, b long"))


def _compare(shingle: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        members, starts, ends, names = [], [], [], []
        total = 0
        for part in words_of.slices(table, "text", 8 << 20, 1 << _OWNER_BITS):
            found, bounds = shingle_sets(part["text"], shingle)
            right = set_keys(found, bounds) == part["key"].to_numpy()  # rows that share an id may differ in text
            members.append(found)
            starts.append(bounds[:-1][right] + total)
            ends.append(bounds[1:][right] + total)
            names.append(part["key"].to_numpy()[right])
            total += len(found)
        names, at = np.unique(np.concatenate(names), return_index=True)
        pairs = linked(np.concatenate(members), np.concatenate(starts)[at], np.concatenate(ends)[at], percent)
        return pa.table({"a": names[pairs[:, 0]], "b": names[pairs[:, 1]]})
    return run


def linked(members: np.ndarray, starts: np.ndarray, ends: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of set numbers that link, enough to connect every component of the sets.

    Sets are visited along their links. Each visited set is compared with all sets
    not reached yet, through an index from members to sets that shrinks with them.
    """
    sizes = ends - starts
    waiting = np.arange(len(sizes))
    index = _index(members, starts, ends, waiting)
    left = np.ones(len(sizes), bool)
    pairs: list[np.ndarray] = []
    queue: list[int] = []
    remaining = len(sizes)
    while remaining:
        if not queue:
            waiting = waiting[left[waiting]]
            queue.append(int(waiting[0]))
            left[queue[0]] = False
            remaining -= 1
        current = queue.pop()
        if not remaining:
            break
        if 2 * remaining < len(index[2]):
            waiting = waiting[left[waiting]]
            index = _index(members, starts, ends, waiting)
        known, cuts, sets, holders = index
        at = words_of.places(members[starts[current]:ends[current]], known)
        at = at[at >= 0]
        times = cuts[at + 1] - cuts[at]
        places = np.repeat(cuts[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        shared = np.bincount(holders[places], minlength=len(sets))
        union = sizes[current] + sizes[sets] - shared
        near = sets[(100 * shared >= percent * union) & left[sets]]
        left[near] = False
        remaining -= len(near)
        queue += near.tolist()
        pairs.append(np.stack([np.full(len(near), current), near], 1))
    return np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)


def _index(members: np.ndarray, starts: np.ndarray, ends: np.ndarray, sets: np.ndarray):
    """The distinct members, the bounds of each member's sets, the sets, and for each entry its place in ``sets``."""
    sizes = ends[sets] - starts[sets]
    at = np.repeat(starts[sets] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    held = members[at]
    order = np.argsort(held, kind="stable")
    held = held[order]
    first = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]])) if len(held) else np.zeros(0, np.int64)
    return held[first], np.append(first, len(held)), sets, np.repeat(np.arange(len(sets)), sizes)[order]
