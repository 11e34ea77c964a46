"""Near-duplicate groups, repeated passages and benchmark passages against plain versions over small texts."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from marketstar.llm import decontamination, jaccard_join, substring_dedup
from marketstar.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, key int, block string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA).repartition(3)


def sentence(rng, size, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(size))


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10_000)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: groups of edited copies, short texts of a few words, shared passages and odd rows."""
    rng = random.Random(5)
    found = []
    for size in (3, 9, 12, 20, 45, 90, 160, 400):
        for _ in range(4):
            base = sentence(rng, size)
            found += [edited(rng, base, k) for k in (0, 0, 1, 1, 2, 3, 4, 6)]
    passage = sentence(rng, 60)
    found += [f"{sentence(rng, 15)} {passage}\n{sentence(rng, 30)}" for _ in range(12)]
    found += [passage, passage, f"{passage} {passage}", "one", "One", "one two", "ONE\ttwo", "a" * 5000]
    found += [" ".join(["again"] * 70), None, None, "", "", "  \n\t ", sentence(rng, 5000)]
    rng.shuffle(found)
    rows = list(enumerate(found))
    return rows + [rows[3], rows[7], (5, "another text under a known id " + passage)]


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def plain_groups(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            shared = len(a & b)
            if a and b and 100 * shared >= percent * (len(a) + len(b) - shared):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for g, (i, _) in zip(group, rows):
        lowest[g] = min(lowest.get(g, i), i)
    return sorted((i, len(s), lowest[g]) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_every_link_is_found(spark, texts, size, percent):
    found = jaccard_join.link(frame(spark, texts), shingle=size, percent=percent)
    assert sorted(map(tuple, found.collect())) == plain_groups(texts, size, percent)


def test_large_groups_are_compared_in_parts(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SETS", 3)
    found = jaccard_join.link(frame(spark, texts))
    assert sorted(map(tuple, found.collect())) == plain_groups(texts, 3, 90)


def test_sets_with_many_empty_segments_still_meet():
    """All pairs of similar sets share a signature, also when segments are empty by chance."""
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        for size in (12, 15, 20, 33, 60):
            for _ in range(300):
                base = rng.integers(0, 1 << 50, size, dtype=np.uint64)
                other = base.copy()
                changes = (100 - percent) * size // (100 + percent)
                other[:changes] = rng.integers(0, 1 << 50, changes, dtype=np.uint64)
                members = np.concatenate([np.sort(base), np.sort(other)])
                keys, cuts = jaccard_join.signatures(members, np.array([0, size, 2 * size]), percent)
                assert np.intersect1d(keys[:cuts[1]], keys[cuts[1]:]).size, (percent, size)


def test_keep_first_keeps_one_of_each_group(spark, texts):
    rows = [(i, t) for i, t in texts[:-3]]
    kept = jaccard_join.keep_first(frame(spark, rows), shingle=5, percent=80)
    assert kept.columns == ["doc_id", "text", "id", "key", "block"]
    wanted = {lowest for _, _, lowest in plain_groups(rows, 5, 80)}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(wanted)


def test_components_of_a_path_a_star_and_a_ring(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    rows = components(spark.createDataFrame(path + star + ring + [(7, 7)], "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in rows}
    assert len(rows) == len(roots) == 41 + 60 + 9
    assert {roots[i] for i in range(41)} == {0}
    assert {roots[i] for i in range(100, 160)} == {100}
    assert {roots[i] for i in range(200, 209)} == {200}


def plain_removal(rows, window=20):
    first = {}
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            first[run] = min(first.get(run, (i, k)), (i, k))
    result = []
    for i, words in split:
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < (i, k):
                gone[k:k + window] = [True] * window
        result.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(result)


@pytest.mark.parametrize("block_bytes", [1 << 24, 20_000, 3_000])
def test_repeated_passages_go_but_for_the_first(spark, texts, block_bytes):
    found = substring_dedup.remove_repeats(frame(spark, texts), block_bytes=block_bytes).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in found) == plain_removal(texts)
    assert all(" ".join(WORD.findall(r["rest"] or "")) == r["kept"] for r in found)


def test_removed_intervals_are_maximal_and_untouched_texts_stay(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(1, f"a b\n{passage}"), (2, f"c {passage} d {passage}"), (3, "short\ttext"),
            (4, f"é\n\n  one\n{passage}\n\n\ttwo é\n")]
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(frame(spark, rows), carried=["key"]).collect()}
    assert [tuple(x) for x in found[2]["removed"]] == [(1, 31), (32, 62)]
    assert found[4]["rest"] == "é\n\n  one\ntwo é\n"
    assert found[2]["rest"] == "c d " and found[2]["carried"]["key"] == 1
    assert found[1]["removed"] == [] and found[1]["rest"] == rows[0][1] and found[3]["rest"] == "short\ttext"


def test_leaks_are_found_with_replaced_words_and_other_signs(spark):
    rng = random.Random(9)
    items = [(i, sentence(rng, n, 5000)) for i, n in enumerate((15, 25, 40, 60, 6))] + [(9, None), (10, "")]
    words = items[2][1].split()
    changed = " ".join("x" if k in (9, 17, 25) else w.upper() for k, w in enumerate(words))
    half = " ".join(items[3][1].split()[10:45])
    rows = [(1, f"{sentence(rng, 50, 5000)} {items[0][1]}"), (2, changed.replace(" ", ", ")), (3, f"before {half} after"),
            (4, sentence(rng, 300, 5000)), (5, items[4][1]), (6, None), (7, ""), (8, " ".join(words[:10]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 0), (2, 2), (3, 3), (5, 4)]
    assert {r["doc_id"]: (r["n_equal"], r["start"], r["end"]) for r in found}[2] == (37, 0, 40)
    kept = decontamination.without_leaks(frame(spark, rows), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 6, 7, 8] and len(kept.columns) == 5


def test_leaks_are_found_wherever_the_replaced_words_stand(spark):
    items = [(n, " ".join(f"item{n}word{k}" for k in range(n))) for n in (*range(12, 21), 60)]
    rows = []
    for n, item in items[:-1]:
        for replaced in itertools.combinations(range(n), n // 5):
            rows.append((n, " ".join("x" if k in replaced else w for k, w in enumerate(item.split()))))
    rows.append((60, " ".join("x" if k % 5 == 4 else w for k, w in enumerate(items[-1][1].split()))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, rows), benchmark).collect()
    assert len(found) == len(rows) and all(r["doc_id"] == r["item_id"] for r in found)
    worse = [(n, " ".join("x" if k <= n // 5 else w for k, w in enumerate(item.split()))) for n, item in items[:-1]]
    assert decontamination.find_leaks(frame(spark, worse), benchmark).count() == 0


@pytest.mark.parametrize(("window", "replaced"), [(12, 2), (15, 3), (20, 4), (9, 4), (6, 5), (7, 0)])
def test_masks_fit_every_pattern_of_replaced_words(window, replaced):
    masks = decontamination.masks(window, replaced)
    for gone in itertools.combinations(range(window), replaced):
        assert any(not {start + word for word in mask} & set(gone)
                   for mask in masks for start in range(window - mask[-1])), gone


def test_leaks_equal_comparing_every_alignment(spark):
    rng = random.Random(21)
    items = [(i, sentence(rng, n, 12)) for i, n in enumerate((5, 11, 12, 14, 15, 19, 20, 27, 45))]
    rows = []
    for i in range(150):
        words = items[i % len(items)][1].split()
        words = [f"x{rng.randrange(9)}" if rng.random() < 0.2 else w for w in words][rng.randrange(4):]
        rows.append((i, " ".join([*sentence(rng, rng.randrange(9), 12).split(), *words, "end"])))

    def overlap(text, item):
        a, b = text.split(), item.split()
        window = min(len(b), 20)
        needed = len(b) if len(b) < 12 else -(-4 * window // 5)
        return any(sum(a[i + k] == b[j + k] for k in range(window)) >= needed
                   for i in range(len(a) - window + 1) for j in range(len(b) - window + 1))

    expected = [(i, j) for i, text in rows for j, item in items if overlap(text, item)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_leaks(frame(spark, rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == expected
    assert 40 < len(expected) < 300


def test_empty_tables(spark):
    empty, items = frame(spark, []), spark.createDataFrame([], "item_id long, text string")
    full = frame(spark, [(1, "some text")])
    assert jaccard_join.link(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(full, items).count() == 0
    assert decontamination.without_leaks(full, items).count() == 1
