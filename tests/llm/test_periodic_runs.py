"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import random
import re

import pytest

from marketstar.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, runs int, collapsed string"


def frame(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA).repartition(3)


def plain(i, text, min_length, min_repeats):
    words = WORD.findall(text or "")
    n, runs, dropped = len(words), [], set()
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, min_repeats * period) and not any(
                    all(words[k] == words[k + q] for k in range(start, end + period - q)) for q in range(1, period)):
                runs.append((start, length, period))
                dropped |= set(range(start + period, start + length))
            start = end + 1
    return i, sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for k, w in enumerate(words) if k not in dropped)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: few words in random order, repeated blocks of many sizes, and odd rows."""
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab" if k % 2 else "abc") for _ in range(rng.randrange(90))) for k in range(120)]
    for period in (1, 2, 3, 5, 6, 7, 17, 18, 19, 30, 57, 58):
        for copies in (2, 3, 4, 5, 9):
            block = [rng.choice("abcdefgh") for _ in range(period)]
            words = [*"xyz", *(block * copies), *block[:rng.randrange(period)], *"yza"]
            if period > 5 and copies > 4:
                words[len(words) // 2] = "broken"
            texts.append("\n ".join(words))
    doubled = [*"aabab", *"babba"] * 2  # every pair of words occurs more than once within a period
    texts += [" ".join((doubled + ["c"]) * 6), None, "", " \t\n", "one", "a " * 5, "A a " * 8, "w" * 200_000 + " x" * 9]
    found = list(enumerate(texts))
    return found + [found[8], (None, "z " * 12), (8, "q r " * 6)]


@pytest.mark.parametrize(("min_length", "min_repeats"), [(6, 4), (2, 2), (25, 3), (9, 5)])
def test_equals_trying_every_period(spark, rows, min_length, min_repeats):
    found = periodic_runs.find_runs(frame(spark, rows), min_length=min_length, min_repeats=min_repeats).collect()
    got = [(row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in found]
    assert sorted(map(repr, got)) == sorted(repr(plain(i, text, min_length, min_repeats)) for i, text in rows)


def test_very_long_run_is_extended_once(monkeypatch):
    import numpy as np
    codes = np.tile(np.arange(1, 8, dtype=np.uint64), 30_000)
    calls = []
    equal = periodic_runs._equal
    monkeypatch.setattr(periodic_runs, "_equal", lambda a, b: calls.append(1) or equal(a, b))
    found = periodic_runs.runs_in(codes, np.array([0, len(codes)]), 6, 4)
    assert [x.tolist() for x in found] == [[0], [len(codes)], [7]]
    assert len(calls) == 2  # one seed, looked at in both directions


def test_empty_table(spark):
    assert periodic_runs.find_runs(frame(spark, [])).count() == 0
