"""Rearranged texts against plain string slicing, and the exact way back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marketstar.llm import fill_in_middle

SCHEMA = "doc_id long, text string, id string, form int, output string"


def frame(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA).repartition(3)


def plain(i, text, seed, percent, suffix_first):
    text = text or ""
    drawn = hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    one, other, chosen, kind = (int(drawn[k:k + 8], 16) for k in range(0, 32, 8))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= percent:
        return i, n, "plain", None, None, text, text
    a, b = sorted((one % (n + 1), other % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if kind % 100 < suffix_first:
        return i, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return i, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of random lines, with odd ones between them."""
    rng = random.Random(2)
    pieces = ["ab", "é", "\n", "\n", "漢字", "🙂", "<", "P>", " ", "\r\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", "\n", "\n\n\n", "no line end", "a <P> stands here\nalready", "<M>", "<S", "line\n" * 60_000,
              "x" * 300_001 + "\n" + "é" * 100_000]
    found = list(enumerate(texts))
    return found + [found[3], (None, "without\nan\nid\n"), (3, "another\ntext\n")]


@pytest.mark.parametrize(("seed", "percent", "suffix_first"), [(7, 100, 50), (1, 60, 20)])
def test_equals_plain_slicing_and_restores_exactly(spark, rows, seed, percent, suffix_first):
    rearranged = fill_in_middle.rearrange(frame(spark, rows), seed=seed, percent=percent,
                                          suffix_first_percent=suffix_first)
    found = fill_in_middle.restore(rearranged).collect()
    expected = [plain(i, text, seed, percent, suffix_first) for i, text in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_empty_table_and_null_output(spark):
    assert fill_in_middle.restore(fill_in_middle.rearrange(frame(spark, []))).count() == 0
    nothing = spark.createDataFrame([(None, "psm")], "output string, form string")
    assert fill_in_middle.restore(nothing).first().restored is None


@pytest.mark.parametrize("markers", [("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("ab", "bc", "<M>"), ("", "b", "c")])
def test_ambiguous_markers_are_refused(spark, markers):
    with pytest.raises(ValueError, match="markers"):
        fill_in_middle.rearrange(frame(spark, []), markers=markers)
