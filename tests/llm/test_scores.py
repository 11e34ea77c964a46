"""Language-model, quality and toxicity scores, tokens, licences, urls and neighbours over small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketstar.llm import (bpe, ftrl, licences, lm_scoring, neighbours, quality, queries, text, toxicity,
                            url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    schema = "doc_id long, text string, id string, score int, label string"
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], schema).repartition(3)


def test_words_and_runs_match_plain_python():
    texts = ["a b  c", "", None, "\ta\x0bb\n", "é è\x1cx y", " " * 9, "one", "x" * 300_000 + " y"]
    flat, bounds = text.words(pa.array(texts))
    plain = [WORD.findall(t or "") for t in texts]
    assert [flat[a:b].to_pylist() for a, b in zip(bounds[:-1], bounds[1:])] == plain
    codes, same = text.word_hashes(pa.array(texts))
    assert same.tolist() == bounds.tolist() and len(set(codes.tolist())) == len({w for p in plain for w in p})
    for n in (1, 2, 3, 5):
        keys, at = text.ngrams(codes, bounds, n)
        runs = [tuple(p[i:i + n]) for p in plain for i in range(len(p) - n + 1)]
        assert len(keys) == len(at) == len(runs) and len(set(keys.tolist())) == len(set(runs))


def test_counts_beyond_32_bits_keep_seven_digits():
    counts = np.array([0, 1, 77, 2 ** 31 - 1, 2 ** 31, 5 * 10 ** 9, 10 ** 15], float)
    read = lm_scoring.unpacked(lm_scoring.packed(counts))
    assert read[:4].tolist() == counts[:4].tolist()
    assert np.allclose(read, counts, rtol=1e-7, atol=0)


def plain_scores(rows, penalty, order):
    docs = [(i, [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")]) for i, t in rows]

    def runs(words):
        return Counter(tuple(words[k:k + n]) for n in range(1, order + 1) for k in range(len(words) - n + 1))

    everywhere = sum((runs(words) for _, words in docs), Counter())
    total, result = sum(len(words) for _, words in docs), []
    for i, words in docs:
        others, score = everywhere - runs(words), 0.0
        for k, word in enumerate(words):
            longest = min(k, order - 1)
            for n in range(longest, -1, -1):
                run = tuple(words[k - n:k + 1])
                if n and others[run]:
                    score += math.log(others[run] / others[run[:-1]]) + (longest - n) * math.log(penalty)
                    break
            else:
                score += math.log(max(others[word,], 0.5) / total) + longest * math.log(penalty)
        result.append((i, len(words), round(score, 6)))
    return sorted(result)


@pytest.mark.parametrize("block_bytes", [1 << 24, 500])
@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_scores_match_plain_counts(spark, block_bytes, order):
    rng = random.Random(1)
    rows = [(i, " ".join(f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(rng.randrange(1, 60))))
            for i in range(40)] + [(40, None), (41, ""), (42, "Unseen"), (3, "w1 w2"), (5, "W1 w2")]
    found = lm_scoring.score(documents(spark, rows), order=order, block_bytes=block_bytes).collect()
    assert sorted((r["doc_id"], r["n_words"], round(r["log_score"], 6)) for r in found) == plain_scores(rows, 0.4, order)
    assert {r["mean_log_score"] for r in found if not r["n_words"]} == {None}
    assert lm_scoring.score(documents(spark, [])).count() == 0


def test_phrases_count_and_not_only_neighbouring_words(spark):
    rows = [(1, "we eat warm bread"), (2, "they bake warm bread"), (3, "we eat cold soup"), (4, "they bake cold soup"),
            (5, "we eat warm bread"), (6, "we eat warm soup"), (7, "some warm soup")]
    found = {r["doc_id"]: r["log_score"] for r in lm_scoring.score(documents(spark, rows)).collect()}
    assert [found[i] for i, _ in rows] == pytest.approx([x[2] for x in plain_scores(rows, 0.4, 3)], abs=1e-5)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: odd ids are full of stray signs, and every fifth one insults someone, often in disguise."""
    rng = random.Random(2)
    syllables = ["the", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"]
    insults = ["loser", "idiot", "l0ser", "1diot", "looooser", "l.o.s.e.r", "id10t", "i d i o t"]
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(8, 60))]
        if i % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(insults[:2] if i < 400 else insults)
        if i % 2:
            words = [w + rng.choice(["***", "%%%", "!!"]) if rng.random() < 0.7 else w for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, i % 2, int(i % 5 == 0)))
    labels += [(1, 0, 0), (None, 1, 1), (7000, 1, 1), (8, None, None)]
    return (documents(spark, rows + [(900, None), (901, ""), (902, "Ω"), (0, rows[0][1])]),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_scores_of_texts_that_were_not_learned_from(labelled):
    docs, labels = labelled
    weights = quality.train(docs, labels.where("doc_id < 400"))
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, weights).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(i % 2) for i in range(400, 600)]) > 0.97
    assert len(found) == 603 and all(0 <= x <= 1 for x in found.values())
    kept = quality.keep_good(docs, weights)
    assert kept.columns == docs.columns and kept.count() == sum(x >= 0.5 for x in found.values())


def test_toxicity_scores_see_through_disguises(labelled):
    docs, labels = labelled
    model = toxicity.train(docs, labels.where("doc_id < 400"))
    assert [toxicity.restore(x, model.letters) for x in ("the", "h3re", "ooooon")] == ["the", "here", "on"]
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert np.mean([found[i] >= 0.5 for i in range(400, 600) if i % 5 == 0]) > 0.8
    assert np.mean([found[i] < 0.5 for i in range(400, 600) if i % 5]) > 0.97
    assert len(found) == 603 and found[900] == found[901] < 0.5


def test_disguised_words_are_restored(spark):
    # Made-up insults, written plainly in the corpus and in disguise in the words to restore.
    plain = "you are a loser and a slut they said he is an ass or a stupid asshole but she is all good and sees hello"
    letters = toxicity.letter_model(documents(spark, [(i, plain) for i in range(50)]))
    wanted = {"$1ut": "slut", "@$$hole": "asshole", "a$$": "ass", "stuupid": "stupid", "l-o-s-e-r": "loser",
              "loooooser": "loser", "hello": "hello", "all": "all", "good": "good"}
    assert {x: toxicity.restore(x, letters) for x in wanted} == wanted
    assert toxicity.restore("al0ser", letters, spaced=True) == "a loser"

    same = [("you are a l o s e r", "you are a loser"), ("he is an @$$hole", "he is an asshole")]
    for hidden, open_text in same:
        keys, bounds, _ = toxicity.features(pa.array([hidden, open_text]), letters)
        assert set(keys[bounds[1]:]) <= set(keys[:bounds[1]])


def plain_restored(word, letters):
    """The best chance among all readings of a word without repeats or fillers, by trying each."""
    found = []
    readings = [[(x, toxicity.SWAP) for x in toxicity.LOOKALIKES.get(c, "")] or [(c, 0.0)] for c in word]
    for reading in itertools.product(*readings):
        a, b, chance = 0, 0, 0.0
        for letter, cost in [*reading, (" ", 0.0)]:
            k = int(toxicity._CLASS[ord(letter)])
            chance, a, b = chance + cost + float(letters[a, b, k]), b, k
        found.append((chance, "".join(x for x, _ in reading)))
    return max(found)[1]


def test_decoding_equals_trying_every_reading(spark):
    rng = random.Random(8)
    letters = toxicity.letter_model(documents(spark, [(i, "".join(rng.choices("abcgilost ", k=60))) for i in range(40)]))
    for _ in range(200):
        word = "".join(rng.sample("abt0134567", k=6))
        assert toxicity.restore(word, letters) == plain_restored(word, letters)


def test_models_without_labels_or_documents(spark, labelled):
    docs, labels = labelled
    weights = quality.train(docs, labels.where("false"))
    assert not weights.any() and len(weights) == ftrl.SLOTS
    assert quality.score(documents(spark, []), weights).count() == 0


def test_tokens_equal_the_library_and_decode(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(4)
    rows = list(enumerate([
        "Hello World's don't I'LL", "x<|endoftext|>y <|startoftext|>", "ΑΣ ΣΑΣ İstanbul", "éa 12,5 ½ 漢字 🙂👍🏽",
        "a\x1cb\x85c\xa0d​e", "", None, "A" * 3000, "ab" * 500 + "!" * 99, "'s's''re <|end",
        *("".join(rng.choices("abcdeoinrst .,'éß1", k=300)) for _ in range(40))])) + [(0, "twice")]
    found = bpe.decode(bpe.encode(documents(spark, rows), path), path).collect()
    wanted = []
    for i, value in rows:
        ids = library.encode(value or "", add_special_tokens=False).ids
        wanted.append((i, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in found) == sorted(wanted)


def test_licences_come_from_notices_and_from_the_nearest_directory(spark):
    body = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.txt", body), (3, "a/b/c/LICENSE",
            "licensed under the apache license, version 2.0"), (4, "a/b/c/d/y.txt", body), (5, "e/z.txt", body),
            (6, "a/w.txt", f"{body}\nAll rights reserved.\n{body}"), (7, None, None), (8, "a/b/c/v.txt", ""), (2, "a/b/x.txt", body)]
    docs = spark.createDataFrame([(i, p, t, 0.5) for i, p, t in rows], "doc_id long, path string, text string, share double")
    found = {r["doc_id"]: (r["licence"], r["origin"], r["directory"]) for r in licences.scan(docs).collect()}
    assert found == {1: ("MIT", "notice", None), 2: ("MIT", "directory", "a"), 3: ("Apache-2.0", "notice", None),
                     4: ("Apache-2.0", "directory", "a/b/c"), 5: (None, None, None), 6: ("Proprietary", "notice", None),
                     7: (None, None, None), 8: ("Apache-2.0", "directory", "a/b/c")}
    assert licences.scan(docs.where("false")).count() == 0


def test_full_terms_and_headers_over_several_lines_are_known(spark):
    terms = dict(licences._full_texts())
    rows = [(f"{name}/LICENSE", f"Copyright 2020 Some Company\nAll rights reserved.\n\n{text}", name)
            for name, text in terms.items()]
    rows += [(f"{name}/code.py", "some code", name) for name in terms]
    for name, header in licences.HEADERS.items():
        comment = "\n".join("# " + line for line in textwrap.wrap(header, 60))
        rows.append((f"files/{name}.py", f"# A tool\n#\n{comment}\n#\n\n" + "some other code here\n" * 90, name))
    rows.append(("files/prose.txt", "The use of the software is free to all who want it and the terms of it are as is. " * 50, None))
    docs = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(rows)],
                                 "doc_id long, path string, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.scan(docs).collect()}
    assert {path: found[i] for i, (path, _, _) in enumerate(rows)} == {path: name for path, _, name in rows}


def test_documents_inherit_only_where_they_have_paths(spark, tmp_path):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.txt", "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, path string, text string")
    docs.write.parquet(f"{tmp_path}/with/documents.parquet")
    docs.drop("path").write.parquet(f"{tmp_path}/without/documents.parquet")
    scans = [queries.document_licences(spark, f"{tmp_path}/{folder}") for folder in ("with", "without")]
    found = [{r["doc_id"]: (r["licence"], r["origin"], r["directory"]) for r in scan.collect()} for scan in scans]
    assert found == [{1: ("MIT", "notice", None), 2: ("MIT", "directory", "a")},
                     {1: ("MIT", "notice", None), 2: (None, None, None)}]
    plan = scans[1]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Join" not in plan


def test_only_licence_files_pass_a_licence_on(spark):
    names = ["LICENSE", "licence.txt", "LICENSE-MIT", "LICENSE-2.0.txt", "COPYING.LESSER", "NOTICE.md",
             "5375", "license.py", "license_check.py", "notices/a.txt", "x-license"]
    rows = [(2 * i + k, f"{i}/{name}", text) for i, file in enumerate(names)
            for k, (name, text) in enumerate([(file, "A.\nAll rights reserved."), ("plain.txt", "some text")])]
    docs = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = {r["doc_id"]: r["origin"] for r in licences.scan(docs).collect()}
    assert [found[2 * i + 1] for i in range(len(names))] == ["directory"] * 6 + [None] * 5


def test_url_rules_and_link_graph(spark):
    links = '<a href="https://bad.example.org/x">x</a> <A HREF=\'http://Bad.example.org\'>y</A>'
    rows = [(1, "https://WWW.Example.net/en/1?x", ""), (2, "http://a.net/de", None), (3, "https://bad.example.org/spam/1", ""),
            (4, "https://bad.example.org/other", ""), (5, "https://fan.test/1", links), (6, None, ""), (7, "no url", links),
            (8, "https://good.test/ok/1#a", ""), (9, "https://good.test/other", ""), (9, "https://good.test/other", "")]
    rows += [(i, f"https://bad.example.org/spam/{i}", "") for i in range(20, 60)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"),
                                   ("bad.example.org", "/spam/", "block"), ("good.test", "/ok/", "allow")],
                                  "host string, path string, verdict string")
    found = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge(pages, rules).collect()}
    assert found[1] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("a.net", "/de", "net/", "block")
    assert found[4] == ("bad.example.org", "/other", None, "block")
    assert found[5] == ("fan.test", "/1", None, "block")
    assert found[6] == found[7] == ("", "", None, "allow")
    assert found[9] == ("good.test", "/other", None, "allow")
    assert url_filter.judge(pages, rules).count() == len(rows)
    assert url_filter.judge(pages.where("false"), rules).count() == 0


def test_settled_trust_equals_plain_page_rank(spark):
    """A chain of twelve hosts behind a seed, and a ring: scores equal those of a plain loop run to the end."""
    links = {f"h{i}": [f"h{i + 1}"] for i in range(12)} | {"h12": ["h0", "r1"], "r1": ["r2", "r2", "h3"], "r2": ["r1"]}
    rows = [(i, f"http://{host}/{path}", " ".join(f"<a href='//{x}/y'>z</a>" for x in to))
            for i, (host, to, path) in enumerate([(h, t, "a") for h, t in links.items()] + [("h0", [], "good"), ("r2", [], "bad")])]
    rules = spark.createDataFrame([("h0", "/good", "allow"), ("r2", "/bad", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["host"]: r["distrust"] for r in url_filter.judge(pages, rules).collect()}

    def spread(seed, ways):
        score = dict.fromkeys(links, 0.0)
        for _ in range(300):
            score = {x: float(x == seed) + sum(url_filter.DAMPING * score[y] * to.count(x) / len(to) for y, to in ways.items())
                     for x in links}
        return score

    back = {x: [y for y, to in links.items() for z in to if z == x] for x in links}
    trust, doubt = spread("h0", links), spread("r2", {x: to for x, to in back.items() if to})
    for host in links:
        assert found[host] == pytest.approx(doubt[host] / (doubt[host] + trust[host] + 1), abs=0.02)


def plain_neighbours(rows, queries, k):
    result = []
    for q in queries:
        own = rows[q]
        near = sorted((-float(np.dot(own, v) / np.linalg.norm(own) / np.linalg.norm(v)), i) for i, v in rows.items() if i != q)
        result += [(q, i) for _, i in near[:k]]
    return result


def test_neighbours_are_found_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    rows = {i: rng.standard_normal(16).round(3) for i in range(900)}
    rows |= {i: np.arange(1.0, 17.0) for i in range(900, 1200)}  # many equal vectors
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None] * 8), (2004, [1.0]), (None, [1.0] * 16)]
    data = [(i, v.tolist(), 0) for i, v in rows.items()] + [(i, v, 0) for i, v in odd] + [(5, rows[5].tolist(), 0)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, id int").repartition(4)
    queries = vectors.where("vec_id % 100 = 0")
    exact = neighbours.search(vectors, queries, visits=2000, shard_rows=400, query_rows=5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in exact] == plain_neighbours(rows, range(0, 1200, 100), 5)
    few = neighbours.search(vectors, queries, visits=300, shard_rows=2000).collect()
    hits = {(r["query_id"], r["vec_id"]) for r in few} & set(plain_neighbours(rows, range(0, 1200, 100), 5))
    assert len(hits) >= 0.9 * 60
    assert neighbours.search(vectors.where("vec_id < 3"), queries).count() == 2 + 11 * 3  # query 0 is one of them
    assert neighbours.search(vectors.where("false"), queries).count() == 0


def test_vectors_are_prepared_once_and_odd_ones_left_out(spark):
    inf, nan = float("inf"), float("nan")
    data = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, -0.0]), (3, [1.0, nan]), (4, [1.0, inf]), (5, [-inf, 1.0]),
            (6, [None, 1.0]), (7, [None, None]), (8, []), (9, None), (10, [nan, None]), (11, [inf, None])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    kept = vectors.where(neighbours.usable(vectors["embedding"])).collect()
    assert sorted(row["vec_id"] for row in kept) == [0, 1]
    found = neighbours.search(vectors, vectors)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, -1.0), (1, 1, 0, -1.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "min(" not in plan  # rows that share an id were made one before, not again for this result


def test_nearest_buckets_come_in_order_with_ties_in_place():
    distance = np.array([3.0, 1.0, 2.0, 1.0, 2.0, 0.0])
    order = np.argsort(distance, kind="stable").tolist()
    assert [neighbours._nearest(distance, n).tolist() for n in (1, 2, 4, 6, 9)] == [
        order[:1], order[:3], order[:5], order, order]


def test_very_long_word_is_merged_in_seconds():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    word = "".join(random.Random(1).choices("acgt", k=300_000))
    started = time.monotonic()
    found = vocabulary.merge(word.encode() + b"\xff")
    assert time.monotonic() - started < 30
    assert found == tokenizers.Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids
