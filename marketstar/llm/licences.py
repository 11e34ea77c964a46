"""Find the licence of every document: its own notice, or that of the nearest directory above it.

Each line of a text is compared with short notices, and each paragraph and the
whole text with the usual file headers and the full terms of the licences, by the
cosine of their TF-IDF vectors. Word weights come from the number of documents of the whole
corpus that hold a word, so "the" counts little and "Apache" much. A document
without a notice takes the licence of the nearest directory above it in which a
licence file states one: a file named LICENSE, COPYING or NOTICE that is mostly notice.
"""

from __future__ import annotations

from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm import text as words_of

#: Notices as they stand at the head of a file or in a licence file, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "BSD-3-Clause": "Licensed under the 3-Clause BSD License",
    "MPL-2.0": "Licensed under the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "Proprietary": "All rights reserved",
}

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
        "version.")
#: Paragraphs that usually head a file under a licence, by SPDX identifier.
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
           "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "GPL-3.0": _GNU.format("General Public License", "3"),
    "GPL-2.0": _GNU.format("General Public License", "2"),
    "LGPL-3.0": _GNU.format("Lesser General Public License", "3"),
    "LGPL-2.1": _GNU.format("Lesser General Public License", "2.1"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}

#: Least cosine of a notice, and least share of a licence file's words that are notice.
SIMILARITY, FILE_SHARE = 0.75, 0.5

#: Paths of licence files, such as LICENSE, LICENSE-MIT, COPYING.LESSER and NOTICE.txt.
FILE_NAME = (r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying|notice)(?:[-_][^/.]*(?:\.[0-9]+)*|\.(?:lesser|lib|mit|apache|bsd|gpl))?"
             r"(?:\.(?:txt|md|rst|html?))?$")

_CODES = np.arange(256)
_KINDS = (((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
          | (_CODES >= 128)).astype(np.uint8)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str | None = "path",
         templates: dict[str, str] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``id_column``, ``path``, ``licence``, ``similarity``, ``origin`` and ``directory`` of every document.

    ``origin`` is ``notice`` for a licence found in the text, ``directory`` for an
    inherited one, and null, like ``licence``, where there is none. ``directory``
    is the one inherited from. Paths use ``/``; a directory with several licence
    files has the licence of the best match, then the first by name. Of several
    matches in a text that of the whole text counts, then that of a paragraph, then
    that of a line; among equals the best, then the first.

    A null or empty text has no notice but can inherit. A null path inherits
    nothing, and without a ``path_column`` no directories are looked at. Repeated
    rows each get a row, and other columns are ignored.
    """
    path = F.lit(None).cast("string") if path_column is None else docs[path_column]
    plain = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"), path.alias("path"))
    terms = [*HEADERS.items(), *_full_texts()]
    short, long = pa.array(list(templates.values())), pa.array([text for _, text in terms])
    words = words_of.distinct(np.concatenate([words_of.token_hashes(x, _KINDS, fold_case=True)[0] for x in (short, long)]))
    weights = _weights(plain, words)
    notices, passages = _vectors(short, words, weights), _vectors(long, words, weights, damped=True)
    names = [*templates, *(name for name, _ in terms)]

    def matched(rows: DataFrame) -> DataFrame:
        found = rows.mapInArrow(_notices(names, words, weights, notices, passages, similarity),
                                "id long, path string, licence string, similarity double, share double")
        return found.withColumn("folder", _folder())

    if path_column is None:
        return matched(plain).select(
            F.col("id").alias(id_column), "path", "licence", "similarity",
            F.when(F.col("licence").isNotNull(), "notice").alias("origin"), F.lit(None).cast("string").alias("directory"))
    above = _nearest(plain.select(_folder().alias("folder")), matched(plain.where(F.col("path").rlike(FILE_NAME))))
    inherited = F.col("licence").isNull() & F.col("found").isNotNull()
    return (matched(plain).join(above, "folder", "left").select(
        F.col("id").alias(id_column), "path", F.coalesce("licence", "found.licence").alias("licence"), "similarity",
        F.when(F.col("licence").isNotNull(), "notice").when(inherited, "directory").alias("origin"),
        F.when(inherited, F.col("found.directory")).alias("directory")))


def _folder() -> Column:
    """The directory of a path; null for a null path."""
    return F.when(F.col("path").isNotNull(), F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1))


def _full_texts() -> list[tuple[str, str]]:
    """The terms of each licence with its SPDX identifier."""
    files = sorted(resources.files("marketstar.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


def _vectors(texts: pa.Array, words: np.ndarray, weights: np.ndarray, damped: bool = False) -> np.ndarray:
    """The TF-IDF vector of each template, of length 1."""
    at, owner, _ = _known_words(texts, words)
    matrix = np.zeros((len(texts), len(words)))
    np.add.at(matrix, (owner, at), 1)
    matrix = (_damp(matrix) if damped else matrix) * weights[:-1]
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _damp(times: np.ndarray) -> np.ndarray:
    """Counts that grow slowly, or the many "the" of a long text would outweigh its other words."""
    return np.where(times > 0, 1 + np.log(np.maximum(times, 1)), 0)


def _weights(plain: DataFrame, words: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each template word, and that of any other word as the last."""
    def count(batches):
        for batch in batches:
            for part in words_of.slices(batch, "text", 4 << 20):
                at, owner = _known_words(part["text"], words)[:2]
                held = np.unique(owner * len(words) + at) % len(words)
                found, times = np.unique(held, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": pa.array([*found.tolist(), -1], pa.int32()),
                                                  "n": pa.array([*times.tolist(), part.num_rows], pa.int64())})

    counted = plain.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    held = {row["word"]: row["n"] for row in counted.collect()}  # at most one row for each template word
    total = held.pop(-1, 0)
    return np.log((total + 1) / (np.array([*(held.get(i, 0) for i in range(len(words))), 0]) + 1)) + 1


def _known_words(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The template words in the texts: which word, in which text, and each text's number of words."""
    codes, bounds = words_of.token_hashes(texts, _KINDS, fold_case=True)
    at = words_of.places(codes, words)
    hit = np.flatnonzero(at >= 0)
    return at[hit], np.searchsorted(bounds, hit, side="right") - 1, np.diff(bounds)


def _matches(at: np.ndarray, unit: np.ndarray, sizes: np.ndarray, weights: np.ndarray, matrix: np.ndarray,
             damped: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The best template of each unit (a line, paragraph or text) and its cosine.

    Words that no template holds count once each.
    """
    known = matrix.any(0)[at]
    held, times = np.unique(unit[known] * matrix.shape[1] + at[known], return_counts=True)
    unit_of, word = np.divmod(held, matrix.shape[1])
    others = sizes - np.bincount(unit_of, times, len(sizes))
    values = (_damp(times) if damped else times) * weights[word]
    length = np.sqrt(np.bincount(unit_of, values ** 2, len(sizes)) + others * weights[-1] ** 2)
    best, most = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
    for i, template in enumerate(matrix):
        cosine = np.bincount(unit_of, values * template[word], len(sizes)) / np.maximum(length, 1e-12)
        best[cosine > most] = i
        most = np.maximum(most, cosine)
    return best, most


def _notices(names: list[str], words: np.ndarray, weights: np.ndarray, notices: np.ndarray, passages: np.ndarray,
             similarity: float):
    """The best match of each text, its cosine, and the share of the text's words that stand in matches."""
    def run(batches):
        for batch in batches:
            for part in words_of.slices(batch, "text", 4 << 20):
                lines = pc.split_pattern_regex(pc.fill_null(part["text"], ""), r"\r\n|[\n\r\v\f]")
                owner = pc.list_parent_indices(lines).to_numpy()
                at, line, sizes = _known_words(lines.flatten(), words)
                starts = np.ones(len(owner), bool)  # lines without words part paragraphs
                starts[1:] = (owner[1:] != owner[:-1]) | (sizes[1:] == 0) | (sizes[:-1] == 0)
                found = []
                covered = np.zeros(len(owner), bool)
                for level, (unit_of, matrix, first_name) in enumerate([
                        (owner, passages, len(notices)), (np.cumsum(starts) - 1, passages, len(notices)),
                        (np.arange(len(owner)), notices, 0)]):
                    total = np.bincount(unit_of, sizes)
                    best, value = _matches(at, unit_of[line], total, weights, matrix, damped=matrix is passages)
                    good = np.flatnonzero(value >= similarity)
                    covered |= (value >= similarity)[unit_of]
                    text = owner[np.searchsorted(unit_of, good)]
                    found.append(np.stack([text, np.full(len(good), level), -value[good], good, best[good] + first_name]))
                found = np.concatenate(found, 1)
                found = found[:, np.lexsort(found[3::-1])]
                texts, first = np.unique(found[0].astype(np.int64), return_index=True)
                licence, cosine = np.full(part.num_rows, None, object), np.full(part.num_rows, np.nan)
                licence[texts] = [names[int(i)] for i in found[4, first]]
                cosine[texts] = -found[2, first]
                notice = np.bincount(owner, sizes * covered, part.num_rows)
                total = np.bincount(owner, sizes, part.num_rows)
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"], "path": part["path"], "licence": pa.array(licence, pa.string()),
                    "similarity": pa.array(cosine, mask=np.isnan(cosine)), "share": notice / np.maximum(total, 1)})
    return run


def _nearest(folders: DataFrame, licence_files: DataFrame) -> DataFrame:
    """For each folder the licence of the nearest directory that states one, itself included."""
    stated = (licence_files.where(F.col("share") >= FILE_SHARE)
              .groupBy(F.col("folder").alias("directory"))
              .agg(F.min(F.struct(-F.col("similarity"), F.col("path"), F.col("licence"))).alias("best"))
              .select("directory", F.col("best.licence").alias("licence")))
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda i: F.array_join(F.slice(names, 1, i), "/"))
    return (folders.where("folder is not null").distinct()
            .select("folder", F.explode(F.array_distinct(above)).alias("directory"))
            .join(stated, "directory")
            .groupBy("folder").agg(F.max_by(F.struct("directory", "licence"), F.length("directory")).alias("found")))
