"""Logistic regression over hashed sparse features, trained by follow-the-regularised-leader.

Training reads a bounded sample of labelled texts, so one task can fit the model
whatever the size of the corpus. The model is one weight for each of a fixed
number of feature slots: a few megabytes that every task can hold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm import text as words_of

#: At most this many labelled texts train a model.
SAMPLE_ROWS = 12_000

#: Feature slots, a power of two.
SLOTS = 1 << 18


@dataclass(frozen=True)
class Settings:
    """Learning rate, its offset, the two penalties and the passes over the sample."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    passes: int = 2


def sample(labels: DataFrame, id_column: str, label_column: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids, ``id`` and ``label`` 0 or 1, the same ones on every run.

    Ids with a null or two different labels are left out. The choice follows a
    hash of the id, so it is even over the corpus.
    """
    known = (labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label"))
             .where("id is not null and label in (0, 1)")
             .groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
             .where("label = most").drop("most"))
    return known.orderBy(F.xxhash64("id"), "id").limit(rows)


def fit(docs: DataFrame, labelled: DataFrame, features: Callable, settings: Settings = Settings(),
        slots: int = SLOTS) -> np.ndarray:
    """Weights learned from the texts of ``docs`` (``id``, ``text``) whose id is in ``labelled``.

    ``features(texts)`` gives the feature hashes of an Arrow array of texts, the
    bounds of each text's hashes and a value for each. Every other column is
    ignored. Without labelled texts all weights are zero and every score is 0.5.
    """
    def extract(batches):
        for batch in (part for whole in batches for part in words_of.slices(whole, "text", 4 << 20)):
            keys, bounds, values = features(batch["text"])
            cells = [_merged(keys[a:b], values[a:b], slots) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "label": batch["label"],
                "slots": pa.array([x.tobytes() for x, _ in cells], pa.binary()),
                "values": pa.array([x.tobytes() for _, x in cells], pa.binary()),
            })

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("slots", "ascending")])
        table = table.take(np.random.default_rng(7).permutation(table.num_rows))
        examples = [(np.frombuffer(s, np.int32), np.frombuffer(v, np.float32), y)
                    for s, v, y in zip(table["slots"].to_pylist(), table["values"].to_pylist(),
                                       table["label"].to_pylist())]
        return pa.table({"weights": pa.array([learn(examples, settings, slots).tobytes()], pa.binary())})

    # The sample is bounded by its row count, so it can be sent to every task.
    chosen = docs.join(F.broadcast(labelled), "id").select("id", "label", "text")
    rows = chosen.mapInArrow(extract, "id long, label int, slots binary, values binary")
    found = rows.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(train, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros(slots, np.float32)


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]], settings: Settings, slots: int) -> np.ndarray:
    """One weight for each slot from (slots, values, label) examples, the per-coordinate update in order."""
    z, n = np.zeros(slots), np.zeros(slots)
    for _ in range(settings.passes):
        for at, value, label in examples:
            weight = _weights(z[at], n[at], settings)
            error = _chance(weight @ value) - label
            gradient = error * value
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - step * weight
            n[at] += gradient ** 2
    return _weights(z, n, settings).astype(np.float32)


def chances(weights: np.ndarray, keys: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text: a sparse dot product and the logistic function."""
    products = weights[slot(keys, len(weights))] * values
    sums = np.concatenate([[0.0], np.cumsum(products, dtype=np.float64)])
    return _chance(sums[bounds[1:]] - sums[bounds[:-1]])


def slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return (keys & np.uint64(slots - 1)).astype(np.int32)


def _merged(keys: np.ndarray, values: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    at, which = np.unique(slot(keys, slots), return_inverse=True)
    return at.astype(np.int32), np.bincount(which, values, len(at)).astype(np.float32)


def _weights(z: np.ndarray, n: np.ndarray, settings: Settings) -> np.ndarray:
    pull = np.sign(z) * settings.l1 - z
    return np.where(np.abs(z) <= settings.l1, 0.0,
                    pull / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2))


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
