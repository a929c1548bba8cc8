"""Toxicity scores: sparse logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: every coordinate has a learning rate of its own, and an
L1 penalty keeps most weights at exactly zero, so what is left is small enough to send to every
task.  Features of a text are its distinct words, word beginnings, word pairs and pairs that skip
one word, hashed into a fixed number of slots.  Fitting reads a bounded sample of the labelled
rows; scoring reads every whole text.

Null and empty texts have no features and get the score of the intercept.  Rows whose label is
null are not learned from.  Repeated rows are scored each.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.learning import held_out, sigmoid
from wattframe.llm.words import SPACES, map_slices, mix, split_words
from wattframe.sources.tables import read_table

SLOTS_LOG2 = 20
STEM_BYTES = 5
SEPARATORS = SPACES.copy()
SEPARATORS[[ord(c) for c in string.punctuation]] = True


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, slot) pairs of a slice of texts, sorted by row."""
    w = split_words(pc.utf8_lower(texts), SEPARATORS)
    h, rows = w.hashes, w.rows()
    stems = w.beginnings(STEM_BYTES)
    found = [(rows, h), (rows, stems ^ np.uint64(1))]
    for gap in (1, 2):
        at = np.flatnonzero(rows[gap:] == rows[:-gap]) if len(rows) > gap else np.zeros(0, np.int64)
        found.append((rows[at], mix(h[at] * np.uint64(3) + h[at + gap] + np.uint64(gap))))
    keys = np.concatenate([(r.astype(np.uint64) << np.uint64(SLOTS_LOG2)) | (x >> np.uint64(64 - SLOTS_LOG2))
                           for r, x in found])
    keys = np.unique(keys)
    return ((keys >> np.uint64(SLOTS_LOG2)).astype(np.int64),
            (keys & np.uint64((1 << SLOTS_LOG2) - 1)).astype(np.int32))


class Ftrl:
    """FTRL-proximal state: ``z`` holds adjusted gradient sums, ``n`` squared gradient sums."""

    def __init__(self, alpha: float, beta: float, l1: float, l2: float):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << SLOTS_LOG2) + 1)  # the last slot is the intercept
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == len(self.z) - 1, 0.0, self.l1), 0.0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, slots: np.ndarray, label: float) -> None:
        at = np.append(slots, len(self.z) - 1)
        w = self.weights(at)
        g = sigmoid(w.sum()) - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


@dataclass
class Model:
    """Non-zero weights by slot, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def fit(documents: DataFrame, labels: DataFrame, label: str, *, max_examples: int = 20_000, epochs: int = 2,
        alpha: float = 0.3, beta: float = 1.0, l1: float = 2.0, l2: float = 1.0) -> Model:
    """Learn ``label`` (0 or 1) of ``labels`` (doc_id, label) from the texts of ``documents``.

    At most ``max_examples`` labelled rows are used, chosen by a hash of their id; only their
    feature slots travel to the task that fits.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("target"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def encode(part: pa.RecordBatch) -> dict:
        row, slot = features(part.column("text"))
        cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
        return {"doc_id": part.column("doc_id"), "target": part.column("target"),
                "slots": pa.array([slot[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())}

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(i, y, s) for b in batches for i, y, s in zip(*(c.to_pylist() for c in b.columns))]
        order = mix(np.array([i for i, _, _ in examples], np.int64).view(np.uint64))
        model = Ftrl(alpha, beta, l1, l2)
        for _ in range(epochs):
            for k in np.argsort(order, kind="stable"):
                model.learn(np.frombuffer(examples[k][2], np.int32), examples[k][1])
        w = model.weights(np.arange(len(model.z)))
        at = np.flatnonzero(w[:-1])
        yield pa.RecordBatch.from_pydict({"slots": pa.array([at.astype(np.int32).tobytes()], pa.binary()),
                                          "weights": pa.array([w[at].tobytes()], pa.binary()),
                                          "intercept": pa.array([w[-1]])})

    encoded = map_slices(rows, "text", "doc_id long, target double, slots binary", encode)
    got = encoded.repartition(1).mapInArrow(train, "slots binary, weights binary, intercept double").first()
    return Model(np.frombuffer(got.slots, np.int32), np.frombuffer(got.weights, np.float64), got.intercept)


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    dense = np.zeros(1 << SLOTS_LOG2)
    dense[model.slots] = model.weights
    row, slot = features(texts)
    return sigmoid(np.bincount(row, dense[slot], len(texts)) + model.intercept)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Probability of the label for every row of ``documents``: doc_id, score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(part: pa.RecordBatch) -> dict:
        return {"doc_id": part.column("doc_id"), "score": pa.array(_scores(part.column("text"), shared.value))}

    return map_slices(documents.select("doc_id", "text"), "text", "doc_id long, score double", run)


def without_label(documents: DataFrame, model: Model, most: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``most``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.filter(pa.array(_scores(part.column("text"), shared.value) < most))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return map_slices(documents, "text", schema, run)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labelled rows not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents, read_table(spark, data_dir, "labels").where(~held_out()), "toxic")
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
