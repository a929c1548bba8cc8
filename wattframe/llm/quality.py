"""Quality scores from compression: which of two dictionaries makes a text smaller.

One zstandard dictionary is trained on texts labelled good, one on texts labelled bad.  Every
whole text is compressed with both, block by block so that the dictionaries keep their influence
in long texts.  The difference of the two sizes, divided by their sum, is turned into a
probability by a logistic curve; the curve also sees how far the text shrinks at all, as text that
repeats itself shrinks to nothing with either dictionary.

Null and empty texts compress to nothing: both measures are zero and the curve gives their score.
Rows whose label is null are not learned from.  If one of the classes has no labelled text, every
score is the share of good labels (0.5 without any label).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.learning import held_out, logistic_fit, sigmoid
from wattframe.llm.words import map_slices
from wattframe.sources.tables import read_table

LEVEL = 3
BLOCK_BYTES = 4096
SAMPLE_BYTES = 1024  # length of the pieces that dictionaries are trained on


@dataclass
class Model:
    """Dictionaries (empty when a class has no text) and the logistic curve over the measures."""

    good: bytes
    bad: bytes
    curve: np.ndarray


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _measures(difference: np.ndarray, shrink: np.ndarray) -> np.ndarray:
    return np.column_stack([difference * 10, shrink, shrink ** 2])


def measure(documents: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """Add ``difference`` (above 0: closer to good text) and ``shrink`` (log of size before / after)."""
    keep = [c for c in documents.columns if c != "text"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")

    def run(part: pa.RecordBatch) -> dict:
        tools = _compressor(good), _compressor(bad)
        sizes = np.zeros((part.num_rows, 3))
        for r, text in enumerate(pc.fill_null(part.column("text").cast(pa.large_binary()), b"").to_pylist()):
            for at in range(0, len(text), BLOCK_BYTES):
                block = text[at:at + BLOCK_BYTES]
                sizes[r] += len(tools[0].compress(block)), len(tools[1].compress(block)), len(block)
        total = np.maximum(sizes[:, 0] + sizes[:, 1], 1)
        return {c: part.column(c) for c in keep} | {
            "difference": pa.array((sizes[:, 1] - sizes[:, 0]) / total),
            "shrink": pa.array(np.log(np.maximum(sizes[:, 2], 1) * 2 / np.maximum(total, 2)))}

    return map_slices(documents, "text", f"{kinds}, difference double, shrink double", run)


def _dictionary(texts: DataFrame, size: int, pieces: int) -> bytes:
    """Train a dictionary in one task on at most ``pieces`` short pieces spread over the texts."""
    def cut(part: pa.RecordBatch) -> dict:
        out = [t[at:at + SAMPLE_BYTES] for t in part.column("text").cast(pa.large_binary()).to_pylist()
               for at in range(0, len(t), SAMPLE_BYTES)]
        return {"piece": pa.array(out, pa.binary())}

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [p for b in batches for p in b.column(0).to_pylist()]
        try:
            data = zstandard.train_dictionary(size, got).as_bytes()
        except zstandard.ZstdError:  # too little text to find common strings: use the text itself
            data = b"".join(got)[-size:]
        yield pa.RecordBatch.from_pydict({"data": pa.array([data], pa.binary())})

    cuts = map_slices(texts.where("text IS NOT NULL AND text <> ''").select("text"), "text", "piece binary", cut)
    few = cuts.orderBy(F.xxhash64("piece")).limit(pieces)
    got = few.repartition(1).mapInArrow(train, "data binary").first()
    return bytes(got.data) if got else b""


def fit(documents: DataFrame, labels: DataFrame, label: str, *, max_examples: int = 2_000,
        dictionary_bytes: int = 112_640, max_pieces: int = 4_000) -> Model:
    """Learn ``label`` (1 good, 0 bad) of ``labels`` (doc_id, label) from the texts of ``documents``.

    At most ``max_examples`` rows of each class feed the dictionaries, and at most four times as
    many other labelled rows, in their natural mix, fit the curve; rows are chosen by a hash of
    their id.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("double").alias("target"))
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(2)) == 0
    texts = documents.select("doc_id", "text")

    def of(rows: DataFrame, most: int) -> DataFrame:
        return texts.join(F.broadcast(rows.orderBy(*order).limit(most)), "doc_id")

    good, bad = (_dictionary(of(known.where(~for_curve & (F.col("target") == y)), max_examples),
                             dictionary_bytes, max_pieces) for y in (1, 0))
    if not good or not bad:
        share = known.agg(F.avg("target")).first()[0]
        share = 0.5 if share is None else min(max(share, 1e-6), 1 - 1e-6)
        return Model(good, bad, np.array([np.log(share / (1 - share)), 0, 0, 0]))
    seen = measure(of(known.where(for_curve), 4 * max_examples), good, bad).toPandas()
    x = _measures(seen.difference.to_numpy(), seen.shrink.to_numpy())
    return Model(good, bad, logistic_fit(x, seen.target.to_numpy()))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Probability that a text is good, for every row of ``documents``: doc_id, score."""
    rows = documents.select("doc_id", "text")
    w = [float(v) for v in model.curve]
    if not model.good or not model.bad:
        return rows.select("doc_id", F.lit(float(sigmoid(np.array(w[0])))).alias("score"))
    d, s = F.col("difference") * 10, F.col("shrink")
    logit = F.lit(w[0]) + d * w[1] + s * w[2] + s * s * w[3]
    return measure(rows, model.good, model.bad).select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model learned from the labelled rows not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents, read_table(spark, data_dir, "labels").where(~held_out()), "quality")
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
