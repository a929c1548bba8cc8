"""Prepares a document corpus for training a language model, stage by stage.

Toxic documents go, one document of each class of near copies stays, documents with benchmark items
go, secrets are blanked out, and the rest is encoded into pieces.  Every stage is written as Parquet
and read again by the next, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattframe.llm import benchmarks, near_copies, pieces, secrets, toxicity
from wattframe.llm.learning import held_out
from wattframe.session import materialize
from wattframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled rows does not find toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return toxicity.without_label(docs, toxicity.fit(docs, labels, "toxic"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every class of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmarks.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a marker."""
    return secrets.redact(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the piece numbers of their texts."""
    return pieces.encode(docs, pieces.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
