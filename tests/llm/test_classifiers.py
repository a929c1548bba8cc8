"""Toxicity and quality scores: held-out accuracy on made-up texts, and odd rows."""

import random

import numpy as np
import pytest

from wattframe.llm import quality, toxicity
from wattframe.llm.learning import held_out

CALM = "the river runs past quiet fields while farmers carry warm bread home before evening comes again".split()
RUDE = ["grumblefink", "snotwaddle", "blorgface"]  # made-up insults


def _texts(make, n):
    rng = random.Random(5)
    return [(i, *make(rng, i)) for i in range(n)]


@pytest.fixture(scope="module")
def insults(spark):
    def make(rng, i):
        words = rng.choices(CALM, k=rng.randint(20, 60))
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        return " ".join(words), int(i % 4 == 0)
    return _texts(make, 600)


def test_toxicity_finds_held_out_insults(spark, insults):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in insults], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in insults], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.where(~held_out()), "toxic")
    assert 0 < len(model.slots) < 2000  # the L1 penalty leaves few weights
    got = toxicity.score(docs, model).where(held_out()).join(labels, "doc_id").collect()
    assert len(got) > 60
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in got]) > 0.95


def test_quality_separates_held_out_junk(spark):
    def make(rng, i):
        words = rng.choices(CALM, k=rng.randint(30, 80))
        return (" ".join(w.upper() + "!!" for w in words), 0) if i % 3 == 0 else (" ".join(words), 1)
    rows = _texts(make, 500)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    model = quality.fit(docs, labels.where(~held_out()), "quality")
    got = quality.score(docs, model).where(held_out()).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in got]) > 0.95


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows_get_a_score_each(spark, insults, module, label):
    docs = spark.createDataFrame([(i, t) for i, t, _ in insults[:200]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in insults[:200]] + [(7, None)], f"doc_id long, {label} int")
    model = module.fit(docs, labels, label)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "é" * 3_000_000), (None, "a b"), (5, "a"), (5, "a")],
                                "doc_id long, text string")
    got = module.score(odd, model).collect()
    assert len(got) == 7 and all(0 <= r.score <= 1 for r in got)
    assert module.score(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality, "quality")])
def test_no_labels_give_an_even_score(spark, module, label):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = module.fit(docs, spark.createDataFrame([], f"doc_id long, {label} int"), label)
    assert module.score(docs, model).first().score == pytest.approx(0.5)
