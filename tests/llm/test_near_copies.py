"""Near copies against pairwise comparison, components against a plain search, odd rows."""

import random

import numpy as np
import pyarrow as pa

from wattframe.llm import near_copies
from wattframe.llm.components import components
from wattframe.llm.near_copies import near_copy_classes, shingles, similarity, without_near_copies
from wattframe.llm.words import split_words


def _plain_components(links):
    to = {}

    def root(x):
        while to.setdefault(x, x) != x:
            x = to[x]
        return x
    for a, b in links:
        a, b = root(a), root(b)
        to[max(a, b)] = min(a, b)
    return {x: root(x) for x in to}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 200), (7, 7)]
    links += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    rng.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: c for x, c in _plain_components([x for x in links if x[0] != x[1]]).items() if x != c}


def _similar(a, b):
    (ha, fa), (hb, fb) = (shingles(split_words(pa.array([t]))) for t in (a, b))
    return similarity(ha, hb)


def test_similarity_counts_matches_in_order():
    words = [f"w{i}" for i in range(104)]
    a = " ".join(words)
    assert _similar(a, a) == 1
    assert np.isclose(_similar(a, " ".join(words[:50] + ["x"] + words[51:])), 95 / 105)
    assert np.isclose(_similar(a, " ".join(words[2:])), 98 / 100)
    assert _similar(a, " ".join(words[50:] + words[:50])) < 0.8
    assert _similar("a b " * 30, "a b " * 30) == 1


def test_classes_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(40):
        words = [f"t{rng.randrange(3000)}" for _ in range(rng.choice([60, 150, 400]))]
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            for _ in range(rng.randint(0, len(words) // 70)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    links = [(i, j) for i, a in rows for j, b in rows if j < i and _similar(a, b) >= 0.8]
    expected = {i: i for i, _ in rows} | _plain_components(links)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()} == expected


def _edited(rng, words, edits, choice=10 ** 9):
    """``words`` with single words changed at ``edits`` places, each to one of ``choice`` other words."""
    step = len(words) // edits
    at = {k * step + rng.randrange(step - 5) for k in range(edits)}
    return [f"e{rng.randrange(choice)}" if k in at else w for k, w in enumerate(words)]


def test_many_edits_of_one_original_are_one_class(spark):
    rng = random.Random(6)
    original = [f"t{rng.randrange(3000)}" for _ in range(300)]
    edits = [_edited(rng, original, 6) for _ in range(400)]
    further = [_edited(rng, words, 6) for words in edits[:40]]  # like their edit, not like the original
    texts = [" ".join(words) for words in [*edits, original, *further]]
    assert _similar(texts[0], texts[400]) > 0.8 > 0.7 > _similar(texts[0], texts[1])
    assert _similar(texts[401], texts[400]) < 0.7 < 0.8 < _similar(texts[401], texts[0])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_copy_classes(docs).collect()} == {0}


def test_few_pairs_of_edits_that_only_share_their_original_are_compared(spark, monkeypatch):
    rng = random.Random(8)
    original = [f"t{rng.randrange(3000)}" for _ in range(150)]
    edits = [_edited(rng, original, 6, choice=3) for _ in range(300)]  # edits recur in other texts
    again = [words[:-1] + ["end"] for words in edits[:20]]  # near copies of one edit each
    texts = [" ".join(words) for words in edits + again]
    assert _similar(texts[0], texts[300]) > 0.8 > 0.7 > _similar(texts[0], texts[1])
    compared = []

    def counted(pairs, documents):
        compared.append(pairs.count())
        return verified(pairs, documents)

    verified = near_copies._verified
    monkeypatch.setattr(near_copies, "_verified", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.union(docs.where("doc_id % 10 = 0"))  # some rows are there twice
    found = {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()}
    assert found == {i: i % 300 for i in range(320)}
    assert sum(compared) < 0.2 * len(texts) ** 2 / 2  # all pairs: half the square


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "one  two"), (6, "one three"), (None, "one two"),
            (7, "long " * 200_000), (7, "long " * 200_000), (8, "x " * 3)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, class_id int")
    got = {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 6, 7, 7, 8]
    assert near_copy_classes(docs.limit(0)).count() == 0
