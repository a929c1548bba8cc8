"""Removal of repeated passages against counting every window."""

import random
from collections import Counter

from wattframe.llm.repeats import WINDOW, without_repeats


def test_same_as_counting_every_window(spark):
    rng = random.Random(9)

    def words(n):
        return [f"w{rng.randrange(5000)}é" for _ in range(n)]
    passages = [words(n) for n in (34, 35, 36, 52, 60, 120)]
    texts = {}
    for i in range(150):
        parts = words(rng.randint(0, 90))
        for _ in range(rng.randint(0, 3)):
            parts += rng.choice(passages) + words(rng.randint(0, 40))
        texts[i] = rng.choice([" ", "\n", " \t "]).join(parts)
    texts |= {200: "same " * 80, 201: None, 202: "", 203: texts[3], 204: "a b\x1cc " + texts[4]}
    count, split = Counter(), {i: (t or "").encode().split() for i, t in texts.items()}
    for w in split.values():
        count.update(tuple(w[k:k + WINDOW]) for k in range(len(w) - WINDOW + 1))
    expected = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - WINDOW + 1) if count[tuple(w[k:k + WINDOW])] > 1 for j in range(WINDOW)}
        expected[i] = len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, windows int")
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(docs).collect()} == expected
    assert without_repeats(docs.limit(0)).count() == 0


def test_rows_with_missing_or_repeated_numbers(spark):
    passage = " ".join(f"w{k}" for k in range(WINDOW))
    long, other = "a b c " + passage, " ".join(f"v{k}" for k in range(90)) + " " + passage
    rows = [(1, long), (1, other), (1, "short"), (None, passage + " end"), (None, None), (2, "x " + " ".join("abcdefghij" * 4)),
            (2, "x " + " ".join("abcdefghij" * 4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.n_words, r.n_removed, r.kept[:5]) for r in without_repeats(docs).collect())
    assert found == sorted([(38, 35, "a b c"), (125, 35, "v0 v1"), (1, 0, "short"), (36, 35, "end"), (0, 0, ""),
                            (41, 41, ""), (41, 41, "")])
