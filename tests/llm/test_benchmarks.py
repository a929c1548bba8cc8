"""Benchmark items in documents: copies, changed values, inconsistent values, clean text, odd rows."""

import random

import pytest

from wattframe.llm.benchmarks import Index, find_items, without_items

ITEM = ("A baker named Tom sells 12 loaves each day for 3.50 dollars, so Tom earns money. "
        "How much does the baker earn in 12 days if Anna buys 5 loaves?")
CHANGED = ("a baker named Bob sells 1,340 loaves each day for 7 euros; so Bob earns money: "
           "How much does the baker earn in 1,340 days if Lucy buys 9 loaves?")
MIXED = CHANGED.replace("in 1,340 days", "in 77 days")
WORDS = "green river slow over under stone bird tree light wind many small paths lead north".split()


def _padding(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_found_with_changed_values(spark):
    docs = {1: ITEM, 2: f"{_padding(1)} {ITEM} {_padding(2)}", 3: f"{_padding(3)}. {CHANGED}\n{_padding(4)}",
            4: _padding(5, 400), 5: " ".join(ITEM.split()[:9]) + " " + _padding(6), 6: None, 7: ""}
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in docs.items()] + [(2, ITEM, 1.0), (None, _padding(7), 1.0)],
                                 "doc_id long, text string, covered double")
    bench = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, None), (12, ""), (13, "one two"), (14, _padding(9, 30))],
                                  "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in find_items(docs, bench).collect())
    assert got == [(1, 10), (2, 10), (2, 10), (3, 10)]
    parts = sorted((r.doc_id, r.item_id) for r in find_items(docs, bench, most_bytes=100).collect())
    assert parts == got
    clean = without_items(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 4, 5, 6, 7]
    assert find_items(docs, bench.limit(0)).count() == 0 == find_items(docs.limit(0), bench).count()


def test_values_must_change_alike(spark):
    docs = spark.createDataFrame([(1, CHANGED), (2, MIXED)], "doc_id long, text string")
    bench = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    got = {r.doc_id: r.covered for r in find_items(docs, bench).collect()}
    assert got == {1: pytest.approx(1.0)}


def test_single_edits_and_merged_values_are_found(spark):
    texts = [ITEM.replace("in 12 days", "in 13 days"),  # one of two equal numbers
             ITEM.replace("12", "7").replace("buys 5", "buys 7"),  # two numbers become one
             ITEM.replace("so Tom", "so Jim").replace("named Tom", "named Bob")]  # copied but for two names
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    assert sorted(r.doc_id for r in find_items(docs, bench).collect()) == [0, 1, 2]


def test_short_items_match_as_a_whole(spark):
    docs = spark.createDataFrame([(1, f"x {_padding(1)} who wrote that old book {_padding(2)}"), (2, "who wrote that old")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote that old book?")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_items(docs, bench).collect()] == [(1, 1)]


def test_same_window_in_several_items():
    index = Index.of([1, 2], [ITEM, ITEM])
    hashes, items, _, _ = index.windows[8]
    assert len(hashes) == 2 * (len(index.values[0]) - 7) and set(items) == {0, 1}
