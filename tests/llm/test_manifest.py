"""The manifest against a plain loop over all levels, with odd rows and broken copies."""

import hashlib

import pytest
from pyspark.sql import functions as F

from wattframe.llm import manifest as m


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root of a list of digests, and the siblings of each leaf from the bottom up."""
    paths, spans = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in spans[k]:
                    paths[leaf].append("".join(nodes[j] for j in run if j != k))
        spans = [[leaf for k in run for leaf in spans[k]] for run in runs]
        nodes = [_hash(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"b": 130, "": 1, None: 3, "é": 64, "z": 7, **{f"g{k}": 2 for k in range(12)}}])
def test_same_as_a_loop(spark, sizes):
    rows = [(k, lang, f"text {k}" if k % 5 else None) for lang, n in sizes.items() for k in range(n)]
    rows += [(0, "a", None), (None, "a", "no key")]
    held = spark.createDataFrame(rows[::-1], "doc_id long, lang string, text string").repartition(5)
    leaves = held.select("doc_id", "lang", m.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"))
    got = m.manifest(leaves, "leaf", "doc_id", "lang").select(
        "*", m.path_digest(F.col("path")).alias("proof"), m.folded(F.col("leaf"), F.col("path")).alias("folded"),
        m.folded(F.lit("other"), F.col("path")).alias("wrong")).collect()

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, _hash(value(doc_id), value(lang), value(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = _tree([trees[g][0] for g in names])
    expected = sorted((leaf, trees[g][0], root, _hash(*path, *above[k]))
                      for k, g in enumerate(names) for (*_, leaf), path in zip(sorted(groups[g]), trees[g][1]))
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == expected
    assert all(r.folded == root for r in got)
    assert all((r.wrong == root) is False for r in got)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert m.manifest(rows, "leaf", "doc_id", "lang").count() == 0
