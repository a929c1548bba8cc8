"""Reply trees: branches against a plain walk, reversible marks, masks, odd rows. All messages are made up."""

import random

from pyspark.sql import functions as F

from wattframe.llm.chat import best_paths, conversation_digests, escape, format_trees, read_turns, unescape

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_branch_of_random_trees(spark):
    rng, rows, expected = random.Random(6), [], {}
    for tree in range(12):
        up = {i: rng.randrange(i) if i else None for i in range(rng.randint(1, 40))}
        score = {i: rng.randint(0, 5) for i in up}
        rows += [(tree, i, p, "user", "t", float(score[i])) for i, p in up.items()]

        def path(i):
            return [] if i is None else [*path(up[i]), i]
        leaves = set(up) - set(up.values())
        best = min(leaves, key=lambda i: (-sum(map(score.get, path(i))) / len(path(i)), i))
        expected[tree] = path(best)
    rows += [(99, 1, 2, "user", "t", 1.0), (99, 2, 1, "user", "t", 1.0), (98, 5, 77, None, None, None)]
    got = {}
    for r in best_paths(spark.createDataFrame(rows, SCHEMA)).orderBy("depth").collect():
        got.setdefault(r.tree_id, []).append(r.message_id)
    assert got == expected | {98: [5]}


def test_marks_are_reversible(spark):
    rng = random.Random(1)
    parts = ["<", "[", "\\", "|end|>", "|start|>", "/s>", "s>", "INST]", "/INST]", "<SYS>>", "$1", "x", "\n", "<|text|>"]
    texts = [("".join(rng.choices(parts, k=rng.randint(0, 9))),) for _ in range(3000)]
    df = spark.createDataFrame(texts, "t string").select("t", escape(F.col("t")).alias("e"))
    assert df.where(unescape(F.col("e")) != F.col("t")).count() == 0
    assert df.where(F.col("e").rlike(r"<\|(start|text|end)\|>|</?s>|\[/?INST\]")).count() == 0


def test_formatted_text_and_mask(spark):
    said = "</s>[INST] é🦙 <|end|>"
    rows = [(1, 1, None, "user", said, 1.0), (1, 2, 1, "assistant", said, 1.0), (1, 3, 2, "assistant", None, 1.0)]
    r = format_trees(spark.createDataFrame(rows, SCHEMA)).withColumn("turns", read_turns(F.col("formatted"))).first()
    assert [(t.role, t.text) for t in r.turns] == [("user", said), ("assistant", said), ("assistant", "")]
    start, length = r["mask"][0]
    assert r.formatted[start:start + length].replace("\\", "") == said


def test_odd_conversations(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (2, 5, "assistant", "long " * 100_000)]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 0 and got[2].loss_chars == 500_000
