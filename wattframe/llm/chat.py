"""Reply trees as training conversations.

Messages point to the message they answer.  Every path from a root to a leaf is a possible
conversation; branches are ranked by the mean score of their messages, and the best ones are
written out with marks around every turn.  Paths are found by joining the messages with themselves,
doubling the distance to the ancestor each time, so a thread of n turns takes log2(n) joins.

Strings in roles or texts that look like a mark get a backslash after their first character, and
one more if they have some already; taking one away gives back the text.  A mask lists the
characters to learn from: the texts of the assistant, without marks.

A parent that does not exist, or null, makes a root.  Null roles, texts and scores count as empty
and 0.  Of rows with the same tree and message, one is used; rows without either, and messages
that answer each other in a circle, are on no path.  Ties go to the smallest leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.session import materialize

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
# What follows the first character of strings that chat templates use as marks.
_REST = (r"\|(?:start|text|end|im_start|im_end|start_header_id|end_header_id|eot_id|begin_of_text|end_of_text|endoftext|"
         r"system|user|assistant)\|>|/?s>|/?INST\]|</?SYS>>")
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", "$1$2$3")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the best branches of every tree: tree_id, leaf_id, message_id, depth, score (of the branch)."""
    nodes = messages.groupBy("tree_id", "message_id").agg(F.min(F.struct("parent_id", "score")).alias("m")).select(
        "tree_id", "message_id", "m.parent_id", F.coalesce("m.score", F.lit(0)).cast("double").alias("total"))
    exist = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("exists"))
    jump = materialize(nodes.join(exist, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("exists"), F.col("parent_id")).alias("up"), "total",
        F.lit(1).alias("depth")), "jumps")
    jumps, left, before = [jump], jump.where("up IS NOT NULL").count(), None
    leaves = nodes.select("tree_id", "message_id").join(
        jump.select("tree_id", F.col("up").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    while left and left != before:  # what no longer shrinks answers itself in a circle
        far = jump.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("far"),
                          F.col("total").alias("more"), F.col("depth").alias("steps"))
        moved = jump.where("up IS NOT NULL").join(far, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("far").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("steps")).alias("depth"))
        jump = materialize(moved.union(jump.where("up IS NULL")), "jumps")
        jumps.append(jump)
        before, left = left, jump.where("up IS NOT NULL").count()
    whole = jump.where("up IS NULL").select("tree_id", "message_id", "depth", (F.col("total") / F.col("depth")).alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id"))
    path = leaves.join(whole, ["tree_id", "message_id"]).withColumn("rank", rank).where(F.col("rank") <= branches).select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", "score")
    for jump in reversed(jumps[:-1]):
        above = path.join(jump.where("up IS NOT NULL").select("tree_id", "message_id", "up"), ["tree_id", "message_id"])
        path = materialize(path.union(above.select("tree_id", "leaf_id", "up", "score")), "paths")
    return path.join(whole.drop("score"), ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", "message_id", "depth", "score")


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of every tree as one marked text each.

    ``messages`` has tree_id, message_id, parent_id, role, text and score.  Returns tree_id, leaf_id,
    score, ``formatted`` and ``mask``: start (from 0) and length, in characters, of what to learn from.
    """
    texts = messages.groupBy("tree_id", "message_id").agg(F.min(F.struct("parent_id", "score", "role", "text")).alias("m"))
    turn = F.struct("depth", escape(F.coalesce("m.role", F.lit(""))).alias("role"), escape(F.coalesce("m.text", F.lit(""))).alias("text"))
    turns = best_paths(messages, branches).join(texts, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(
        F.first("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
    marks = len(START) + len(TEXT) + len(END)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<role:string,start:int,length:int>>").alias("spans"))
    spans = F.aggregate("turns", begin, lambda a, t: F.struct(
        (a["at"] + F.length(t["role"]) + F.length(t["text"]) + marks).alias("at"),
        F.concat(a["spans"], F.array(F.struct(
            t["role"].alias("role"), (a["at"] + F.length(t["role"]) + len(START) + len(TEXT)).alias("start"),
            F.length(t["text"]).alias("length")))).alias("spans")), lambda a: a["spans"])
    return turns.select(
        "tree_id", "leaf_id", "score",
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["role"] == ASSISTANT), lambda s: F.struct(s["start"], s["length"])).alias("mask"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|start\|>", -1), lambda part, k: k > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        skip = F.length(role) + len(TEXT)
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substring(part, skip + 1, F.length(part) - skip - len(END))).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation (conv_id, turn, role, text), and digest what its text and mask give back.

    Each turn answers the one before; rows of the same turn follow each other by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    messages = conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text").select(
        "*", (F.col("message_id") - 1).alias("parent_id"), F.lit(1.0).alias("score"))
    done = format_trees(materialize(messages, "messages")).withColumn("turns", read_turns(F.col("formatted")))
    learned = F.array_join(F.transform("mask", lambda m: unescape(F.substring(F.col("formatted"), m["start"] + 1, m["length"]))), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
