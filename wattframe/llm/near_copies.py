"""Near copies of documents by order MinHash, with banded alignment of the candidates.

Texts are sequences of five-word shingles, each labelled with its occurrence number.  Each of
several hash functions picks the shingles with the smallest values and joins them in the order of
the text; texts that agree on such a key share wording and order, and are candidates.

Candidates are compared until each pair is in one class or ruled out.  First every text is compared
with the centre of each group of texts that have two keys in common.  The centre is the text whose
keys are the most common ones: the original of many edited copies, which resemble it more than one
another.  What a centre has joined needs no comparison among itself.  Texts of groups that still hold
several classes are then grouped anew, by the rare shingles of which near copies must share one.
Large groups get new centres, many at once, and when few pairs are left, all of them are compared.

Two texts are near copies if the shingles that match in order, within the band that the similarity
allows, are at least 0.8 of all their shingles.  Classes are the connected components of near copies.

Texts of fewer than five words are one shingle; null, empty and blank texts are copies of each
other.  Rows with one ``doc_id`` count as one document; rows without ``doc_id`` are in no class.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.components import components
from wattframe.llm.words import Words, _spans_hash, map_slices, mix, split_words
from wattframe.session import materialize
from wattframe.sources.tables import read_table

SHINGLE = 5
KEYS = 16  # hash functions
PICKED = 3  # shingles picked by each
SIMILAR = 0.8
PART = 256  # texts that a centre is compared with in one task, about
CENTRES = 64  # texts of a group that all others are compared with at once
EACH = 8  # open pairs for each text, groups counted apart, at which all are compared
SLACK = 1e-6  # rounding of lengths
_PLACE = np.uint64((1 << 26) - 1)  # low bits of a value: place of the shingle in its text
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingle hashes of all texts, and the first shingle of every row."""
    sizes = np.diff(w.first)
    counts = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    rows = np.repeat(np.arange(len(sizes)), counts)
    starts = w.first[rows] + np.arange(len(rows)) - first[rows]
    hashes = _spans_hash(w.hashes, starts, np.minimum(starts + SHINGLE, w.first[rows + 1]))
    own = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = np.concatenate([[False], own[order][1:] == own[order][:-1]]) if len(own) else np.zeros(0, bool)
    run = np.arange(len(own))
    label = run - np.maximum.accumulate(np.where(same, 0, run))
    hashes[order[same]] = mix(hashes[order[same]] + label[same].astype(np.uint64))
    return hashes, first


def order_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Order MinHash keys, one row for every text and one column for every hash function."""
    keys = np.zeros((len(first) - 1, KEYS), np.uint64)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return keys
    begins = first[filled]
    place = (np.arange(len(hashes)) - np.repeat(begins, np.diff(first)[filled])).astype(np.uint64) & _PLACE
    for k in range(KEYS):
        values = (mix(hashes + np.uint64(k + 1)) & ~_PLACE) | place
        picked = np.full((len(filled), PICKED), _LAST)
        for j in range(PICKED):
            least = np.minimum.reduceat(values, begins)
            picked[:, j] = np.where(least == _LAST, _LAST, least & _PLACE)
            there = np.flatnonzero(least != _LAST)
            values[begins[there] + (least[there] & _PLACE).astype(np.int64)] = _LAST
        picked.sort(axis=1)
        key = np.full(len(filled), k, np.uint64)
        for j in range(PICKED):
            at = begins + np.where(picked[:, j] == _LAST, 0, picked[:, j]).astype(np.int64)
            key = mix(key * np.uint64(3) + np.where(picked[:, j] == _LAST, np.uint64(0), hashes[at]))
        keys[filled, k] = key
    return keys


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILAR) -> float:
    """Shared shingles in one order, as a share of all shingles of two texts (0 if surely below ``least``)."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = len(a) + len(b)
    if len(at_a) < least * (total - len(at_a)):
        return 0.0
    # Matches of an alignment with similarity s drift apart by no more than its unmatched shingles.
    near = np.abs(at_a - at_b) <= np.ceil(total * (1 - least) / (1 + least))
    chain = at_b[near][np.argsort(at_a[near])]
    matched = len(chain)
    if (np.diff(chain) < 0).any():
        ends: list[int] = []
        for place in chain.tolist():
            k = bisect_left(ends, place)
            ends[k:k + 1] = [place]
        matched = len(ends)
    return matched / (total - matched) if total else 1.0


def _sketches(documents: DataFrame) -> DataFrame:
    def run(part: pa.RecordBatch) -> dict:
        w = split_words(part.column("text"))
        hashes, first = shingles(w)
        keys = order_keys(hashes, first).view(np.int64)
        whole = [_spans_hash(h, w.first[:-1], w.first[1:]).view(np.int64) for h in (w.hashes, mix(w.hashes))]
        ends = np.arange(0, keys.size + 1, KEYS, dtype=np.int32)
        return {"doc_id": part.column("doc_id"), "d1": pa.array(whole[0]), "d2": pa.array(whole[1]),
                "n": pa.array(np.diff(first)), "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))}

    return map_slices(documents.select("doc_id", "text"), "text",
                      "doc_id long, d1 long, d2 long, n long, keys array<long>", run)


def _members(texts: DataFrame) -> DataFrame:
    """Texts by each two keys that they share with others; ``rank`` is how many texts share them in all.

    Texts with one passage in common often agree on a single key, near copies on more: at a similarity
    of 0.8, about one pair in 5,000 agrees on fewer than two of all keys.
    """
    rows = texts.where("n > 0").select("doc_id", "n", F.explode("keys").alias("key"))
    rows = rows.join(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key"), "key")
    shared = rows.groupBy("doc_id", "n").agg(F.sort_array(F.collect_list("key")).alias("keys")).where("size(keys) > 1")
    ahead = F.transform("keys", lambda key, k: F.transform(F.slice("keys", k + 2, KEYS), lambda other: F.xxhash64(key, other)))
    rows = shared.select("doc_id", "n", F.explode(F.flatten(ahead)).alias("key"))
    rows = materialize(rows, "key-pairs")
    rows = rows.join(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")
    return rows.join(rows.groupBy("doc_id").agg(F.sum("size").alias("rank")), "doc_id").select("key", "doc_id", "n", "rank").withColumn(
        "most", F.col("n") / SIMILAR)


def _with_partners(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Texts of ``members`` by rare shingles of theirs: near copies in different components have one in common.

    The shingles of each text are put in one order for all texts, those of a single component first, then
    the rarest.  Texts of n and m shingles are similar only if they share 0.8 / 1.8 * (n + m) of them.  The
    first that they share is then so early in both that, at place k of the text of n shingles,
    n - k >= 0.8 / 1.8 * (n + m).  So many edits of one original meet by their edits only, and not by
    the text that all of them have in common.
    """
    texts = documents.join(members.select("doc_id", "component", "rank").distinct(), "doc_id").withColumn("digest", F.xxhash64("text"))
    kept = ["doc_id", "component", "rank", "digest"]

    def run(part: pa.RecordBatch) -> dict:
        hashes, first = shingles(split_words(part.column("text")))
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
        return {c: part.column(c) for c in kept} | {"hashes": lists}

    rows = materialize(map_slices(texts, "text", "doc_id long, component long, rank long, digest long, hashes array<long>", run),
                       "shingles").select(*kept, F.explode("hashes").alias("key"))
    spread = rows.groupBy("key").agg(F.expr("if(min(component) = max(component), 0, count(*))").alias("spread"))
    # A set, as a document may be in the table more than once.
    ordered = rows.join(spread, "key").groupBy(*kept).agg(F.sort_array(F.collect_set(F.struct("spread", "key"))).alias("order"))
    early = F.slice("order", F.lit(1), F.floor(F.size("order") * (1 - SIMILAR) + SLACK).cast("int") + 1)
    rows = ordered.select("doc_id", "component", "rank", F.size("order").cast("long").alias("n"), F.posexplode(early).alias("place", "shingle"))
    most = F.col("n") / SIMILAR - (1 + SIMILAR) / SIMILAR * F.col("place")
    rows = materialize(rows.where("shingle.spread > 0").select(
        F.col("shingle.key").alias("key"), "doc_id", "n", "rank", most.alias("most"), "component"), "rare-shingles")
    return _fitting(rows)


def _fitting(members: DataFrame) -> DataFrame:
    """``members`` without those whose group has no text of a fitting length outside their component.

    Components other than the largest of a group are not told apart here.
    """
    parts = materialize(members.groupBy("key", "component").agg(
        F.count("*").alias("size"), F.min("n").alias("n"), F.max("most").alias("most")), "parts")
    largest = parts.groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
    other = F.col("component") != F.col("largest")
    bounds = parts.join(largest.where("parts > 1"), "key").groupBy("key", "largest").agg(
        F.min("n").alias("shortest"), F.max("most").alias("longest"),
        F.min(F.when(other, F.col("n"))).alias("other_shortest"), F.max(F.when(other, F.col("most"))).alias("other_longest"))
    shortest, longest = (F.when(other, F.col(c)).otherwise(F.col(f"other_{c}")) for c in ("shortest", "longest"))
    return members.join(bounds, "key").where((F.col("most") + SLACK >= shortest) & (F.col("n") <= longest + SLACK)).select(*members.columns)


def _open_groups(members: DataFrame) -> DataFrame:
    """Groups with texts of several components: their size, open pairs and largest component."""
    parts = members.groupBy("key", "component").agg(F.count("*").alias("size"))
    return parts.groupBy("key").agg(
        F.sum("size").alias("size"),
        ((F.sum("size") * F.sum("size") - F.sum(F.col("size") * F.col("size"))) / 2).alias("pairs"),
        F.max(F.struct("size", "component"))["component"].alias("largest"), F.count("*").alias("parts")).where("parts > 1")


def _centres(members: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` texts of every open group, each of a component of its own, with the commonest keys."""
    deal = F.pmod(F.xxhash64("component"), F.lit(most))
    best = members.join(groups.select("key", "size", "largest"), "key").groupBy("key", "size", "largest", deal).agg(
        F.max(F.struct("rank", "doc_id", "n", "most", "component")).alias("best"))
    return best.select("key", "size", "largest", F.col("best.doc_id").alias("centre"), F.col("best.n").alias("centre_n"),
                       F.col("best.most").alias("centre_most"), F.col("best.component").alias("centre_component"))


def _pairs(centres: DataFrame, members: DataFrame, every: bool) -> DataFrame:
    """Every centre with the texts of its groups that are in other components and of a fitting length.

    With ``every`` text outside a group's largest component as a centre, each pair is taken once.
    ``part`` deals the pairs of a centre with many texts over several tasks.
    """
    fits = (F.col("n") <= F.col("centre_most") + SLACK) & (F.col("centre_n") <= F.col("most") + SLACK)
    once = F.expr("component = largest OR doc_id > centre") if every else F.lit(True)
    return centres.join(members, "key").where((F.col("component") != F.col("centre_component")) & fits & once).groupBy(
        F.col("centre").alias("a"), F.col("doc_id").alias("b")).agg(
        F.min(F.expr(f"pmod(xxhash64(doc_id), 1 + size div {PART})")).alias("part"))


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose texts are near copies by alignment."""
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    centres = pairs.groupBy("a").agg(F.max("part").alias("last")).join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").select(
        "a", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part"), "text_a")
    rows = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(centres, ["a", "part"]).select("a", "b", "text_a", "text_b"))

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        (ha, fa), (hb, fb) = (shingles(split_words(part.column(c))) for c in ("text_a", "text_b"))
        near = [similarity(ha[fa[r]:fa[r + 1]], hb[fb[r]:fb[r + 1]]) >= SIMILAR for r in range(part.num_rows)]
        return part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return map_slices(rows, "text_a", "a long, b long", run)


def _linked(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Node and component of the texts that are near copies of others, as :func:`components` gives them."""
    members = materialize(_members(texts), "members").withColumn("component", F.col("doc_id"))
    # Only these are ever compared, so the other texts are moved once at most.
    documents = materialize(documents.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")
    few, found, every, narrowed = texts.count(), None, False, False
    while True:
        groups = materialize(_open_groups(members), "groups")
        pairs = groups.agg(F.sum("pairs")).first()[0] or 0
        if found is not None and not pairs:
            return found
        if found is not None and not narrowed:  # once, as most components are known after one round
            open_ = members.join(groups.select("key"), "key")
            members, narrowed = materialize(_with_partners(open_, documents), "members"), True
            continue
        every = every or pairs <= EACH * few
        if every:  # Each open pair has a text outside the largest component of its group.
            centres = members.join(groups.select("key", "size", "largest"), "key").where("component <> largest").select(
                "key", "size", "largest", F.col("doc_id").alias("centre"), F.col("n").alias("centre_n"), F.col("most").alias("centre_most"),
                F.col("component").alias("centre_component"))
        else:
            centres = materialize(_centres(members, groups, CENTRES if narrowed else 1), "centres")
        links = materialize(_verified(materialize(_pairs(centres, members, every), "pairs"), documents), "near")
        known = links if found is None else links.union(found.toDF("a", "b"))
        if every:
            return components(known)
        found = materialize(components(known), "found")
        # Centres have met all texts of their group and leave it.
        met = centres.select("key", F.col("centre").alias("doc_id"))
        rest = members.drop("component").join(groups.select("key"), "key", "left_semi").join(met, ["key", "doc_id"], "left_anti")
        members = materialize(rest.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")), "members")


def near_copy_classes(documents: DataFrame) -> DataFrame:
    """doc_id and class_id (the smallest doc_id of its near copies, itself included) of every document."""
    known = materialize(_sketches(documents.where("doc_id IS NOT NULL")), "sketches")
    texts = known.groupBy("d1", "d2").agg(F.min(F.struct("doc_id", "n", "keys")).alias("t"))
    texts = materialize(texts.select("d1", "d2", "t.*"), "texts")
    found = _linked(texts, documents)
    classes = texts.select("d1", "d2", F.col("doc_id").alias("node")).join(found, "node", "left").select(
        "d1", "d2", F.coalesce("component", "node").alias("class_id"))
    return known.select("doc_id", "d1", "d2").join(classes, ["d1", "d2"]).groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are the first of their class, and those without ``doc_id``."""
    gone = near_copy_classes(documents).where("doc_id <> class_id").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of every document, and whether the document is the one to keep."""
    found = near_copy_classes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
