"""Merkle manifest of a dataset: one digest that vouches for every row.

Every row has a leaf digest.  The leaves of a group, in order, are cut into runs of eight; the digest
of a run is a node of the next level, until one is left: the group's root.  The roots of the groups,
in order, are joined into one root in the same way.

Each level is one equijoin of its nodes with themselves: every node computes the places of its run
and meets the nodes there, and the first node of each run emits the parent.  Nothing is gathered but
runs of eight.  On the way back down, each node adds its own siblings to the path of its parent, so
every row ends up with the siblings that lead from its leaf to the root.  With these, a single row
can be checked against the root without the rest of the data.

Rows of a null group form a group of their own, before all others; null keys come first.  Rows with
one key are ordered by their leaves, and equal rows are leaves of their own.  An empty table has an
empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.places import with_places
from wattframe.session import materialize

RUN = 8  # nodes under one parent


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values, each with its length in bytes before it, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path of siblings."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _with_runs(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, place, size, digest) with the digests ``before`` and ``after`` them in their run."""
    start = F.col("place") - F.col("place") % RUN
    seats = F.sequence(start, F.least(start + RUN - 1, F.col("size") - 1))
    wanted = nodes.where("size > 1").select("tree", "place", "size", F.explode(seats).alias("seat"))
    met = wanted.join(nodes.select("tree", F.col("place").alias("seat"), "digest"), ["tree", "seat"])
    run = met.groupBy("tree", "place", "size").agg(F.sort_array(F.collect_list(F.struct("seat", "digest"))).alias("run"))

    def side(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", keep), lambda s: s["digest"]), "")

    return run.select("tree", "place", "size", side(lambda s: s["seat"] < F.col("place")).alias("before"),
                      side(lambda s: s["seat"] == F.col("place")).alias("digest"),
                      side(lambda s: s["seat"] > F.col("place")).alias("after"))


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Nodes with their runs from the leaves upwards, and what is left of every tree: tree, level, digest."""
    levels, tops = [], []
    size = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        if size <= 1:
            break
        level = materialize(_with_runs(nodes), "manifest-level")
        levels.append(level)
        nodes = level.where(F.col("place") % RUN == 0).select(
            "tree", F.expr(f"place div {RUN}").alias("place"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        size = -(-size // RUN)
    whole = tops[0]
    for part in tops[1:]:
        whole = whole.union(part)
    return levels, whole


def _paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """``nodes`` with the path from each to the top of its tree, and then that of the top itself.

    ``tops`` has the path and the ``carried`` columns of every tree's last node, by ``level``.
    """
    def last(level: int) -> DataFrame:
        return tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), "path", *carried)

    def lower(below: DataFrame, level: DataFrame, above: DataFrame) -> DataFrame:
        here = below.join(level.select("tree", "place", "before", "after"), ["tree", "place"])
        above = above.withColumnRenamed("place", "parent")
        return here.withColumn("parent", F.expr(f"place div {RUN}")).join(above, ["tree", "parent"]).withColumn(
            "path", F.concat(F.array(F.struct("before", "after")), "path")).drop("parent", "before", "after")

    above = last(len(levels))
    for k in range(len(levels) - 1, 0, -1):
        own = lower(levels[k].select("tree", "place"), levels[k], above)
        above = materialize(own.select(*above.columns).union(last(k)), "manifest-paths")
    alone = nodes.where("size = 1").join(last(0), ["tree", "place"])
    return lower(nodes.where("size > 1"), levels[0], above).select(*alone.columns).union(alone) if levels else alone


def manifest(rows: DataFrame, leaf: str, key: str, group: str) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` and ``path`` (their siblings up to the root).

    ``leaf`` names the column of leaf digests, ``key`` the one that orders a group.  All columns of
    ``rows`` are carried along, so leave out wide ones.  The names tree, place, size, subroot, root
    and path are taken.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null first, then by bytes
    known = materialize(rows.withColumn("tree", tree).withColumn("_row", F.monotonically_increasing_id()), "manifest-leaves")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", key, leaf, "_row"]  # equal rows can be parted
    leaves = materialize(with_places(known.repartitionByRange(parts, *order).sortWithinPartitions(*order), "tree").drop("_row"),
                         "manifest-places")
    levels, tops = _levels(leaves.select("tree", "place", "size", F.col(leaf).alias("digest")))
    tops = materialize(tops, "manifest-tops")

    ordered = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "level", "digest")
    trees = materialize(with_places(ordered.repartitionByRange(parts, "name").sortWithinPartitions("name"), "tree"), "manifest-trees")
    above, root = _levels(trees.select("tree", "place", "size", "digest"))
    root = root.select("tree", "level", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    subroots = _paths(trees.withColumnRenamed("level", "height"), above, materialize(root, "manifest-root"), ["root"]).select(
        F.col("name").alias("tree"), F.col("height").alias("level"), F.col("digest").alias("subroot"), "root", "path")
    found = _paths(leaves, levels, materialize(subroots, "manifest-subroots"), ["subroot", "root"])
    return found.select(*rows.columns, "subroot", "root", "path")
