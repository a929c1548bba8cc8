"""Near copies among embeddings by an epsilon grid order join.

Vectors are scaled to length 1, so that a cosine bound becomes a distance epsilon, and turned onto
their principal axes, which keeps distances.  They are sorted by their cells, of side epsilon, on
the leading axes and cut into blocks that follow each other in this order.  Two blocks are joined
only if their boxes are within epsilon; inside a task, both are halved again and again, and halves
that are too far apart are skipped.

Equal vectors are compared once and count as often as they occur.  Each pair of blocks reports how
many links every vector has, and links to one vector of each group that hangs together, so the
output stays linear however many vectors resemble each other.

Only vectors of one label and one length are compared.  Vectors that are null, empty or zero, that
hold null or non-finite values, or whose label is null, link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.components import components
from wattframe.session import materialize
from wattframe.sources.tables import read_table

COSINE = 0.93
AXES = 4
BLOCK = 512
LEAF = 128  # below this many vectors a block is no longer halved
_SLACK = 1e-6  # rounding of distances


def _matrix(column: pa.Array, rows: np.ndarray, size: int) -> np.ndarray:
    """Unit vectors in double precision of the given rows, which all have ``size`` values."""
    at = column.offsets.to_numpy()[rows]
    x = column.values.to_numpy(zero_copy_only=False)[at[:, None] + np.arange(size)].astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _by_size(part: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.diff(part.column(column).offsets.to_numpy())
    for size in np.unique(sizes):
        yield int(size), np.flatnonzero(sizes == size)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes of the unit vectors, by vector length."""
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in batches:
            for size, rows in _by_size(part, "embedding"):
                x = _matrix(part.column("embedding"), rows, size)
                total[size] = total.get(size, 0) + x.T @ x
        for size, t in total.items():
            yield pa.RecordBatch.from_pydict({"size": pa.array([size] * size, pa.int32()), "row": pa.array(range(size), pa.int32()),
                                              "value": pa.array(t.tolist(), pa.list_(pa.float64()))})

    parts = vectors.select("embedding").mapInArrow(sums, "size int, row int, value array<double>")
    cells = parts.select("size", "row", F.posexplode("value").alias("column", "v")).groupBy("size", "row", "column").agg(
        F.sum("v").alias("v")).toPandas()
    out = {}
    for size, group in cells.groupby("size"):
        moments = np.zeros((size, size))
        moments[group["row"], group["column"]] = group["v"]
        out[int(size)] = np.linalg.eigh(moments)[1][:, ::-1][:, :AXES]
    return out


def _blocks(vectors: DataFrame, epsilon: float) -> DataFrame:
    """Vectors in grid order, cut into blocks with their boxes on the leading axes."""
    axes = principal_axes(vectors)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            places = np.zeros((part.num_rows, AXES))
            for size, rows in _by_size(part, "embedding"):
                found = _matrix(part.column("embedding"), rows, size) @ axes[size]
                places[rows, :found.shape[1]] = found
            cells = np.floor(places / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_pydict(dict(zip(part.schema.names, part.columns)) | {
                "size": pa.array(np.diff(part.column("embedding").offsets.to_numpy()).astype(np.int32)),
                "place": pa.array(places.tolist(), pa.list_(pa.float64())), "cell": pa.array(cells.tolist(), pa.list_(pa.int32()))})

    kinds = "vec_id long, embedding array<float>, label string, copies long"
    order = ["label", "size", "cell", "vec_id"]
    placed = materialize(vectors.mapInArrow(place, f"{kinds}, size int, place array<double>, cell array<int>"), "placed")
    parts = max(1, int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in batches:
            labels, sizes = part.column("label").to_pylist(), part.column("size").to_pylist()
            at = 0
            while at < part.num_rows:
                to = at
                while to < min(at + BLOCK, part.num_rows) and (labels[to], sizes[to]) == (labels[at], sizes[at]):
                    to += 1
                b = part.slice(at, to - at)
                places = np.array(b.column("place").to_pylist())
                x = np.array(b.column("embedding").to_pylist(), np.float32)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number]), "label": pa.array([labels[at]]), "size": pa.array([sizes[at]], pa.int32()),
                    "low": pa.array([places.min(0).tolist()]), "high": pa.array([places.max(0).tolist()]),
                    "ids": pa.array([b.column("vec_id").to_numpy().tobytes()], pa.binary()),
                    "copies": pa.array([b.column("copies").to_numpy().tobytes()], pa.binary()),
                    "places": pa.array([places.tobytes()], pa.binary()), "vectors": pa.array([x.tobytes()], pa.binary())})
                number, at = number + 1, to

    schema = ("block long, label string, size int, low array<double>, high array<double>, ids binary, copies binary, "
              "places binary, vectors binary")
    ordered = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return materialize(ordered.mapInArrow(cut, schema), "blocks")


def _close_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks (a <= b) whose boxes are within epsilon of each other."""
    box = blocks.select("block", "label", "size", "low", "high")
    cell = [F.floor(F.col(c)[0] / epsilon) for c in ("low", "high")]
    a = box.select("label", "size", F.col("block").alias("a"), F.col("low").alias("la"), F.col("high").alias("ha"),
                   F.explode(F.sequence(*cell)).alias("cell"))
    b = box.select("label", "size", F.col("block").alias("b"), F.col("low").alias("lb"), F.col("high").alias("hb"),
                   F.explode(F.sequence(cell[0] - 1, cell[1] + 1)).alias("cell"))
    gaps = [F.greatest(F.col("la")[k] - F.col("hb")[k], F.col("lb")[k] - F.col("ha")[k], F.lit(0.0)) for k in range(AXES)]
    distance = sum((g * g for g in gaps), F.lit(0.0))
    return a.join(b, ["label", "size", "cell"]).where((F.col("a") <= F.col("b")) & (distance <= epsilon ** 2 + _SLACK)).select(
        "a", "b").distinct()


def _links(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray, px: np.ndarray, py: np.ndarray,
           cosine: float, epsilon: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of two runs of vectors, by halving both and skipping what is too far apart."""
    a, b = px[at_x], py[at_y]
    gap = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    if gap @ gap > epsilon ** 2 + _SLACK:
        return
    if max(len(at_x), len(at_y)) <= LEAF:
        i, j = np.nonzero(x[at_x] @ y[at_y].T >= cosine)
        yield at_x[i], at_y[j]
        return
    for one in np.array_split(at_x, 1 + (len(at_x) > LEAF)):
        for other in np.array_split(at_y, 1 + (len(at_y) > LEAF)):
            yield from _links(x, y, one, other, px, py, cosine, epsilon)


def _groups(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest node of the component of each of ``n`` nodes linked by ``i``-``j``."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = np.minimum(least, least[least])
        if (least == root).all():
            return root
        root = least


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of every row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id."""
    epsilon = float(np.sqrt(2 - 2 * cosine))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists("embedding", lambda v: v != 0))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.col("label").cast("string").alias("label"))
    single = rows.where(F.coalesce(sound, F.lit(False))).groupBy("embedding", "label").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    single = materialize(single.select("vec_id", "embedding", "label", "copies"), "vectors")
    blocks = _blocks(single, epsilon)
    sides = [blocks.select(*(F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "places", "vectors")),
                           F.col("block").alias(s), *([F.col("size")] if s == "a" else [])) for s in "ab"]
    pairs = _close_blocks(blocks, epsilon).join(sides[0], "a").join(sides[1], "b")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for part in batches for k in range(part.num_rows) for r in part.slice(k, 1).to_pylist()):
            same = r["a"] == r["b"]
            ids, copies, places, x = ([np.frombuffer(r[f"{c}_{s}"], t) for s in "ab"] for c, t in (
                ("ids", np.int64), ("copies", np.int64), ("places", np.float64), ("vectors", np.float32)))
            places = [p.reshape(-1, AXES) for p in places]
            x = [v.reshape(-1, r["size"]).astype(np.float64) for v in x]
            x = [v / np.abs(v).max(axis=1, keepdims=True) for v in x]
            x = [v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None] for v in x]
            n = len(ids[0])
            found = list(_links(*x, np.arange(n), np.arange(len(ids[1])), *places, cosine, epsilon))
            i, j = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
            if same:
                i, j = i[i != j], j[i != j]
                every, count = ids[0], np.bincount(i, copies[0][j], n)
                root = _groups(n, i, j)
            else:
                every = np.concatenate(ids)
                count = np.concatenate([np.bincount(i, copies[1][j], n), np.bincount(j, copies[0][i], len(ids[1]))])
                root = _groups(len(every), i, j + n)
            linked = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(every[linked]), "n": pa.array(count[linked].astype(np.int64)),
                                              "peer": pa.array(every[root[linked]])})

    links = materialize(pairs.mapInArrow(run, "vec_id long, n long, peer long"), "vector-links")
    parts = components(links.select(F.col("vec_id").alias("a"), F.col("peer").alias("b"))).withColumnRenamed("node", "vec_id")
    known = single.join(links.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left").join(parts, "vec_id", "left").select(
        "embedding", "label", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return rows.join(known, ["embedding", "label"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings, and whether a vector is the one to keep of its component."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
