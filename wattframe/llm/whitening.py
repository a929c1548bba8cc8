"""Whitening of embeddings with distributed block matrices.

Vectors are taken in steps of 1/64, so that their sums and deviations are exact integers.  The
centred rows are numbered and dealt into a block matrix; the product of its transpose with itself is
the scatter matrix, of which only the (length x length) result reaches the driver.  Its eigenvectors,
scaled to variance 1, form the whitening matrix, with which the rows are multiplied in turn.

The blocks of one matrix are listed on the driver, so rows are taken in panels with a bounded number
of blocks, whatever the size of the table.

Vectors that are null, or hold null or non-finite values, are left out; so are vectors that have not
the commonest length (the longest one of several).  Values beyond 2**31 steps count as 2**31.
Components along which nothing varies are 0 in every row.  Rows are told apart by their number:
equal rows and rows without ``vec_id`` are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseVector, VectorUDT
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattframe.llm.places import with_places
from wattframe.session import materialize
from wattframe.sources.tables import read_table

STEPS = 64  # steps that a value of 1 is divided into
FARTHEST = 1 << 31  # steps
COMPONENTS = 32
BLOCK_VALUES = 1 << 18  # values in a block: 2 MB
PANEL_BLOCKS = 1 << 16
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _steps(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, whole steps of every usable vector."""
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull() & sound)
    length = F.size("embedding")
    common = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    bounded = F.transform("embedding", lambda v: F.floor(F.greatest(F.least(v * STEPS, F.lit(float(FARTHEST))),
                                                                     F.lit(-float(FARTHEST)))))
    return rows.where(length == (common["length"] if common else 0)).select("vec_id", bounded.alias("x"))


def _transposed_product(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The matrix's transpose times the matrix; its row blocks are dealt over ``tasks`` tasks."""
    turned, own = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    return BlockMatrix(turned.call("multiply", own, tasks), matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _panels(centred: DataFrame, n: int, length: int, panel_blocks: int) -> Iterator[tuple[BlockMatrix, int]]:
    """Block matrices of successive rows, and the number of the first row of each."""
    high, wide = max(1, BLOCK_VALUES // length), min(length, 1024)
    for first in range(0, n, high * panel_blocks):
        last = min(n, first + high * panel_blocks)
        part = centred.where(F.col("place").between(first, last - 1)).select((F.col("place") - first).alias("index"), "vector")
        yield IndexedRowMatrix(part, last - first, length).toBlockMatrix(high, wide), first


def whiten(vectors: DataFrame, components: int = COMPONENTS, panel_blocks: int = PANEL_BLOCKS) -> DataFrame:
    """Every usable row of ``vectors`` (vec_id, embedding) on the leading principal components.

    One row for each vector and component: ``n`` is the number of vectors, ``deviation`` the sum of
    squares of n times the vector less the sum of all vectors, in steps (null beyond a long),
    ``whitened`` the coordinate scaled to variance 1, ``explained`` the component's share of the
    variance, and ``identity_error`` the largest difference of the whitened covariance from the
    identity matrix.
    """
    spark = vectors.sparkSession
    rows = materialize(with_places(_steps(vectors).withColumn("all", F.lit(0)), "all"), "steps")
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(10,0)")).alias("s"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return spark.createDataFrame([], SCHEMA)
    n, length, tasks = sums[0]["n"], len(sums), int(spark.conf.get("spark.sql.shuffle.partitions"))

    totals = F.lit([int(r["s"]) for r in sums])
    exact = F.zip_with("x", totals, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    rows = rows.select("place", "vec_id", "x", exact.alias("apart")).select(
        "place", "vec_id", F.aggregate("apart", F.lit(0).cast("long"), lambda t, v: F.try_add(t, F.try_multiply(v, v))).alias("deviation"),
        F.zip_with("apart", F.zip_with("x", totals, lambda x, s: x - s / n), lambda v, rough: F.coalesce(v / n, rough)).alias("centred"))
    centred = MLUtils.convertVectorColumnsFromML(rows.select("place", array_to_vector("centred").alias("vector")), "vector")

    scatter = sum(_transposed_product(m, tasks) for m, _ in _panels(centred, n, length, panel_blocks))
    variances, axes = np.linalg.eigh(scatter / n)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    total = float(np.trace(scatter)) / n
    varied = variances > total * length * np.finfo(float).eps
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, variances, 1)), 0)
    explained = np.where(varied, variances / (total or 1), 0)

    # The sum of centred rows is 0, and so is that of their coordinates: no need to centre again.
    places = T.StructType([T.StructField("index", T.LongType()), T.StructField("vector", VectorUDT())])
    whitening = IndexedRowMatrix(spark.createDataFrame([(k, DenseVector(v)) for k, v in enumerate(scaled)], places),
                                 length, len(variances)).toBlockMatrix(min(length, 1024), len(variances))
    found, products = [], np.zeros((len(variances), len(variances)))
    for matrix, first in _panels(centred, n, length, panel_blocks):
        projected = matrix.multiply(whitening)
        products += _transposed_product(projected, tasks)
        part = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
        found.append(materialize(part.select((F.col("index") + first).alias("place"), vector_to_array("vector").alias("values")), "whitened"))
    error = float(np.abs(products / n - np.eye(len(variances)))[np.ix_(varied, varied)].max(initial=0.0))

    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return rows.select("place", "vec_id", "deviation").join(whole, "place").select(
        "vec_id", "deviation", F.posexplode("values").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained.tolist())[F.col("k")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 leading principal components, scaled to variance 1."""
    return whiten(read_table(spark, data_dir, "embeddings"))
