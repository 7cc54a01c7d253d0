"""Whiten embeddings: project them on their principal components at equal variance.

Entries become whole numbers first, so that their sums are exact and don't depend on the
order in which tasks add them up. The centred vectors are rows of a distributed
BlockMatrix. Its transpose times itself is the scatter matrix, whose few entries are
decomposed locally, and its product with the whitening matrix projects all rows.

Odd input: vectors that are null, empty, or hold null or non-finite entries are left out, and
so are those of another length than most (of equally frequent lengths, the greater
counts). Repeated rows count as often as they occur. Where vectors don't vary in
as many directions as components are asked for, the others have null for ``whitened`` and
zero for ``explained``. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewatch.session import new_work_dir

#: Vectors in a block of the matrix: 8 MB at 1,024 dimensions.
BLOCK_ROWS = 1024

OUTPUT = (("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
          ("explained", "double"), ("identity_error", "double"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(rows.sparkSession, f"whitening-{name}")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def whole_vectors(vectors: DataFrame, steps: int, offset: int) -> DataFrame:
    """vec_id and x, the entries in whole ``steps`` of a unit plus ``offset``, of the vectors
    that have finite entries only and the usual length."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * steps).cast("decimal(19,0)") + offset).alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1)
    return rows.join(F.broadcast(usual.select("size")), F.size("x") == F.col("size")).drop("size")


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``at``, numbers from 0 on without gaps."""
    rows = _stored(rows.withColumn("place", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("place", 33)
    # One row for each task that wrote vectors.
    sizes = rows.groupBy(part.alias("part")).count()
    first = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    return rows.join(F.broadcast(sizes.select("part", first.alias("first"))), part == F.col("part")).withColumn(
        "at", F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("part", "place", "first")


def _matrix(rows: DataFrame, height: int, width: int) -> BlockMatrix:
    """The ``centred`` vectors as a matrix whose row numbers are ``at``."""
    indexed = MLUtils.convertVectorColumnsFromML(
        rows.select("at", array_to_vector("centred").alias("vector")), "vector")
    return IndexedRowMatrix(indexed, height, width).toBlockMatrix(BLOCK_ROWS, BLOCK_ROWS)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself. Many tasks add up parts of the rows first."""
    parts = max(1, math.isqrt(matrix.numRowBlocks))
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, BLOCK_ROWS, BLOCK_ROWS).toLocalMatrix().toArray()


def _projected(spark: SparkSession, matrix: BlockMatrix, directions: np.ndarray) -> DataFrame:
    """at and the products of the rows of ``matrix`` with the columns of ``directions``."""
    height, width = directions.shape
    blocks = [((i, 0), DenseMatrix(len(part), width, part.ravel("F")))
              for i, part in enumerate(np.split(directions, range(BLOCK_ROWS, height, BLOCK_ROWS)))]
    local = BlockMatrix(spark.sparkContext.parallelize(blocks, 1), BLOCK_ROWS, BLOCK_ROWS, height, width)
    product = matrix.multiply(local).toIndexedRowMatrix()
    # The rows as a DataFrame, without a way through Python.
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return MLUtils.convertVectorColumnsToML(rows, "vector").select(
        F.col("index").alias("at"), vector_to_array("vector").alias("whitened"))


def _identity_error(rows: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity."""
    entry = lambda i: F.col("whitened")[i]
    errors = [F.abs(F.covar_pop(entry(i), entry(j)) - int(i == j)) for i in range(components) for j in range(i + 1)]
    return max(rows.agg(*errors).first(), default=0.0)


def whiten(vectors: DataFrame, components: int = 8, *, steps: int = 1 << 20, offset: int = 0) -> DataFrame:
    """Per vector of ``vectors`` (vec_id, embedding) and component: vec_id, component (from
    1, by falling variance), n (vectors), deviation (n squared times the vector's squared
    distance from the mean, in steps; null beyond 64 bits), whitened, explained (the
    component's share of the variance) and identity_error (how far the covariance of
    ``whitened`` is from the identity at most).

    Entries are rounded down to ``steps`` of a unit; ``offset`` steps are added to each."""
    spark = vectors.sparkSession
    rows = _numbered(whole_vectors(vectors, steps, offset))
    # As many rows as a vector has entries.
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n, size = (sums[0]["n"], len(sums)) if sums else (0, 0)
    total = F.lit([r["sum"] for r in sums]).cast("array<decimal(38,0)>")
    # The distances from the mean, n times, are whole numbers.
    rows = rows.withColumn("apart", F.zip_with("x", total, lambda x, s: (x * F.lit(n) - s).cast("decimal(38,0)")))
    if not n:
        return rows.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in OUTPUT])
    rows = rows.withColumn("centred", F.transform("apart", lambda d: d.cast("double") / n))
    matrix = _matrix(rows, n, size)
    covariance = _scatter(matrix) / n
    variances, axes = (x[..., ::-1][..., :components] for x in np.linalg.eigh(covariance))
    real = int((variances > variances[0] * size * np.finfo(float).eps).sum())
    explained = np.zeros(len(variances))
    if real:
        explained[:real] = variances[:real] / np.trace(covariance)
        projected = _stored(_projected(spark, matrix, axes[:, :real] / np.sqrt(variances[:real])), "projected")
        rows, error = rows.join(projected, "at"), _identity_error(projected, real)
    else:
        rows, error = rows.withColumn("whitened", F.array().cast("array<double>")), 0.0
    squares = F.expr("try_cast(aggregate(apart, CAST(0 AS DECIMAL(38,0)), (sum, d) -> "
                     "CAST(try_add(sum, try_multiply(d, d)) AS DECIMAL(38,0))) AS BIGINT)")
    return rows.select("vec_id", squares.alias("deviation"), "whitened", F.posexplode(F.lit(explained.tolist()))
                       ).select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                                "deviation", F.get("whitened", "pos").alias("whitened"),
                                F.col("col").alias("explained"), F.lit(float(error)).alias("identity_error"))
