"""Whiten vectors with Spark's distributed block matrices.

Components are stored as whole numbers, ``floor(scale * component)``, so that sums over any number of rows are exact.
The statistics come from each distinct vector once. Its centred rows are indexed into blocks; the blocks, transposed
and multiplied by themselves, give the scatter matrix, which is as wide as a vector and small enough for one local
eigendecomposition. Multiplying the blocks of all centred rows by the leading eigenvectors, each over the root of its
eigenvalue, projects every row to uncorrelated coordinates of variance one.

Defined results: rows whose vector is NULL, or holds NULL or non-finite components, take no part; repeated rows and
IDs each get their own result; an empty table gives none; components without variance are left out, since nothing can
be scaled to variance one there, so vectors that are all alike give no rows; further columns are not carried; vectors of
different lengths fail.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

SCALE = 256
BLOCK_ROWS = 1024
# Blocks that are multiplied and added up in one task.
BLOCKS_AT_ONCE = 64
# Eigenvalues below this share of the largest are rounding noise.
NO_VARIANCE = 1e-12
_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def _indexed(rows: DataFrame) -> DataFrame:
    """The rows stored with ``index``, which counts from 0 without gaps: blocks are numbered by it."""
    stored = cut_lineage(rows.withColumn("__id", F.monotonically_increasing_id()), "whole-vectors")
    part = F.shiftright("__id", _ROW_BITS)
    sizes = stored.groupBy(part.alias("__part")).agg(F.count("*").alias("__size"))
    # One row per partition.
    firsts = sizes.select("__part", (F.sum("__size").over(Window.orderBy("__part")) - F.col("__size")).alias("__first"))
    place = F.col("__id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return stored.join(firsts, part == F.col("__part")).withColumn("index", F.col("__first") + place).drop("__id", "__part", "__first")


def _block_matrix(rows: DataFrame, values: Column, width: int) -> BlockMatrix:
    """Blocks of rows ``(index, values)``; missing indices are rows of zeros."""
    vectors = rows.select("index", array_to_vector(values).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(BLOCK_ROWS, max(width, 1))


def _scatter(centred: BlockMatrix) -> np.ndarray:
    """The sum of the outer products of all rows."""
    # Python's multiply() sends all blocks of one result to one task; the method behind it also takes the number of
    # parts into which the long side is cut.
    parts = 1 + centred.numRowBlocks // BLOCKS_AT_ONCE
    own, other = centred.transpose()._java_matrix_wrapper, centred._java_matrix_wrapper._java_model
    return BlockMatrix(own.call("multiply", other, parts), centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def _rows_of(matrix: BlockMatrix, name: str) -> DataFrame:
    """``(index, name)``: the rows of a matrix as arrays, without a detour through Python."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index"), vector_to_array("vector").alias(name))


def whole_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``(vec_id, x)`` with whole numbers ``x``, for rows whose components are all finite."""
    given = table.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{embedding}`").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return given.where(F.col("v").isNotNull() & finite).select("vec_id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))


def whiten_vectors(
    table: DataFrame, components: int = 4, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE,
) -> DataFrame:
    """``(vec_id, n, deviation, whitened, explained, identity_error)`` for every row with a finite vector.

    ``n``: distinct vectors; ``deviation``: the squared distance from the mean times ``n`` squared, exact, NULL beyond
    38 digits; ``whitened`` and ``explained``: per leading component the row's coordinate and the component's share of the
    variance; ``identity_error``: how far the covariance of the coordinates is from the identity, at most.
    """
    rows = cut_lineage(_indexed(whole_vectors(table, vec_id, embedding, scale)), "indexed-vectors")
    # Each distinct vector is represented by its first row.
    firsts = rows.groupBy("x").agg(F.min("index").alias("index"))
    distinct = cut_lineage(firsts, "distinct-vectors")
    width, narrowest, n = distinct.agg(F.max(F.size("x")), F.min(F.size("x")), F.count("*")).first()
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if not width:
        return table.sparkSession.createDataFrame([], schema)
    if width != narrowest:
        raise ValueError(f"vectors have from {narrowest} to {width} components")
    sums = distinct.agg(*[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    # n * x - sum is exact; only the division by n rounds.
    apart = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: x * n - s)
    centred = F.transform(apart, lambda a: a / F.lit(float(n)))

    covariance = _scatter(_block_matrix(distinct, centred, width)) / n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    leading = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > max(values.max() * NO_VARIANCE, 0)]
    if not leading:
        return table.sparkSession.createDataFrame([], schema)
    whitening = vectors[:, leading] / np.sqrt(values[leading])
    blocks = table.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(width, len(leading), whitening.ravel("F").tolist()))], 1)
    projection = _block_matrix(rows, centred, width).multiply(BlockMatrix(blocks, width, len(leading)))
    whitened = cut_lineage(_rows_of(projection, "whitened"), "whitened-vectors")

    # The check uses the projected rows themselves, once per distinct vector.
    pairs = [(i, j) for i in range(len(leading)) for j in range(i + 1)]
    moments = whitened.join(distinct.select("index"), "index").agg(
        *[F.sum(F.get("whitened", F.lit(i)) * F.get("whitened", F.lit(j))) / n for i, j in pairs]
    ).first()
    error = max(abs(m - (i == j)) for m, (i, j) in zip(moments, pairs, strict=True))
    explained = F.array(*[F.lit(float(values[i] / np.trace(covariance))) for i in leading])
    square = lambda a: (a.cast("decimal(19,0)") * a.cast("decimal(19,0)")).cast("decimal(38,0)")
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, a: (total + square(a)).cast("decimal(38,0)"))
    return rows.join(whitened, "index").select(
        "vec_id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), "whitened", explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
