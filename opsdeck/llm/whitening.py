"""Whitening of embeddings with distributed block matrices.

Vectors become fixed-point integers, so that sums over any number of rows are exact.  Centred rows are indexed
into a block matrix; its transpose times itself is the scatter matrix, whose eigenvectors the driver computes
(dimensions squared numbers, however many rows there are).  A second block product projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import number_rows
from .staging import map_batches, staged
from .vectors import fixed_point

BLOCK_ROWS = 4096
BLOCKS_A_SPLIT = 4
"""Pairs of blocks that one task multiplies and adds up."""
NO_VARIANCE = 1e-12
"""Share of the variance below which a component counts as constant."""


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """left x right, with the shared dimension cut into splits: otherwise one task gets all blocks of a small result."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _column_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and exact sums of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows] * len(total)), pa.array(range(len(total))), pa.array(total)], ["n", "at", "total"])

    sums = rows.select("x").mapInArrow(add, "n long, at long, total long").groupBy("at").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).sort("at").collect()
    return (sums[0].n if sums else 0), [int(r.total) for r in sums]


def _deviations(rows: DataFrame, n: int, sums: list[int]) -> DataFrame:
    """Rows with their centred components and the exact sum of squares of n * x - sum, null where that exceeds 64 bits."""
    wrapped = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)
    mean = np.array([s / n for s in sums])

    def centre(batch: pa.RecordBatch) -> dict:
        x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
        about = (((x - mean) * n) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):
            scaled = x * np.int64(n) - wrapped  # right modulo 2^64, so right wherever the sum of squares fits
            exact = (scaled * scaled).sum(axis=1)
        fits = about < float(1 << 63) * (1 - 1e-9)
        centred = scaled / n if fits.all() else x - mean
        return {"idx": batch.column("idx"), "deviation": pa.array(exact, mask=~fits),
                "centred": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(sums), centred.ravel())}

    return map_batches(rows.select("idx", "x"), centre, "idx long, deviation long, centred array<double>")


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Project every vector on the strongest components of all, each scaled to variance one.

    Other columns are ignored.  Vectors that are null or hold null or non-finite entries are left out, and so are
    those whose length is not the most common one; repeated rows each count and each get their rows; a null key is
    kept.  An empty table gives no rows.

    One row per vector and component: the key, `component` (from 1, by falling eigenvalue), `n` (vectors fitted on),
    `deviation` (exact sum of squares of n * x - sum, null where 64 bits do not hold it), `whitened` (null for a
    component without variance), `explained` (share of the variance) and `identity_error` (largest entry of the
    whitened rows' covariance minus the identity).  A component's sign is the same for all rows.
    """
    spark = vectors.sparkSession
    rows = number_rows(fixed_point(vectors, key, column, shift=100_000))
    n, sums = _column_sums(rows)
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return spark.createDataFrame([], schema)
    dims = len(sums)
    width = min(dims, 1024)
    centred = staged(_deviations(rows, n, sums), "centred")
    indexed = MLUtils.convertVectorColumnsFromML(centred.select("idx", array_to_vector("centred").alias("row")), "row")
    matrix = IndexedRowMatrix(indexed, n, dims).toBlockMatrix(BLOCK_ROWS, width).persist(StorageLevel.MEMORY_AND_DISK)  # both products read it
    splits = -(-n // (BLOCK_ROWS * BLOCKS_A_SPLIT))
    scatter = _product(matrix.transpose(), matrix, splits).toLocalMatrix().toArray() / n
    values, axes = np.linalg.eigh((scatter + scatter.T) / 2)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(scatter))
    explained = [max(0.0, float(v)) / trace if trace else 0.0 for v in values]
    scale = [1 / np.sqrt(v) if share > NO_VARIANCE else 0.0 for v, share in zip(values, explained, strict=True)]
    weights = axes * scale
    blocks = [((at, 0), Matrices.dense(len(part), len(values), part.ravel(order="F")))
              for at, part in enumerate(weights[a:a + width] for a in range(0, dims, width))]
    projected = _product(matrix, BlockMatrix(spark.sparkContext.parallelize(blocks, 1), width, len(values)), 1)

    def block_rows(block: tuple) -> Iterator[tuple[int, list[float]]]:
        (at, _), values = block
        return enumerate(values.toArray().tolist(), at * BLOCK_ROWS)

    white = spark.createDataFrame(projected.blocks.flatMap(block_rows), "idx long, white array<double>")
    white = staged(rows.select("idx", key).join(centred.select("idx", "deviation"), "idx").join(white, "idx"), "whitened")
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    live = [k for k, s in enumerate(scale) if s]
    pairs = list(combinations_with_replacement(live, 2))
    spread = white.agg(*[F.covar_pop(F.col("white")[a], F.col("white")[b]) for a, b in pairs]).first() if pairs else []
    error = max((abs(c - (a == b)) for c, (a, b) in zip(spread, pairs, strict=True)), default=0.0)
    parts = F.array(*[F.struct(F.lit(k + 1).alias("component"), (F.col("white")[k] if k in live else F.lit(None).cast("double")).alias("whitened"),
                               F.lit(share).alias("explained")) for k, share in enumerate(explained)])
    return white.select(key, "deviation", F.explode(parts).alias("c")).select(
        key, "c.component", F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained", F.lit(float(error)).alias("identity_error"))
