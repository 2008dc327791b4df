"""Principal components of per-group covariance matrices.

The covariance arrives as long rows (key, i, j, value), upper triangle or
full; its size depends on the vector length only.  Each group's d x d matrix
is assembled and decomposed in one executor task (``applyInArrow``), so the
driver never holds a matrix and groups decompose in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in descending order and unit eigenvectors as rows, each signed so its largest-magnitude entry is positive."""
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(values)[::-1]
    values = values[order]
    vectors = vectors[:, order].T.copy()
    if len(vectors):
        lead = vectors[np.arange(len(vectors)), np.argmax(np.abs(vectors), axis=1)]
        vectors *= np.where(lead < 0, -1.0, 1.0)[:, None]
    return values, vectors


def grouped_eigen(
    matrix_rows: DataFrame,
    keys: Sequence[str],
    dim: int,
    row: str = "row",
    i: str = "i",
    top: int | None = None,
    with_loadings: bool = True,
    scale: float = 1.0,
) -> DataFrame:
    """Per group: ``component`` (1-based), ``eigenvalue`` (descending), ``trace`` and ``loadings``.

    ``matrix_rows`` holds one row per group and matrix row ``i`` with the
    array ``row`` of that row's dim entries; null entries count as 0.
    ``top`` keeps the first components only; ``scale`` multiplies the matrix
    first (e.g. 1 / (n - 1)).
    """
    keys = list(keys)
    fields = [T.StructField(k, matrix_rows.schema[k].dataType) for k in keys] + [
        T.StructField("component", T.IntegerType()),
        T.StructField("eigenvalue", T.DoubleType()),
        T.StructField("trace", T.DoubleType()),
    ]
    if with_loadings:
        fields.append(T.StructField("loadings", T.ArrayType(T.DoubleType())))
    schema = T.StructType(fields)
    source = matrix_rows.select(*keys, F.col(i).alias("_i"), F.col(row).alias("_row"))

    def decompose(key: tuple, table: pa.Table) -> pa.Table:
        m = np.zeros((dim, dim))
        index = table.column("_i").to_numpy(zero_copy_only=False).astype(np.int64)
        rows = table.column("_row").combine_chunks()
        flat = pc.list_flatten(rows).cast(pa.float64()).to_numpy(zero_copy_only=False)
        matrix = flat.reshape(len(index), dim)
        m[index] = np.where(np.isnan(matrix), 0.0, matrix)
        m = (m + m.T) / 2.0
        m *= scale
        if with_loadings:
            values, vectors = symmetric_eigen(m)
        else:
            values = np.sort(np.linalg.eigvalsh(m))[::-1]
        count = dim if top is None else min(top, dim)
        trace = float(np.trace(m))
        columns = {}
        for k_index, k in enumerate(keys):
            columns[k] = pa.array([key[k_index].as_py()] * count, type=table.schema.field(k).type)
        columns["component"] = pa.array(np.arange(1, count + 1, dtype=np.int32))
        columns["eigenvalue"] = pa.array(values[:count])
        columns["trace"] = pa.array(np.full(count, trace))
        if with_loadings:
            flat_out = vectors[:count].ravel()
            offsets = np.arange(0, (count + 1) * dim, dim, dtype=np.int32)
            columns["loadings"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat_out))
        return pa.table(columns)

    return source.groupBy(*keys).applyInArrow(decompose, schema)


def explained_variance(eigen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``ratio`` = eigenvalue / trace and ``cumulative`` = running sum of ratios by component.

    The window spans one group's components (at most the vector length), so it stays small.
    """
    w = Window.partitionBy(*keys).orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ratio = F.when(F.col("trace") != 0, F.col("eigenvalue") / F.col("trace"))
    return eigen.withColumn("ratio", ratio).withColumn("cumulative", F.sum("ratio").over(w))
