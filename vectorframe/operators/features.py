"""Feature preparation for fixed-length vectors: imputation, standardisation and projection.

Fitting reduces the whole table to per-position statistics (d numbers each)
with the vector accumulators; only those model-sized arrays reach the
driver.  Imputation and standardisation are column expressions that hold the
model's numbers, so no table is joined with it and no row passes through Python;
scores are matrix products in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorframe.operators.vectors import list_matrix, pieces, vector_sums_wide

# Added to a standard deviation before dividing, so a constant position maps to 0.
STD_EPSILON = 1e-10


@dataclass
class PositionStats:
    """Per-position statistics of a vector column: rows, mean of defined values, defined counts."""

    rows: int
    mean: np.ndarray
    defined: np.ndarray


def _list_array(matrix: np.ndarray, ok: np.ndarray) -> pa.Array:
    """Arrow list<double> with one row per entry of ``ok``; rows where ``ok`` is false are null."""
    dim = matrix.shape[1] if matrix.ndim == 2 else 0
    lengths = np.where(ok, dim, 0).astype(np.int64)
    offsets = np.zeros(len(ok) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    child = pa.array(matrix.ravel(), type=pa.float64())
    return pa.LargeListArray.from_arrays(pa.array(offsets), child, mask=pa.array(~ok)).cast(pa.list_(pa.float64()))


def position_means(df: DataFrame, vector: str, dim: int) -> PositionStats:
    """Mean of the defined values at every position (0 where none is defined), in one pass."""
    # One extra position holding 1.0 counts the complete rows in the same pass.
    complete = df.where(F.size(vector) == dim).select(F.lit(0).alias("_g"), F.concat(F.col(vector), F.array(F.lit(1.0))).alias("_v"))
    row = vector_sums_wide(complete, ["_g"], "_v", dim + 1).collect()
    if not row:
        return PositionStats(0, np.zeros(dim), np.zeros(dim, dtype=np.int64))
    rows = int(round(row[0]["total"][dim]))
    total = np.asarray(row[0]["total"][:dim], dtype=np.float64)
    defined = np.asarray(row[0]["defined"][:dim], dtype=np.int64)
    mean = np.divide(total, defined, out=np.zeros(dim), where=defined > 0)
    return PositionStats(rows, mean, defined)


def _elementwise(vector: Column | str, numbers: np.ndarray, apply: Callable[[Column, Column], Column]) -> Column:
    """``apply`` to each element and the number at its position; vectors of another length become null."""
    c = F.col(vector) if isinstance(vector, str) else vector
    return F.when(F.size(c) == len(numbers), F.zip_with(c, F.lit(np.asarray(numbers, dtype=np.float64)), apply))


def impute(vector: Column | str, means: np.ndarray) -> Column:
    """Replace null or NaN elements by the position's mean; vectors of another length become null."""
    return _elementwise(vector, means, lambda x, mean: F.coalesce(F.nanvl(x, mean), mean))


def population_std(df: DataFrame, vector: str, means: np.ndarray) -> np.ndarray:
    """Population standard deviation per position of complete vectors, centred on ``means`` in the same pass."""
    dim = len(means)
    row = vector_sums_wide(df.withColumn("_g", F.lit(0)), ["_g"], vector, dim, squares=True, center_values=means).collect()
    if not row:
        return np.zeros(dim)
    squares = np.asarray(row[0]["squares"], dtype=np.float64)
    defined = np.asarray(row[0]["defined"], dtype=np.float64)
    return np.sqrt(np.divide(squares, defined, out=np.zeros(dim), where=defined > 0))


def standardize(vector: Column | str, means: np.ndarray, stds: np.ndarray, eps: float = STD_EPSILON) -> Column:
    """(x - mean) / (std + eps) per position of complete vectors."""
    centred = _elementwise(vector, means, lambda x, mean: x - mean)
    return F.zip_with(centred, F.lit(np.asarray(stds, dtype=np.float64) + eps), lambda x, scale: x / scale)


def project(vector: Column | str, components: np.ndarray) -> Column:
    """Scores of each vector on the rows of ``components`` (k x d), as array<double> of length k."""
    basis = np.asarray(components, dtype=np.float64)
    dim = basis.shape[1]

    def apply(values: pa.Array) -> pa.Array:
        scores = [_list_array(x @ basis.T, ok) for ok, x in (list_matrix(piece, dim) for piece in pieces([values], dim))]
        return pa.concat_arrays(scores) if scores else pa.array([], pa.list_(pa.float64()))

    return F.arrow_udf(apply, T.ArrayType(T.DoubleType()))(F.col(vector) if isinstance(vector, str) else vector)


def count_missing_elements(vector: Column | str) -> Column:
    """Number of null or NaN elements of an array<double> column (JVM-side)."""
    c = F.col(vector) if isinstance(vector, str) else vector
    return F.size(F.filter(c, lambda x: x.isNull() | F.isnan(x)))
