"""Column functions for yearly series packed as little-endian float16 binaries.

A packed cell holds one value per day of the year, two bytes each, day 0
first; NaN marks a missing day.  Decoding runs in Arrow batches on the
executors (one NumPy call per batch, never per row) and widens float16
exactly to double.  Cells that are null or of the wrong length decode to null.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAYS_PER_YEAR = 365
# Histogram bins for a missing-day count: 0 to 366 inclusive (one spare bin past a full year).
MISSING_BINS = DAYS_PER_YEAR + 2


def _binary_rows(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split a binary Arrow array into (mask of cells exactly ``width`` bytes long, uint8 matrix of those cells)."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not (pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type)):
        values = values.cast(pa.binary())
    n = len(values)
    ok = pc.fill_null(pc.equal(pc.binary_length(values), width), False).to_numpy(zero_copy_only=False)
    if n == 0 or not ok.any():
        return ok, np.zeros((0, width), dtype=np.uint8)
    buffers = values.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(buffers[1], dtype=offset_type, count=values.offset + n + 1)[values.offset :]
    data = np.frombuffer(buffers[2], dtype=np.uint8)
    starts = offsets[:-1][ok].astype(np.int64)
    m = len(starts)
    if starts[-1] - starts[0] == (m - 1) * width and (m == 1 or bool(np.all(np.diff(starts) == width))):
        matrix = data[starts[0] : starts[0] + m * width].reshape(m, width)
    else:
        matrix = data[starts[:, None] + np.arange(width)]
    return ok, np.ascontiguousarray(matrix)


def decode_float16_matrix(values: pa.Array, days: int = DAYS_PER_YEAR) -> tuple[np.ndarray, np.ndarray]:
    """(valid mask, float64 matrix with NaN for missing days) of the valid cells of a binary Arrow array."""
    ok, raw = _binary_rows(values, 2 * days)
    return ok, raw.view("<f2").astype(np.float64)


def _missing_mask(raw: np.ndarray) -> np.ndarray:
    """Float16 NaN test on the raw little-endian bit patterns: exponent all ones, mantissa non-zero."""
    bits = raw.view("<u2")
    return ((bits & 0x7C00) == 0x7C00) & ((bits & 0x03FF) != 0)


def series_to_arrow_list(values: pa.Array, days: int = DAYS_PER_YEAR) -> pa.Array:
    """Decode packed cells into an Arrow list<double>; NaN days become null elements, bad cells null lists."""
    ok, matrix = decode_float16_matrix(values, days)
    flat = matrix.ravel()
    child = pa.array(flat, type=pa.float64(), mask=np.isnan(flat))
    lengths = np.where(ok, days, 0).astype(np.int32)
    offsets = np.zeros(len(ok) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), child, mask=pa.array(~ok))


def words_to_arrow_list(values: pa.Array, days: int = DAYS_PER_YEAR) -> pa.Array:
    """The same cells read as little-endian int16 values, as an Arrow list<double>; bad cells are null lists."""
    ok, raw = _binary_rows(values, 2 * days)
    offsets = np.concatenate([[0], np.cumsum(np.where(ok, days, 0))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(raw.view("<i2").astype(np.float64).ravel()), mask=pa.array(~ok))


UNPACKERS = {"float16": series_to_arrow_list, "int16": words_to_arrow_list}


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``unpack_series(values, element_type)`` and ``count_missing_days(values)`` callable from SQL.

    The element type is 'float16' or 'int16'; both come as array<double>.
    """

    def unpack(values: pa.Array, kind: pa.Array) -> pa.Array:
        names = kind.unique().to_pylist() or ["float16"]
        if len(names) > 1 or names[0] not in UNPACKERS:
            raise ValueError(f"the element type must be one of {sorted(UNPACKERS)}, not {names}")
        return UNPACKERS[names[0]](values)

    spark.udf.register("unpack_series", F.arrow_udf(unpack, T.ArrayType(T.DoubleType())))
    spark.udf.register("count_missing_days", _missing_udf(DAYS_PER_YEAR))


def missing_counts_to_arrow(values: pa.Array, days: int = DAYS_PER_YEAR) -> pa.Array:
    """Number of NaN days per packed cell as Arrow int32; null for null or wrongly sized cells."""
    ok, raw = _binary_rows(values, 2 * days)
    counts = np.zeros(len(ok), dtype=np.int32)
    counts[ok] = _missing_mask(raw).sum(axis=1)
    return pa.array(counts, type=pa.int32(), mask=~ok)


@lru_cache(maxsize=None)
def _decode_udf(days: int):
    def decode(values: pa.Array) -> pa.Array:
        return series_to_arrow_list(values, days)

    return F.arrow_udf(decode, T.ArrayType(T.DoubleType()))


@lru_cache(maxsize=None)
def _missing_udf(days: int):
    def count(values: pa.Array) -> pa.Array:
        return missing_counts_to_arrow(values, days)

    return F.arrow_udf(count, T.IntegerType())


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_series(col: Column | str, days: int = DAYS_PER_YEAR) -> Column:
    """True when the cell holds exactly ``days`` float16 values; false for null or other lengths."""
    c = _column(col)
    return F.coalesce(F.octet_length(c) == F.lit(2 * days), F.lit(False))


def decode_series(col: Column | str, days: int = DAYS_PER_YEAR) -> Column:
    """array<double> of the daily values, null elements for missing days, null for a bad cell."""
    return _decode_udf(days)(_column(col))


def count_missing(col: Column | str, days: int = DAYS_PER_YEAR) -> Column:
    """int number of missing (NaN) days of a packed cell; null for a null or wrongly sized cell."""
    return _missing_udf(days)(_column(col))


def one_hot(index: Column | str, size: int = MISSING_BINS) -> Column:
    """array<int> of length ``size`` that is 1 at ``index`` and 0 elsewhere; null when the index is null."""
    i = _column(index)
    at = i.try_cast("int")
    zeros = lambda n: F.array_repeat(F.lit(0), n)
    vector = F.concat(zeros(at), F.array(F.lit(1)), zeros(F.lit(size - 1) - at))
    # An index outside the vector, or between two places, marks none.
    return F.when(i.isNotNull(), F.when((at == i) & at.between(0, size - 1), vector).otherwise(zeros(F.lit(size))))
