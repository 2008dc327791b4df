"""Add up NumPy arrays over all partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Slices in which the arrays of all partitions are added up.
SLICES = 16


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Sum of part(batch) over all rows.

    Each partition adds up its own batches and sends the result in slices.  The
    slices are added up where they meet, so that one array reaches the driver,
    however many partitions there are.  Arrays travel as 32-bit floats.
    """

    def pack(number: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sums.astype(np.float32).tobytes()], pa.binary())], ["slice", "sums"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, sums in enumerate(np.array_split(sum(map(part, batches), np.zeros(size)), SLICES)):
            yield pack(number, sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, packed in zip(batch.column("slice").to_pylist(), batch.column("sums")):
                sums[number] = sums.get(number, 0) + np.frombuffer(packed.as_buffer(), np.float32).astype(float)
        return (pack(*item) for item in sums.items())

    schema = "slice long, sums binary"
    found = rows.mapInArrow(total, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    slices = {r.slice: np.frombuffer(r.sums, np.float32) for r in found}
    return np.concatenate([slices[k] for k in range(SLICES)]).astype(float) if slices else np.zeros(size)
