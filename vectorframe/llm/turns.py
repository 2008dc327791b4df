"""Conversations as streams of turns.

A conversations table has a row per turn: conv_id, turn, role, text.  Turns are
in order of `turn`, null first; turns with the same number are ordered by role
and text, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text handed to Spark at a time.
BATCH_CHARS = 1 << 22


def in_order(turns: DataFrame, *more: str) -> DataFrame:
    """conv_id, turn, role, text and `more` columns, with the turns of a conversation one after the other in one partition.

    Tasks read them as a stream, so a long conversation takes time but not memory.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    return turns.select("conv_id", "turn", "role", "text", *more).repartition("conv_id").sortWithinPartitions(*order)


def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation's id and its rows, from batches in which they stand together.  The id is the first column."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about BATCH_CHARS characters."""
    held, size = [], 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size >= BATCH_CHARS:
            yield pack()
            held, size = [], 0
    if held:
        yield pack()
