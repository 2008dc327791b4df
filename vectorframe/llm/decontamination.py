"""Find benchmark passages in documents, allowing for a few edits.

By the q-gram lemma, a passage of m characters with at most k edits shares at
least m - q + 1 - k * q runs of q characters with its original, on diagonals no
further than k apart.  Shared runs are counted per passage in overlapping bands
of diagonals; bands that reach the bound are verified by a banded alignment.

The passages are the query set: an index of them goes to every task, in slices
of bounded size, and the documents are read once per slice without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.llm.words import IS_SPACE, chunks, column_bytes

#: Edits allowed per character of a passage.
EDITS = 0.06
#: Characters in a run, by the least length of a passage for which they leave shared runs after all its edits.
#: Shorter runs occur by chance more often.  A passage shorter than all of these is one run.
RUNS = {36: 12, 8: 8}
#: Bytes of passages in one index; it takes about 25 times as much memory.
SLICE_BYTES = 4 << 20
#: A stretch this long holds at least its share of the shared runs that the lemma asks for.
STRETCH = 64
TABLE_BITS = 22

#: A-Z as a-z, and every kind of space as a blank.
PLAIN = np.array([32 if IS_SPACE[b] else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

MATCH = "doc_id long, item_id long, start int, end int, edits int"


def run_size(size: int) -> int:
    """Characters in the runs by which a passage of `size` bytes is found."""
    return next((run for least, run in RUNS.items() if size >= least), size)


def runs(data: np.ndarray, size: int) -> np.ndarray:
    """A key for every `size` bytes in a row (at most 16), made from the first and the last eight of them."""
    many = len(data) - size + 1
    if many <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    if size < 8:
        return eight[:many] & np.uint64((1 << 8 * size) - 1)
    keys = eight[:many] * np.uint64(0xC2B2AE3D27D4EB4F)
    return (keys ^ (keys >> np.uint64(29))) + eight[size - 8 : size - 8 + many]


def slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


@dataclass
class Index:
    """Passages, the sorted runs of `run` bytes they hold and where: runs[i] stands at places first[i] to first[i + 1] of (item, offset)."""

    run: int
    ids: list[int]
    items: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    runs: np.ndarray
    first: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Index:
        items = [PLAIN[np.frombuffer(text.encode(), np.uint8)] for _, text in rows]
        size = np.array([len(x) for x in items])
        run = run_size(int(size.min()))
        edits = (EDITS * size).astype(int)
        keys = np.concatenate([runs(x, run) for x in items])
        item, offset = np.repeat(np.arange(len(items)), size - run + 1), np.concatenate([np.arange(n - run + 1) for n in size])
        order = np.argsort(keys, kind="stable")
        distinct, first = np.unique(keys[order], return_index=True)
        return cls(run, [i for i, _ in rows], items, edits, size - run + 1 - edits * run, distinct, np.append(first, len(keys)), item[order], offset[order])

    def table(self) -> np.ndarray:
        seen = np.zeros(1 << TABLE_BITS, bool)
        seen[slot(self.runs)] = True
        return seen


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best place of item in text if it takes at most `most` edits.

    Only alignments between diagonals low and high (text position minus item
    position) are tried; the place may begin and end anywhere among them.
    """
    width = high - low + 1
    steps = np.arange(width)
    cost, start = np.zeros(width, np.int64), np.clip(low + steps, 0, len(text))
    cost[(low + steps < 0) | (low + steps > len(text))] = 1 << 20
    padded = np.concatenate([np.zeros(max(0, -low), np.uint8), text, np.zeros(width + len(item) + max(0, high), np.uint8)])
    shift = max(0, -low)
    scale = np.int64(1) << 32
    # Edits and start travel in one number, so that the cheapest alignment brings its start along.
    best, ramp, skipped = cost * scale + start, steps * scale, np.full(width, np.int64(1) << 61)
    first, last = low + shift, len(text) + shift
    for i, letter in enumerate(item):
        wrong = padded[first + i : first + i + width] != letter
        wrong[max(0, last - first - i) :] = True
        wrong[: max(0, -low - i)] = True
        skipped[:-1] = best[1:] + scale
        best = np.minimum(best + wrong * scale, skipped) - ramp
        best = np.minimum.accumulate(best) + ramp
        if best.min() >> 32 > most:
            return None
    k = int(np.argmin(best))
    return int(best[k] >> 32), int(best[k] & (scale - 1)), min(len(text), low + len(item) + k)


def find_passages(batch: pa.RecordBatch, index: Index, table: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(row, item, first byte, end byte, edits) of every passage in the texts of a batch."""
    data, bounds = column_bytes(batch.column("text"))
    data = PLAIN[data]
    keys = runs(data, index.run)
    near = np.flatnonzero(table[slot(keys)])
    place = np.minimum(np.searchsorted(index.runs, keys[near]), len(index.runs) - 1)
    shared = index.runs[place] == keys[near]
    near, place = near[shared], place[shared]
    # A passage has a stretch with its share of the runs, and all its runs are within its length of that.
    share = float((index.least / (np.array([len(x) for x in index.items]) + index.edits)).min())
    ahead = np.searchsorted(near, near + STRETCH) - np.arange(len(near))
    # A passage shorter than a stretch may have fewer runs in all than longer ones have in a stretch.
    dense = near[ahead >= max(1, min(int(share * STRETCH) // 2, int(index.least.min())))]
    reach = max(len(x) for x in index.items) * 2
    close = np.searchsorted(dense, near + reach) > np.searchsorted(dense, near - reach)
    near, place = near[close], place[close]

    many = index.first[place + 1] - index.first[place]
    which = np.repeat(index.first[place], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    item, diagonal = index.item[which], np.repeat(near, many) - index.offset[which]
    text = np.searchsorted(bounds, np.repeat(near, many), side="right") - 1
    band = (diagonal - bounds[text]) // (index.edits[item] + 1)
    found = {}
    # Each diagonal counts for its band and the one before, so every k + 1 neighbouring diagonals share a band.
    both = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
    groups, counts = np.unique(both, axis=1, return_counts=True) if both.size else (both, np.zeros(0, int))
    for t, i, b in groups.T[counts >= index.least[groups[1]]].tolist():
        if (t, i, b - 1) in found:
            continue  # the bands overlap, and this one shows the same place again
        wide = int(index.edits[i]) + 1
        if match := align(index.items[i], data[bounds[t] : bounds[t + 1]], b * wide, (b + 2) * wide - 1, wide - 1):
            edits, start, end = match
            found[t, i, b] = (t, i, start, end, edits)
    return sorted(found.values())


def slices(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Indexes of all passages, each over at most SLICE_BYTES of them that have runs of the same size."""
    rows, size = [], 0
    spark = benchmark.sparkSession
    length = F.octet_length("text")
    run = F.coalesce(*(F.when(length >= least, run) for least, run in RUNS.items()), length).alias("run")
    last = None
    for row in benchmark.filter(length > 0).select("item_id", "text", run).orderBy("run", "item_id", "text").toLocalIterator():
        if rows and (size + len(row.text) > SLICE_BYTES or row.run != last):
            yield spark.sparkContext.broadcast(Index.of(rows))
            rows, size = [], 0
        last = row.run
        rows.append((row.item_id, row.text))
        size += len(row.text)
    if rows:
        yield spark.sparkContext.broadcast(Index.of(rows))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in docs: doc_id, item_id, start and end (characters) and edits.

    docs: `doc_id`, `text`; benchmark: `item_id`, `text`; other columns are not
    read.  Case and kinds of space are not told apart.  Short passages, which allow
    no edit, are found as they are, also within words; empty ones are not
    searched for.  Null texts hold nothing, repeated rows each give their
    matches, and empty tables give no rows.
    """

    def search(shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, table = shared.value, shared.value.table()
            for batch in chunks(batches):
                found = find_passages(batch, index, table)
                letters = {t: np.append(0, np.cumsum((np.frombuffer(batch.column("text")[t].as_py().encode(), np.uint8) & 0xC0) != 0x80)) for t, *_ in found}
                rows = [{"doc_id": batch.column("doc_id")[t].as_py(), "item_id": index.ids[i], "start": int(letters[t][a]), "end": int(letters[t][b]), "edits": e} for t, i, a, b, e in found]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), *((c, pa.int32()) for c in ("start", "end", "edits"))]))

        return run

    matches = docs.sparkSession.createDataFrame([], MATCH)
    for shared in slices(benchmark):
        matches = matches.unionByName(docs.select("doc_id", "text").mapInArrow(search(shared), MATCH))
    return matches


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs, all columns, without the documents that hold a benchmark passage."""

    def drop(shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, table = shared.value, shared.value.table()
            for batch in chunks(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[t for t, *_ in find_passages(batch, index, table)]] = False
                yield batch.filter(pa.array(keep))

        return run

    for shared in slices(benchmark):
        docs = docs.mapInArrow(drop(shared), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark table in all documents."""
    return benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
