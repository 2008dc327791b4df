"""Remove every passage of SIZE words that also stands somewhere else in the corpus.

Recompression names stretches of words so that copies of a passage share their
inner symbols.  A first exchange counts the symbols of all documents: a window
with an inner symbol that occurs once cannot be repeated.  The remaining
windows, few more than are really repeated, are hashed whole and counted in a
second exchange, which settles them.  Both exchanges send each distinct key
once per block of documents, so copies in any number cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorframe.llm.exchange import ASK, BLOCK, BLOCKS_PER_SHARD, ask, contains, in_blocks, totals, unpack
from vectorframe.llm.recompression import rename
from vectorframe.llm.words import Words, chunks, find_words

SIZE = 35


def tally(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)


def read(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """(batch, its words, their hashes), a piece of the block at a time."""
    for batch in chunks(iter(table.to_batches())):
        words = find_words(batch.column("text"))
        yield batch, words, words.hashes()


def symbols(words: Words, hashes: np.ndarray, size: int):
    begin = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(words.first[1:], words.counts))
    return begin, rename(hashes, np.repeat(words.first[1:], words.counts), begin, size)


def repeated_words(words: Words, hashes: np.ndarray, size: int, repeated: np.ndarray) -> np.ndarray:
    """Mark the words that windows with a repeated hash cover."""
    begin, keys = words.windows(hashes, size)
    begin = begin[contains(repeated, keys)]
    edges = np.bincount(begin, minlength=len(hashes) + 1) - np.bincount(begin + size, minlength=len(hashes) + 1)
    return np.cumsum(edges)[: len(hashes)] > 0


def cut(text: bytes, start: np.ndarray, end: np.ndarray, remove: np.ndarray) -> bytes:
    """The text without the marked words and the space after each run of them."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], remove, [False]])))
    parts, at = [], 0
    for a, b in zip(edge[::2], edge[1::2]):
        parts.append(text[at : start[a]])
        at = start[b] if b < len(start) else end[b - 1]
    return b"".join([*parts, text[at:]])


def remove_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """docs without the words that lie in windows of `size` words occurring twice or more.

    docs: `doc_id` and `text`; all other columns are kept as they are.  Windows
    are judged on the input, in the same document too, and all their
    occurrences go.  Adds `dedup_words` (words before) and `dedup_removed`,
    replacing columns of these names.  Texts without repeats stay byte for
    byte, null stays null with 0 words, and repeated rows repeat each other.
    An empty table gives no rows.
    """
    docs = docs.drop("dedup_words", "dedup_removed", BLOCK)
    blocked, blocks = in_blocks(docs)
    shards = -(-blocks // BLOCKS_PER_SHARD)
    schema = T.StructType([*docs.schema, T.StructField("dedup_words", T.LongType()), T.StructField("dedup_removed", T.LongType())])
    texts = blocked.select(BLOCK, "text")

    def ask_symbols(table: pa.Table) -> pa.Table:
        names = [symbols(words, hashes, size)[1].names for _, words, hashes in read(table)]
        return ask(table.column(BLOCK)[0].as_py(), shards, *tally(names))

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return ask(0, shards, *tally([]))
        shared, asked = unpack(answers)[0], []
        for _, words, hashes in read(table):
            begin, found = symbols(words, hashes, size)
            single = np.append(0, np.cumsum(~contains(shared, found.names)))
            may_repeat = single[found.high] == single[found.low]
            asked.append(words.windows(hashes, size)[1][may_repeat])
        return ask(table.column(BLOCK)[0].as_py(), shards, *tally(asked))

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated, out = unpack(answers)[0], []
        for batch, words, hashes in read(table):
            remove = repeated_words(words, hashes, size, repeated)
            removed = np.add.reduceat(np.append(remove, False), words.first[:-1]) * (words.counts > 0) if len(remove) else words.counts * 0
            text = batch.column("text").to_pylist()
            for i in np.flatnonzero(removed):
                of = slice(words.first[i], words.first[i + 1])
                text[i] = cut(text[i].encode(), words.start[of] - words.bounds[i], words.end[of] - words.bounds[i], remove[of]).decode()
            columns = {n: batch.column(n) for n in batch.schema.names if n != BLOCK} | {"text": pa.array(text, pa.string())}
            out.append(pa.RecordBatch.from_pydict(columns | {"dedup_words": pa.array(words.counts, pa.int64()), "dedup_removed": pa.array(removed, pa.int64())}))
        return pa.Table.from_batches(out)

    by_block = blocked.groupBy(BLOCK)
    shared = totals(texts.groupBy(BLOCK).applyInArrow(ask_symbols, ASK), least=2, counts=False)
    repeated = totals(texts.groupBy(BLOCK).cogroup(shared.groupBy("block")).applyInArrow(ask_windows, ASK), least=2, counts=False)
    return by_block.cogroup(repeated.groupBy("block")).applyInArrow(clean, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document: doc_id, n_words, n_removed and the SHA-256 of the words kept, joined by a space."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", F.col("dedup_words").alias("n_words"), F.col("dedup_removed").alias("n_removed"), F.sha2(kept, 256).alias("kept_sha256"))
