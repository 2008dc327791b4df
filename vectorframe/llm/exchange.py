"""Count keys over all documents and bring the totals back to where the documents are.

Documents are grouped into blocks of a few megabytes of text.  Each block sends
its distinct keys once, with its own counts, packed into one row per shard of
the key space; a shard adds up the counts and answers every block that asked.
A key that is everywhere is therefore sent once per block, not once per use.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorframe.llm.words import mix

#: Bytes of text in a block.  Larger blocks send fewer keys, as each sends its distinct ones, but take more memory.
BLOCK_BYTES = 8 << 20
#: Blocks per shard: keys are packed in longer rows, at more memory for a shard.
BLOCKS_PER_SHARD = 4
#: Column that holds a document's block.
BLOCK = "exchange_block"

TOP, SIZE = -1, -2
ASK = "block long, shard int, keys binary, counts binary"
ANSWER = "block long, keys binary, counts binary"


def in_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """docs with the column BLOCK, and the number of blocks, in proportion to the bytes of text.

    The block depends on key and text only, so a task that is run again puts every row where it was.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(key, text), F.lit(blocks))), blocks


def ask(block: int, shards: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Rows that ask for the totals of distinct `keys`, of which the block itself has `counts`."""
    shard = mix(keys ^ np.uint64(0x5DEECE66D)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    of, first = np.unique(shard[order], return_index=True)
    pack = lambda x: pa.array([p.tobytes() for p in np.split(x[order], first[1:])] if len(of) else [], pa.binary())
    columns = [pa.array(np.full(len(of), block)), pa.array(of.astype(np.int32)), pack(keys.astype(np.uint64)), pack(counts.astype(np.int32))]
    return pa.Table.from_arrays(columns, names=["block", "shard", "keys", "counts"])


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the answers, sorted, and their totals, if they were asked for."""
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    keys, counts = join("keys", np.uint64), join("counts", np.int64)
    order = np.argsort(keys)
    return keys[order], counts[order] if len(counts) else counts


def totals(asks: DataFrame, least: int = 0, top: int = 0, counts: bool = True) -> DataFrame:
    """Answer each block with its keys whose total over all blocks is at least `least`, and with the totals if `counts`.

    top: each shard adds a row for block TOP with its `top` most frequent keys,
    and one for block SIZE whose two keys are its number of keys with a total
    above 0 and the sum of the totals.
    """

    def add(table: pa.Table) -> pa.Table:
        packed = table.column("keys").to_pylist()
        keys = np.frombuffer(b"".join(packed), np.uint64)
        own = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32)
        distinct, which = np.unique(keys, return_inverse=True)
        # Sums of 32-bit counts are exact in 64-bit floats up to 2**53.
        sums = np.bincount(which, own, len(distinct)).astype(np.int64)
        total = sums[which]
        known = total >= least
        ends = np.cumsum([len(p) // 8 for p in packed])
        split = lambda x: pa.array([p[k].tobytes() for p, k in zip(np.split(x, ends[:-1]), np.split(known, ends[:-1]))], pa.binary())
        answers = [table.column("block").combine_chunks(), split(keys), split(total) if counts else pa.array([b""] * table.num_rows, pa.binary())]
        answers = pa.Table.from_arrays(answers, names=["block", "keys", "counts"])
        if not top:
            return answers
        most = np.argsort(-sums, kind="stable")[:top]
        size = np.array([(sums > 0).sum(), sums.sum()], np.uint64)
        more = {"block": [TOP, SIZE], "keys": [distinct[most].tobytes(), size.tobytes()], "counts": [sums[most].tobytes(), bytes(16)]}
        return pa.concat_tables([answers, pa.table(more, answers.schema)])

    return asks.groupBy("shard").applyInArrow(add, ANSWER)


def contains(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is among the ordered ones."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys
