"""The trie of conversations: which beginnings they share, and how much text that saves.

A conversation is a path of turns; a node is a distinct beginning of such paths.
Paths are sorted and cut into ranges of about equal size.  Only beginnings of the
paths at the cuts, the skeleton, can have conversations on both sides of a cut.  The
skeleton is small and every task holds it.  A task walks its sorted range once,
finishes all other nodes, and gives its share of each skeleton node; the shares are
then added up.  Equal conversations are told apart by id, so a conversation that is
repeated a billion times is cut as well, and the first node, which has them all,
costs one row per range.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorframe.llm.turns import to_batches
from vectorframe.session import work_path

#: Conversations in a range, about.
RANGE = 100_000
#: Sampled conversations per range, from which the cuts are chosen.
SAMPLES = 10
#: Bytes of a path for each turn: 12 of a digest of role and text, 4 of the text's length.
STEP = 16
#: Sorts before all ids and stands for a missing one.
NO_ID = -(1 << 63)

SHARES = pa.schema(
    [(name, pa.int64()) for name in ("node", "parent", "range", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "chars")]
    + [("ends_sha256", pa.string()), ("ends", pa.string())]
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def spark_schema(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {'string' if f.type == pa.string() else 'long'}" for f in schema)


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """conv_id and path, one row per conversation: STEP bytes for each turn, in order of turn (null first)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)), 1, 2 * STEP - 8)
    step = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0")).alias("key"))
    rows = turns.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), step.alias("step"))
    if ids is not None:
        named = ids.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    keys = F.transform(F.sort_array(F.collect_list("step")), lambda s: s.key)
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(keys, "")).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    k = 0
    while k + STEP <= min(len(a), len(b)) and a[k : k + STEP] == b[k : k + STEP]:
        k += STEP
    return k // STEP


def choose_cuts(sample: list[tuple[bytes, int]], ranges: int) -> list[tuple[bytes, int]]:
    """At most ranges - 1 cuts of about equal distance in a sorted sample.

    A cut is no longer than it must be to tell its neighbours in the sample apart.
    """
    cuts = set()
    for k in range(1, ranges):
        at = k * len(sample) // ranges
        if at:
            (before, _), (path, conv_id) = sample[at - 1], sample[at]
            cuts.add((path, conv_id) if path == before else (path[: (shared_turns(before, path) + 1) * STEP], NO_ID))
    return sorted(cuts)


@dataclass
class Skeleton:
    """The trie of the cuts.  Node 0 is the root; a node's parent has a smaller number."""

    children: dict[tuple[int, bytes], int] = field(default_factory=dict)
    parents: list[int] = field(default_factory=lambda: [-1])

    def add(self, path: bytes) -> None:
        node = 0
        for k in range(0, len(path), STEP):
            step = node, path[k : k + STEP]
            if step not in self.children:
                self.children[step] = len(self.parents)
                self.parents.append(node)
            node = self.children[step]


@dataclass
class Node:
    """A node while the task walks through its conversations."""

    skeleton: int | None
    step: bytes
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[str] = field(default_factory=list)
    waiting: list[list] = field(default_factory=list)

    @property
    def chars(self) -> int:
        return int.from_bytes(self.step[-4:], "big")


def walk(rows: Iterator[tuple[int, bytes, int]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of SHARES for (range, path, conv_id) in that order.

    A finished node's children wait for it, as they name its smallest id.  Nodes
    below the skeleton name their parent's number there instead.
    """
    opened: list[Node] = []
    before, place = b"", None

    def close() -> Iterator[tuple]:
        node, depth = opened.pop(), len(opened)
        parent = opened[-1] if opened else None
        if node.skeleton is not None:
            above = skeleton.parents[node.skeleton]
            yield node.skeleton, above, place, node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.chars, None, ",".join(node.ends)
            return
        n_leaves = node.n_leaves or 1
        saved = node.saved + (node.n_convs - 1) * node.chars
        parent.n_children += 1
        parent.n_leaves += n_leaves
        parent.saved += saved
        ends = hashlib.sha256(",".join(node.ends).encode()).hexdigest()
        done = [None, parent.skeleton, place, node.conv_id, depth, None, node.n_convs, node.n_children, n_leaves, saved, None, ends, None]
        for child in node.waiting:
            child[5] = node.conv_id
            yield tuple(child)
        if parent.skeleton is None:
            parent.waiting.append(done)
        else:
            yield tuple(done)

    for now, path, conv_id in rows:
        stay = shared_turns(before, path) + 1 if now == place else 0
        while len(opened) > stay:
            yield from close()
        place, before = now, path
        if not opened:
            opened.append(Node(0, b""))
        for k in range(STEP * (len(opened) - 1), len(path), STEP):
            step, above = path[k : k + STEP], opened[-1].skeleton
            opened.append(Node(None if above is None else skeleton.children.get((above, step)), step))
        own = None if conv_id == NO_ID else conv_id
        for node in opened:
            node.n_convs += 1
            if own is not None and (node.conv_id is None or own < node.conv_id):
                node.conv_id = own
        if own is not None:
            opened[-1].ends.append(str(own))
    while opened:
        yield from close()


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations.

    ids: conversations (conv_id) that count even if they have no turn.

    Returns conv_id, the smallest id of the conversations that begin so; depth, the
    number of turns; parent_conv_id, the conv_id of the beginning that is a turn
    shorter (null for the root); n_convs; n_children; n_leaves, the beginnings below
    or at this one that no conversation continues; saved_tokens, the code points
    that need not be stored or computed again below or at this one; ends_sha256 over
    the ids, ascending and joined by commas, of the conversations that end here.

    Null roles and texts count as empty.  Repeated rows are turns of their own.  Rows
    without conv_id are one conversation that counts but has no id.  Other columns
    are left out.  An empty table has no root, so it gives no rows.
    """
    spark = turns.sparkSession
    stored = work_path(spark, "conversation-paths")
    conversation_paths(turns, ids).write.parquet(stored)
    paths = spark.read.parquet(stored)

    count = paths.count()
    ranges = max(-(-count // RANGE), min(count // SAMPLES, spark.sparkContext.defaultParallelism))
    sample = sorted((bytes(r.path), r.conv_id) for r in paths.sample(min(1.0, ranges * SAMPLES / max(count, 1)), seed=7).collect()) if ranges > 1 else []
    cuts = choose_cuts(sample, ranges)
    skeleton = Skeleton()
    for path, _ in cuts:
        skeleton.add(path)

    def find_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bisect_right(cuts, (path, conv_id)) for path, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), batch.column("path"), batch.column("conv_id")], ["range", "path", "conv_id"])

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return to_batches(walk(rows, skeleton), SHARES)

    ranged = paths.select("path", "conv_id").mapInArrow(find_range, "range long, path binary, conv_id long")
    ordered = ranged.repartitionByRange(len(cuts) + 1, "range").sortWithinPartitions("range", "path", "conv_id")
    written = work_path(spark, "conversation-nodes")
    ordered.mapInArrow(shares, spark_schema(SHARES)).write.parquet(written)
    found = spark.read.parquet(written)

    top = add_shares(found.where("node is not null"), skeleton)
    above = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    rest = found.where("node is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top.select(RESULT).unionByName(rest.select(RESULT))


def add_shares(shares: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Whole skeleton nodes from the ranges' shares.

    Ids of conversations that end at a node are hashed in the order of the ranges,
    as a stream.  The rest is summed by Spark; then one task adds children to
    parents, with one row per skeleton node, which are no more than the turns at the cuts.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            node = digest = None
            for batch in batches:
                for now, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                    if now != node:
                        if digest:
                            yield node, digest.hexdigest()
                        node, digest, between = now, hashlib.sha256(), ""
                    if ends:
                        digest.update((between + ends).encode())
                        between = ","
            if digest:
                yield node, digest.hexdigest()

        return to_batches(rows(), pa.schema([("node", pa.int64()), ("ends_sha256", pa.string())]))

    ends = shares.select("node", "range", "ends").repartition("node").sortWithinPartitions("node", "range").mapInArrow(digest, "node long, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = shares.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("chars").alias("chars"), *sums).join(ends, "node")
    parents = skeleton.parents

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
        for k in sorted(nodes, reverse=True):
            node = nodes[k]
            node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
            node["n_leaves"] = node["n_leaves"] or 1
            if k:
                above = nodes[parents[k]]
                above["n_children"] += 1
                above["n_leaves"] += node["n_leaves"]
                above["saved_tokens"] += node["saved_tokens"]
        rows = ((k, *(n[c] if c != "parent_conv_id" else nodes[parents[k]]["conv_id"] if k else None for c in RESULT)) for k, n in nodes.items())
        return to_batches(rows, whole_schema)

    whole_schema = pa.schema([("node", pa.int64()), *((c, pa.string() if c == "ends_sha256" else pa.int64()) for c in RESULT)])
    return whole.coalesce(1).mapInArrow(climb, spark_schema(whole_schema))
