"""Group near-copies: texts linked by 0.8 or more similarity of their five-word shingles.

Candidates come from Order MinHash.  Each text's shingles are labelled with their
occurrence number; a sketch holds the two with the smallest hashes in the order in
which they stand in the text.  Two texts of similarity J share a sketch with chance
J**2, so with ten sketches a link at 0.8 is missed about once in 30,000 times.

Texts with a common sketch meet in one task.  It follows links from text to text,
counting shared shingles through an inverted list, so that only pairs which share
much are looked at and each text is linked once.  A banded alignment of the words
then confirms a link.  Exact copies take part once.  Links of all tasks are joined
to classes by the alternating star method, which needs no more than the links.

A group too large for one task is split into parts.  The best linked text of each
part then meets all parts, which joins most of the group.  What still lies outside
the group's largest class meets every text of the group, so that no link is lost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.llm.words import Rolling, Words, chunks, find_words, mix
from vectorframe.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 10
#: Words that meet in one task, about; larger groups are split, and their parts are compared with each other.
GROUP_WORDS = 1 << 20
#: Up to this many texts, the list of those with a common sketch is broadcast; more are joined by key.
MOST_BROADCAST = 500_000

TEXT = "doc_id long, text_hash long, node long, words long, sketches array<long>"
LINKS = "bucket long, part long, node long, center long"


def text_keys(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A key for each text's whole row of words."""
    return Rolling(hashes).between(words.first[:-1], words.first[1:]).view(np.int64)


def order_sketches(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of text, its SKETCHES keys) for every text with a word.  A text shorter than a shingle is one shingle."""
    begin, keys = words.windows(hashes, SHINGLE)
    text = np.searchsorted(words.first, begin, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    text, keys = np.append(text, short), np.append(keys, text_keys(words, hashes)[short].view(np.uint64))
    order = np.lexsort((keys, text))
    new = np.append(True, (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1]))[: len(keys)]
    occurrence = np.empty(len(keys), np.int64)
    occurrence[order] = np.arange(len(keys)) - np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    place = np.argsort(text, kind="stable")
    labelled, text = mix(keys + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[place], text[place]
    owners, first = np.unique(text, return_index=True)
    many = np.diff(np.append(first, len(text)))
    out = np.empty((len(owners), SKETCHES), np.uint64)
    for k in range(SKETCHES if len(owners) else 0):
        values = mix(labelled ^ np.uint64(0xA24BAED4963EE407 * (k + 1) & (1 << 64) - 1))
        least = []
        for _ in range(2):
            low = np.minimum.reduceat(values, first)
            at = np.flatnonzero(values == np.repeat(low, many))
            at = at[np.append(True, text[at][1:] != text[at][:-1])]
            least.append(at)
            values[at] = np.uint64((1 << 64) - 1)
        early, late = np.minimum(*least), np.maximum(*least)
        out[:, k] = mix(labelled[early] * np.uint64(3) + labelled[late] + np.uint64(k))
    return owners, out.view(np.int64)


def word_edits(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Edit distance of two rows of words if it is at most `most`, by furthest-reaching diagonals within that band."""
    n, m, stops = len(a), len(b), {}

    def slide(k: int, i: int) -> int:
        if k not in stops:
            low, high = max(0, -k), min(n, m - k)
            stops[k] = [*(np.flatnonzero(a[low:high] != b[low + k : high + k]) + low).tolist(), high]
        return stops[k][bisect_left(stops[k], i)]

    reach, edits = {0: slide(0, 0)}, 0
    while reach.get(m - n, -1) < n:
        edits += 1
        if edits > most:
            return None
        step = {}
        for k in range(max(-edits, -n), min(edits, m) + 1):
            i = max(reach.get(k, -2) + 1, reach.get(k - 1, -2), reach.get(k + 1, -2) + 1, 0, -k)
            step[k] = slide(k, min(i, n, m - k))
        reach = step
    return edits


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct shingles of a row of words."""
    size = min(SHINGLE, len(words))
    keys = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k])
    return np.unique(keys)


def link_texts(texts: list[np.ndarray]) -> np.ndarray:
    """For each text the index of the best linked text of those that it is linked with, directly or through others."""
    sets = [shingles(t.astype(np.uint64)) for t in texts]
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(ids, np.cumsum(sizes)[:-1])
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = np.argsort(ids, kind="stable")
    keys, docs = ids[order], owner[order]
    center, waiting, listed = np.full(len(texts), -1), len(texts), len(texts)
    hub = np.arange(len(texts))
    first = np.searchsorted(keys, np.arange(ids.max() + 2))
    for seed in range(len(texts)):
        if center[seed] >= 0:
            continue
        center[seed], queue, best, most = seed, [seed], seed, 0
        waiting -= 1
        while queue and waiting:
            if 2 * waiting < listed:
                left = center[docs] < 0
                keys, docs, listed = keys[left], docs[left], waiting
                first = np.searchsorted(keys, np.arange(len(first)))
            i = queue.pop()
            start, many = first[own[i]], first[own[i] + 1] - first[own[i]]
            found = docs[np.repeat(start - np.cumsum(many) + many, many) + np.arange(many.sum())]
            shared = np.bincount(found, minlength=len(texts))
            close = (center < 0) & (shared >= SIMILARITY * (sizes + sizes[i] - shared))
            before = waiting
            for j in np.flatnonzero(close):
                longest = max(len(texts[i]), len(texts[j]))
                if word_edits(texts[i], texts[j], int((1 - SIMILARITY) * longest)) is not None:
                    center[j] = seed
                    waiting -= 1
                    queue.append(j)
            if before - waiting > most:
                best, most = i, before - waiting
        hub[seed] = best
    return hub[center]


def link_group(table: pa.Table) -> pa.Table:
    """Links of the texts of a group or a part of it: each with the best linked text of its component there."""
    nodes, which = np.unique(table.column("node").to_numpy(), return_index=True)
    rows = table.column("hashes").take(pa.array(which)).to_pylist()
    center = link_texts([np.frombuffer(r, np.uint32) for r in rows])
    bucket, part = (np.full(len(nodes), table.column(c)[0].as_py()) for c in ("bucket", "part"))
    return pa.table({"bucket": bucket, "part": part, "node": nodes, "center": nodes[center]})


def classes(links: DataFrame) -> DataFrame:
    """(node, class): the smallest node that each node of links (node, center) is connected with."""
    edges = links.filter("node != center").select(F.greatest("node", "center").alias("a"), F.least("node", "center").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Large star: every larger neighbour of a node moves to the node's smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(least, "a")
        edges = joined.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low")).distinct().checkpoint()
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("class"))
        before = state


def joined_parts(large: DataFrame, links: DataFrame, found: DataFrame, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The classes `found`, joined by all links between different parts of the same group.

    large: (bucket, part, parts, node, words) of the groups that were split; links: what was linked within parts.
    """
    groups = large.select("bucket", "parts").distinct().checkpoint()
    everywhere = F.explode(F.expr("sequence(0L, parts - 1)"))
    place = ["bucket", "part", "node"]

    linked = links.filter("node != center").join(groups, "bucket").groupBy("bucket", "parts", "part", "center").agg(F.count("*").alias("n"))
    hubs = linked.groupBy("bucket", "parts", "part").agg(F.max_by("center", "n").alias("node"))
    more = link(large.select(place).union(hubs.withColumn("part", everywhere).select(place)))
    found = classes(found.select("node", F.col("class").alias("center")).union(more.select("node", "center")))

    named = large.join(found, "node", "left").withColumn("class", F.coalesce("class", "node"))
    largest = named.groupBy("bucket", "class").agg(F.sum("words").alias("n")).groupBy("bucket").agg(F.max_by("class", "n").alias("largest"))
    rest = named.join(largest, "bucket").filter("class != largest").select("bucket", "parts", "node", "words").checkpoint()
    # Each block of the rest meets each part of its group.
    blocks = rest.groupBy("bucket").agg(F.ceil(2 * F.sum("words") / GROUP_WORDS).alias("blocks"))
    pair = (F.col("block") * F.col("parts") + F.col("part")).alias("part")
    guests = rest.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("bucket", "node"), "blocks")).withColumn("part", everywhere)
    hosts = large.join(blocks, "bucket").withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    more = link(guests.select("bucket", pair, "node").union(hosts.select("bucket", pair, "node")))
    return classes(found.select("node", F.col("class").alias("center")).union(more.select("node", "center")))


def classified(docs: DataFrame) -> DataFrame:
    """near_duplicate_classes with two more columns: text_hash, the xxhash64 of the text, and class, a key of the class."""
    spark = docs.sparkSession
    checkpoint_root(spark)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = find_words(batch.column("text"))
            hashes = words.hashes()
            keys = [[] for _ in range(batch.num_rows)]
            for text, row in zip(*order_sketches(words, hashes)):
                keys[text] = row
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(text_keys(words, hashes)), pa.array(words.counts, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "node", "words", "sketches"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(sketch, TEXT).checkpoint()
    texts = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("words").alias("words"), F.first("sketches").alias("sketches"))
    met = texts.select("node", "doc_id", "words", F.explode("sketches").alias("bucket"))
    # Buckets that hold the same texts are looked at once.
    groups = met.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("words").alias("total"), F.bit_xor("node").alias("held"), F.min("node").alias("low"))
    groups = groups.filter("n > 1").groupBy("n", "total", "held", "low").agg(F.min("bucket").alias("bucket"))
    members = met.join(groups.select("bucket", "total"), "bucket").checkpoint()
    needed = members.select("node", "doc_id").distinct()
    if needed.count() <= MOST_BROADCAST:
        needed = F.broadcast(needed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = find_words(batch.column("text"))
            hashes = words.hashes()
            packed = [h.astype(np.uint32).tobytes() for h in np.split(hashes, words.first[1:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(text_keys(words, hashes)), pa.array(packed, pa.binary())], ["node", "hashes"])

    wanted = needed.select(F.col("doc_id").alias("of")).distinct()
    sequences = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("of")), "left_semi").mapInArrow(encode, "node long, hashes binary")

    def link(placed: DataFrame) -> DataFrame:
        return placed.select("bucket", "part", "node").join(sequences, "node").groupBy("bucket", "part").applyInArrow(link_group, LINKS).checkpoint()

    # Parts take half of what a task can hold, so that texts of other parts have room beside them.
    parts = F.when(F.col("total") > GROUP_WORDS, F.ceil(2 * F.col("total") / GROUP_WORDS)).otherwise(1)
    members = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node", "bucket"), "parts"))
    links = link(members)
    found = classes(links)
    large = members.filter("parts > 1")
    if not large.isEmpty():
        found = joined_parts(large, links, found, link)
    placed = rows.select("doc_id", "text_hash", "node").join(found, "node", "left").withColumn("class", F.coalesce("class", "node"))
    names = placed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(names, "class").select("doc_id", "text_hash", "class", "class_id", "class_size")

def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, class_size) for every row of docs (`doc_id`, `text`; other columns are not read).

    class_id is the smallest doc_id of the document's class.  Texts with the
    same words in a row are one class, empty and null ones too.  Rows with a
    null doc_id are grouped but never name a class that has other rows.
    Repeated rows each get their row, and an empty table gives none.
    """
    return classified(docs).select("doc_id", "class_id", "class_size")


def one_per_class(docs: DataFrame) -> DataFrame:
    """docs, all columns, with one row of each near-duplicate class: one with the class's smallest doc_id."""
    found = classified(docs).checkpoint()
    row = ["doc_id", "text_hash"]
    chosen = found.filter("doc_id <=> class_id").groupBy("class").agg(F.first("doc_id").alias("kept_id"), F.min("text_hash").alias("kept_hash"))
    other = ~(F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")))
    dropped = found.join(chosen, "class").filter(other).select(row).distinct().checkpoint()
    if dropped.count() <= MOST_BROADCAST:
        dropped = F.broadcast(dropped)
    repeated = found.groupBy(row).agg(F.count("*").alias("n")).filter("n > 1").drop("n").checkpoint()

    def same(rows: DataFrame):
        return docs["doc_id"].eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_hash"])

    kept = docs.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    # Rows that are repeated as they are need a choice among equals.
    twice = kept.join(repeated, kept["doc_id"].eqNullSafe(repeated["doc_id"]) & (F.xxhash64(kept["text"]) == repeated["text_hash"]), "left_semi")
    once = kept.join(repeated, kept["doc_id"].eqNullSafe(repeated["doc_id"]) & (F.xxhash64(kept["text"]) == repeated["text_hash"]), "left_anti")
    return once.unionByName(twice.dropDuplicates(["doc_id", "text"]))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
