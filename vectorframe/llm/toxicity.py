"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Labels say which documents are toxic, not which words.  Words are labelled from
them first: in a toxic document, the words whose beginnings or whole form occur
in many toxic and hardly any clean documents.  A two-label field over word and
prefix features is then fitted to these labelled words by gradient steps, each
summed over the partitions of the training sample.  Forward-backward marginals
give the chance of every word to be toxic; the highest one is the document's
score, and runs of words above one half are its offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.llm.sums import summed
from vectorframe.llm.words import Words, chunks, find_words

#: Texts of each label that the model learns from, at most (chosen by hash).
SAMPLE_TEXTS = 2500
#: Hashed features: the word and its first bytes.
FEATURE_BITS = 18
PREFIXES = (3, 4, 5, 6)
#: A word form marks toxic texts if its share of them is so many times its share of clean ones.
LIFT = 20
STEPS, RATE, DECAY = 25, 0.7, 3.0
LANES = 512

SCORED = "doc_id long, held_out boolean, score double, predicted int, starts array<int>, ends array<int>"


@dataclass
class Field:
    """Weight of label 1 per feature, log weights of label pairs [before][after], and log weight of starting with label 1."""

    weights: np.ndarray
    pairs: np.ndarray
    start: float


def recur(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + d[t]) with a[0] = c[0] = 0, for non-negative terms.

    The sequence is cut into lanes that advance together: one pass composes each
    lane's steps into a single map, the maps give each lane's first value, and a
    second pass fills in the rest.
    """
    n = len(a)
    width = -(-n // LANES)
    pad = lambda x, fill: np.concatenate([x, np.full(width * LANES - n, fill)]).reshape(LANES, width).T.copy()
    a, b, c, d = pad(a, 1.0), pad(b, 0.0), pad(c, 0.0), pad(d, 1.0)
    p, q, r, s = np.ones(LANES), np.zeros(LANES), np.zeros(LANES), np.ones(LANES)
    for t in range(width):
        p, q, r, s = a[t] * p + b[t] * r, a[t] * q + b[t] * s, c[t] * p + d[t] * r, c[t] * q + d[t] * s
        total = p + q + r + s
        p, q, r, s = p / total, q / total, r / total, s / total
    x = np.ones(LANES)
    for lane in range(1, LANES):
        before = x[lane - 1]
        x[lane] = (p[lane - 1] * before + q[lane - 1]) / (r[lane - 1] * before + s[lane - 1])
    out = np.empty((width, LANES))
    for t in range(width):
        out[t] = x = (a[t] * x + b[t]) / (c[t] * x + d[t])
    return out.T.reshape(-1)[:n]


def marginals(field: Field, scores: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(chance of label 1, forward ratio, backward ratio) of each word.  begins marks the first word of each text."""
    odds, pair = np.exp(np.clip(scores, -30, 30)), np.exp(field.pairs)
    go = ~begins
    forward = recur(odds * pair[1, 1] * go, odds * np.where(begins, np.exp(field.start), pair[0, 1]), pair[1, 0] * go, np.where(begins, 1.0, pair[0, 0]))
    # From the last word to the first: what follows word t, or nothing where the next word begins a text.
    last, after = np.append(begins[1:], True)[::-1], np.append(odds[1:], 1.0)[::-1]
    backward = recur(pair[1, 1] * after * ~last, np.where(last, 1.0, pair[1, 0]), pair[0, 1] * after * ~last, np.where(last, 1.0, pair[0, 0]))[::-1]
    both = forward * backward
    return both / (1 + both), forward, backward


def features(words: Words) -> np.ndarray:
    """Feature numbers, one row per word."""
    keys = [words.hashes(), *(words.prefixes(n) for n in PREFIXES)]
    return np.stack([((k ^ np.uint64(i)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for i, k in enumerate(keys)], 1)


def first_words(words: Words) -> np.ndarray:
    begins = np.zeros(len(words.start), bool)
    begins[words.first[:-1][words.counts > 0]] = True
    return begins


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic) batches as one row per chunk: feature numbers, word counts and labels of its texts."""
    for batch in chunks(batches):
        words = find_words(batch.column("text"), lower=True)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int32)
        packed = (features(words), words.counts.astype(np.int32), toxic)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], ["features", "counts", "toxic"])


def decode(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(features, index of each word's text, labels of the texts) of each row that `encode` made."""
    for row in batch.to_pylist():
        ids, counts, toxic = (np.frombuffer(row[k], np.int32) for k in ("features", "counts", "toxic"))
        if len(ids):
            yield ids.reshape(-1, 1 + len(PREFIXES)), np.repeat(np.arange(len(counts)), counts), toxic


def text_counts(batch: pa.RecordBatch) -> np.ndarray:
    """Number of clean, then of toxic texts with each feature, and of each kind of text."""
    size = 1 << FEATURE_BITS
    out = np.zeros(2 * size + 2)
    for ids, text, toxic in decode(batch):
        for column in ids.T:
            seen = np.unique(text << FEATURE_BITS | column)
            out[:-2] += np.bincount((seen & (size - 1)) + size * (toxic[seen >> FEATURE_BITS] == 1), minlength=2 * size)
        out[-2:] += np.bincount(toxic == 1, minlength=2)
    return out


def word_labels(ids: np.ndarray, text: np.ndarray, toxic: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Label 1 for the words of toxic texts whose mark is at least half the text's strongest."""
    mark = marks[ids].max(1) * (toxic[text] == 1)
    strongest = np.zeros(len(toxic))
    np.maximum.at(strongest, text, mark)
    return ((mark > 0) & (2 * mark >= strongest[text])).astype(float)


def fit_field(sample: DataFrame) -> Field:
    """Learn from the rows that `encode` made; they are read once per step, so they should be few and persisted."""
    size = 1 << FEATURE_BITS
    counts = summed(sample, text_counts, 2 * size + 2)
    clean, toxic = counts[:size] / max(1, counts[-2]), counts[size : 2 * size] / max(1, counts[-1])
    marks = np.where((toxic > LIFT * clean) & (counts[size : 2 * size] > 1), toxic, 0).astype(np.float32)
    field = Field(np.full(size, -0.5), np.array([[0.0, -2.0], [0.0, 0.0]]), -2.0)
    if not counts[-2:].all():
        return field
    squares = np.full(size + 5, 1e-8)
    context = sample.sparkSession.sparkContext
    marked = context.broadcast(marks)
    for _ in range(STEPS):
        # Executors keep a file of every broadcast for a while, so a step sends no more than it must.
        shared = context.broadcast((field.weights.astype(np.float32), field.pairs, field.start))

        def gradient(batch: pa.RecordBatch) -> np.ndarray:
            field = Field(*shared.value)
            out, pair = np.zeros(size + 5), np.exp(field.pairs)
            for ids, text, toxic in decode(batch):
                begins = np.append(True, text[1:] != text[:-1])
                label, scores = word_labels(ids, text, toxic, marked.value), field.weights[ids].sum(1)
                chance, forward, backward = marginals(field, scores, begins)
                for column in ids.T:
                    out[:size] += np.bincount(column, label - chance, size)
                go = np.flatnonzero(~begins)
                before, now, odds = forward[go - 1], backward[go], np.exp(np.clip(scores[go], -30, 30))
                both = np.stack([pair[0, 0] + 0 * now, pair[0, 1] * odds * now, before * pair[1, 0], before * pair[1, 1] * odds * now])
                seen = np.bincount((2 * label[go - 1] + label[go]).astype(int), minlength=4)
                out[size : size + 4] += seen - (both / both.sum(0)).sum(1)
                out[-1] += (label - chance)[begins].sum()
            return out

        slope = summed(sample, gradient, size + 5)
        shared.destroy()
        slope[:size] -= DECAY * field.weights
        squares += slope**2
        move = RATE * slope / np.sqrt(squares)
        field = Field(field.weights + move[:size], field.pairs + move[size : size + 4].reshape(2, 2), field.start + move[-1])
    return field


def spans(chance: np.ndarray, words: Words) -> tuple[list, list]:
    """Character offsets at which runs of words above one half begin and end, per text."""
    starts, ends = [[] for _ in words.counts], [[] for _ in words.counts]
    tagged, begins = chance >= 0.5, first_words(words)
    before, after = np.append(False, tagged[:-1]) & ~begins, np.append(tagged[1:] & ~begins[1:], False)
    first, last = np.flatnonzero(tagged & ~before), np.flatnonzero(tagged & ~after)
    if len(first):
        letters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        text = words.text[first]
        origin = letters[words.bounds[text]]
        for t, a, b in zip(text, letters[words.start[first]] - origin, letters[words.end[last]] - origin):
            starts[t].append(int(a))
            ends[t].append(int(b))
    return starts, ends


def fold() -> Column:
    """Fifth that a document belongs to; the model never learns from documents in fifth 0."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))


def best_chances(field: Field, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Highest chance of a toxic word in each text (0 without words), and the chance of each word."""
    best, chance = np.zeros(len(words.counts)), np.zeros(0)
    if len(words.start):
        chance, _, _ = marginals(field, field.weights[features(words)].sum(1), first_words(words))
        np.maximum.at(best, words.text, chance)
    return best, chance


def score_texts(docs: DataFrame, field: Field) -> DataFrame:
    """Score (doc_id, held_out, text) rows; null and empty texts score 0 and have no spans."""
    shared = docs.sparkSession.sparkContext.broadcast((field.weights.astype(np.float32), field.pairs, field.start))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Field(*shared.value)
        for batch in chunks(batches):
            words = find_words(batch.column("text"), lower=True)
            best, chance = best_chances(field, words)
            found = spans(chance, words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(best), pa.array((best >= 0.5).astype(np.int32)), *(pa.array(x, pa.list_(pa.int32())) for x in found)],
                ["doc_id", "held_out", "score", "predicted", "starts", "ends"],
            )

    return docs.select("doc_id", "held_out", "text").mapInArrow(score, SCORED)


def learn(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Field:
    """Fit the field to labelled documents that are not held out; see toxic_documents."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)").filter(fold() != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, sample_texts / max(1, sizes.get(1, 0))).otherwise(sample_texts / max(1, sizes.get(0, 0)))
    # About twice sample_texts rows, so they are broadcast and the documents stay where they are.
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").repartition(docs.sparkSession.sparkContext.defaultParallelism)
    sample = texts.mapInArrow(encode, "features binary, counts binary, toxic binary").persist()
    field = fit_field(sample)
    sample.unpersist()
    return field


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs, all columns, without the documents that are predicted to be toxic."""
    field = learn(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast((field.weights.astype(np.float32), field.pairs, field.start))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Field(*shared.value)
        for batch in chunks(batches):
            yield batch.filter(pa.array(best_chances(field, find_words(batch.column("text"), lower=True))[0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def toxic_documents(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Toxicity of every row of docs (`doc_id`, `text`; other columns are not read).

    labels: `doc_id` and `toxic` (1 or 0; rows with null in either are not used).
    The model learns from labelled documents whose crc32(doc_id) mod 5 is not 0,
    at most about `sample_texts` of each label; the others are `held_out`.
    `score` is between 0 and 1, `predicted` is 1 from 0.5 on, and `starts` and
    `ends` are the character offsets of offending spans.  Without labels of both
    kinds, every score is low.  Repeated rows each get their row.
    """
    held_out = F.coalesce(fold() == 0, F.lit(False))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), learn(docs, labels, sample_texts))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels table."""
    scored = toxic_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", "held_out", "score", "predicted")
