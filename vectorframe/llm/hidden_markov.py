"""Score texts with a hidden Markov model over words, beside a plain word-frequency score.

Every token belongs to a class: each of the FREQUENT most frequent words is its
own class, all other words share one.  Hidden states emit classes; a rarer word
then has its smoothed share of the rare words, the same in every state.  The
probabilities of all known words and one unknown word add up to 1.

Baum-Welch counts train the model.  Every round takes them from all training
texts, summed over the partitions, until the likelihood hardly rises.  Scores come from the scaled forward recursion over whole
texts.  Word counts cover all training texts and reach the documents through
the exchange of `exchange.py`, so no task holds the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.llm.exchange import ASK, BLOCK, BLOCKS_PER_SHARD, SIZE, TOP, ask, contains, in_blocks, totals, unpack
from vectorframe.llm.sums import summed
from vectorframe.llm.words import Words, chunks, find_words
from vectorframe.session import checkpoint_root

STATES = 8
FREQUENT = 1 << 16
#: Training rounds at most, each over all training texts.
ROUNDS = 21
#: Training ends when a round raises the log-likelihood by less than this part of it.
GAIN = 0.001
#: Training cuts texts into stretches of this many tokens, which read OVERLAP more on both sides; scoring does not.
STRETCH = 128
OVERLAP = 8
#: The most frequent words, after which the model starts with states of their own.
COMMON = 64
#: Added to every expected count.
PRIOR = 0.01
END = np.uint64(0xE0D0F7E87)

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_sum double, model_score double"


@dataclass
class Model:
    """start[s], moves[from][to] and emits[class][s]; the last class holds all rarer words.  words: sorted hashes of the others."""

    words: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(contains(self.words, tokens), np.searchsorted(self.words, tokens), len(self.words)).astype(np.int32)


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each closed by END, and the index of each text's first token."""
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(words.start)) + words.text] = words.hashes()
    return tokens, first


def expected_counts(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of starts, moves and emissions, and the log10 probability of all tokens, as one flat array.

    Texts are cut into stretches of STRETCH tokens that advance together.  A
    stretch also reads OVERLAP tokens before and after its own, after which the
    state hardly depends on what lies further away.
    """
    size, states = len(model.words) + 1, len(model.start)
    start, pairs, table = (x.astype(np.float32) for x in (model.start, model.moves, model.emits))
    ones = np.ones((states, 1), np.float32)
    cuts = -(-np.diff(first) // STRETCH)
    nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    own = np.repeat(first[:-1], cuts) + STRETCH * nth
    last = np.repeat(first[1:], cuts)
    own_end = np.minimum(own + STRETCH, last)
    begin = own - OVERLAP * (nth > 0)
    length = np.minimum(own_end + OVERLAP, last) - begin
    order = np.argsort(-length, kind="stable")
    begin, length, own, own_end, nth = (x[order] for x in (begin, length, own, own_end, nth))
    alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left").tolist()

    forward, seen, counted, chances = [], [], [], 0.0
    for t, n in enumerate(alive):
        at = begin[:n] + t
        counted.append((at >= own[:n]) & (at < own_end[:n]))
        seen.append(table[classes[at]])
        now = (start if t == 0 else forward[-1][:n] @ pairs) * seen[-1]
        scale = now @ ones
        forward.append(now / scale)
        chances += np.log10(scale[counted[-1]]).sum(dtype=float)
    starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((size, states))
    after = np.ones((len(length), states), np.float32)
    where, chance = [], []
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        state = forward[t] * after[:n]
        state *= counted[t][:, None] / (state @ ones)
        where.append(classes[begin[:n] + t])
        chance.append(state)
        if t == 0:
            starts = state[nth[:n] == 0].sum(0, dtype=float)
        else:
            ahead = seen[t] * after[:n]
            back = ahead @ pairs.T
            before = forward[t - 1][:n]
            moves += before.T @ (ahead * (counted[t][:, None] / ((before * back) @ ones)))
            after[:n] = back / (back @ ones)
    if where:
        where, chance = np.concatenate(where), np.concatenate(chance)
        emits = np.stack([np.bincount(where, chance[:, s], size) for s in range(states)], 1)
    return np.concatenate([starts, (moves * model.moves).ravel(), emits.ravel(), [chances]])


def first_counts(classes: np.ndarray, first: np.ndarray, common: np.ndarray, size: int) -> np.ndarray:
    """Emission counts to start from, laid out as in `expected_counts`.

    The most frequent word of a text, which tells its language, picks half of a
    token's state, and whether the word before it is a `common` one the rest.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, uses = np.unique(text * size + classes, return_counts=True)
    uses[keys % size == size - 1] = 0
    order = np.lexsort((keys, -uses, keys // size))
    most = keys[order][np.append(True, np.diff(keys[order] // size) > 0)[: len(keys)]] % size
    language = np.zeros(len(first) - 1, np.int64)
    language[np.diff(first) > 0] = (most * 2654435761 >> 7) % (STATES // 2)
    after_common = np.append(False, common[classes[:-1]])[: len(classes)]
    after_common[first[:-1][first[:-1] < len(classes)]] = False
    emits = np.bincount(classes * STATES + 2 * language[text] + after_common, minlength=size * STATES)
    return np.concatenate([np.zeros(STATES + STATES**2), emits, [0.0]])


def refit(model: Model, counts: np.ndarray) -> Model:
    states = len(model.start)
    start, moves, emits = np.split(counts[:-1] + PRIOR, [states, states + states**2])
    moves, emits = moves.reshape(states, states), emits.reshape(-1, states)
    return Model(model.words, start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def train(texts: DataFrame, words: np.ndarray, common: np.ndarray) -> Model:
    """Fit the model to the texts of all rows, until a round no longer raises their likelihood by GAIN.

    words: sorted hashes of the words that are classes of their own; common: those of the most frequent ones.
    """
    size = len(words) + 1
    flat = np.full(STATES, 1 / STATES)
    stay = np.where(np.eye(STATES, dtype=bool), 0.93, 0.07 / (STATES - 1))
    length = STATES * (1 + STATES + size) + 1
    context = texts.sparkSession.sparkContext
    known = context.broadcast(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            tokens, first = tokens_of(find_words(batch.column("text"), lower=True))
            packed = (Model(known.value, flat, stay, stay).classes(tokens), first.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], ["classes", "first"])

    def added(count) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            rows = ((np.frombuffer(r["classes"], np.int32), np.frombuffer(r["first"], np.int32).astype(np.int64)) for r in batch.to_pylist())
            return sum((count(*row) for row in rows), np.zeros(length))

        return summed(joined, part, length)

    encoded = texts.mapInArrow(encode, "classes binary, first binary").persist()
    # Each task sends one array of counts a round, so there are no more tasks than cores.
    joined = encoded.coalesce(context.defaultParallelism)
    is_common = np.append(np.isin(words, common), False)
    counts = added(lambda classes, first: first_counts(classes, first, is_common, size))
    emits = counts[STATES + STATES**2 : -1].reshape(-1, STATES)
    emits = emits + 0.1 * emits.mean(1, keepdims=True) + PRIOR
    model, before = Model(words, flat, stay, emits / emits.sum(0)), -np.inf
    for _ in range(ROUNDS):
        shared = context.broadcast(model)
        counts = added(lambda classes, first: expected_counts(shared.value, classes, first))
        shared.destroy()
        model = refit(model, counts)
        gain, before = counts[-1] - before, counts[-1]
        if gain <= GAIN * abs(before):
            break
    encoded.unpersist()
    return model


def log_likelihood(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each text's classes, by the scaled forward recursion."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length, out = first[:-1][order], length[order], np.zeros(len(length))
    steps = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(steps), side="left").tolist()
    state = None
    for t in range(steps):
        n = alive[t]
        state = (model.start if t == 0 else state[:n] @ model.moves) * model.emits[classes[begin[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        out[:n] += np.log10(scale)
    result = np.empty(len(length))
    result[order] = out
    return result


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of every row of docs (`doc_id`, `text`; other columns are not read).

    Rows whose crc32(doc_id) mod 7 is 2 are `held_out`; the model and all counts
    come from the others (a null doc_id counts as one of them).  A text's tokens
    are its words, A-Z lower-cased, and one end.  `n_known` tokens occur in the
    training texts, which have `train_tokens` in all.  `base_score` is the log10
    probability by add-one word frequencies, `score` that by the model.  Null
    and empty texts are an end alone.  Repeated rows each get their row, and
    an empty table gives none.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    docs, blocks = in_blocks(docs.select("doc_id", held_out.alias("held_out"), "text"))
    shards = -(-blocks // BLOCKS_PER_SHARD)

    def ask_tokens(table: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in chunks(iter(table.to_batches())):
            tokens, first = tokens_of(find_words(batch.column("text"), lower=True))
            taught = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
            distinct, which = np.unique(tokens, return_inverse=True)
            parts.append((distinct, np.bincount(which, taught, len(distinct))))
        keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return ask(table.column(BLOCK)[0].as_py(), shards, keys, np.bincount(which, np.concatenate([c for _, c in parts]), len(keys)))

    answers = totals(docs.groupBy(BLOCK).applyInArrow(ask_tokens, ASK), least=1, top=4 * FREQUENT // shards + 100).checkpoint()
    sizes = [np.frombuffer(r.keys, np.uint64) for r in answers.filter(F.col("block") == SIZE).toLocalIterator()]
    kinds, tokens = (int(sum(s[i] for s in sizes)) for i in (0, 1))
    top = [(np.frombuffer(r.keys, np.uint64), np.frombuffer(r.counts, np.int64)) for r in answers.filter(F.col("block") == TOP).toLocalIterator()]
    keys, counts = (np.concatenate([np.zeros(0, kind), *(t[i] for t in top)]) for i, kind in ((0, np.uint64), (1, np.int64)))
    most = np.argsort(-counts, kind="stable")[:FREQUENT]
    most = most[counts[most] > 1]
    rare_tokens, rare_kinds = tokens - int(counts[most].sum()), kinds - len(most)

    texts = docs.filter("not held_out").select("text")
    shared = spark.sparkContext.broadcast(train(texts, np.sort(keys[most]), keys[most[:COMMON]]))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        model, (known, count), out = shared.value, unpack(answers), []
        for batch in chunks(iter(table.to_batches())):
            tokens, first = tokens_of(find_words(batch.column("text"), lower=True))
            distinct, which = np.unique(tokens, return_inverse=True)
            # Words without an answer do not occur in the training texts.
            seen = np.append(count, 0)[np.where(contains(known, distinct), np.searchsorted(known, distinct), len(known))]
            classes = model.classes(distinct)
            more = np.log10(seen + 1.0)
            rare = np.where(classes == len(model.words), more - np.log10(rare_tokens + rare_kinds + 1.0), 0)
            add = lambda x: np.add.reduceat(x[which], first[:-1])
            model_score = log_likelihood(model, classes[which], first) + add(rare)
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(first)), pa.array(add((seen > 0).astype(np.int64))), pa.array(add(more)), pa.array(model_score)]
            out.append(pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORES.split(", ")]))
        return pa.Table.from_batches(out)

    scored = docs.groupBy(BLOCK).cogroup(answers.filter("block >= 0").groupBy("block")).applyInArrow(score, SCORES)
    total = float(np.log10(tokens + kinds + 1.0))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_sum") - F.col("n_tokens") * total).alias("base_score"), F.col("model_score").alias("score"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
