"""Judge text quality by its perplexity under a Kneser-Ney model of trusted text.

A trigram model with interpolated modified Kneser-Ney smoothing is trained on
documents labelled as good.  The model is a table of counts, keyed by hashed
n-grams and dealt into shards of the key space; probabilities are worked out
from the counts where they are needed.  The model grows with the trusted texts,
so no task holds it: each block of documents asks for the n-grams that it
contains.  Keys and counts travel as sorted, compressed arrays, and blocks are
scored in a few rounds, so the files between steps stay small beside the texts.
Half of the trusted documents train the model.  A document is kept if its
perplexity is not above a high quantile of that of the other half in its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.llm.exchange import BLOCK, BLOCKS_PER_SHARD, in_blocks
from vectorframe.llm.words import Words, chunks, find_words, mix
from vectorframe.session import checkpoint_root, short_lived_shuffles

#: Quantile of trusted perplexities beyond which a document is rejected.
QUANTILE = 0.995
#: Languages with fewer trusted texts to compare with use the quantile of all languages.
LEAST_TEXTS = 30
#: Up to this many languages, their thresholds are broadcast; more are joined by key.
MOST_BROADCAST = 10_000
#: Up to this many ids of training texts are broadcast; with more, texts are shuffled to meet them.
MOST_IDS = 4_000_000
#: Rounds in which blocks are scored: only one round's texts and n-grams are on disk at a time.
ROUNDS = 8
#: Words whose n-grams are sent together, at most: three numbers of so many different words fit in 64 bits.
WORDS_AT_ONCE = 1 << 20
BEGIN, END = np.uint64(0xB3619), np.uint64(0xE0D)

#: Bits of an n-gram's key.  Fewer bits take less room; an unknown n-gram passes for one of a thousand million with probability 4e-6.
KEY_BITS = 48
#: Counts of an n-gram: its uses; as a single word, the different words before it; as a context, the numbers of
#: n-grams that continue it once, twice and more often, and the uses of the last.
USES, BEFORE, ONCE, TWICE, MORE, MORE_USES = KINDS = range(6)
#: A tally is one number of a key, a kind of count and a count, of so many bits.
KIND_BITS, COUNT_BITS = 3, 13
MOST = np.uint64((1 << COUNT_BITS) - 1)
#: Numbers of trigrams and of bigrams with a count of 1 to 4, the same of words, and the number and sum of words' counts.
SEEN = 14
TEXT_GRAMS = "shard int, n long, n_words long, words binary, grams binary"
GRAMS = "block long, shard int, n long, keys binary, counts binary, seen binary"
SCORES = "doc_id long, lang string, n_words long, log_perplexity double"


def key(*words: np.ndarray) -> np.ndarray:
    """One key for each n-gram of hashed words."""
    out = words[0]
    for word in words[1:]:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + word)
    return out >> np.uint64(64 - KEY_BITS)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of keys, so sorted keys of a shard lie close together."""
    return (keys * np.uint64(shards)) >> np.uint64(KEY_BITS)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of numbers, compressed.  Bytes of equal weight lie together, and only those that a column needs are kept."""
    widths = [(int(c.max(initial=0)).bit_length() + 7) // 8 for c in columns]
    planes = [c.view(np.uint8).reshape(len(c), c.itemsize).T[:w] for c, w in zip(columns, widths)]
    rows = np.concatenate(planes, out=np.empty((sum(widths), len(columns[0])), np.uint8))
    return bytes(widths) + pa.compress(rows, codec="zstd", asbytes=True)


def unpacked(data: bytes, count: int, columns: int) -> list[np.ndarray]:
    """The columns of `count` numbers that `packed` made these bytes of, in the least type that holds them."""
    widths, out = list(data[:columns]), []
    size = sum(widths) * count
    planes = np.frombuffer(pa.decompress(data[columns:], size, codec="zstd", asbytes=True) if size else b"", np.uint8).reshape(sum(widths), count)
    for part in np.split(planes, np.cumsum(widths)[:-1]):
        column = part[0] if len(part) else np.zeros(count, np.uint8)
        if len(part) > 1:
            column = column.astype(np.uint32 if len(part) <= 4 else np.uint64)
            for k, plane in enumerate(part[1:], 1):
                column |= plane.astype(column.dtype) << column.dtype.type(8 * k)
        out.append(column)
    return out


def steps(keys: np.ndarray) -> bytes:
    """Sorted keys, packed as the differences between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def from_steps(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(unpacked(data, count, 1)[0], dtype=np.uint64)


def trigrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The two tokens before each token, the token itself, and the index of each text's first token.  An end closes each text."""
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(words.start)) + words.text] = words.hashes()
    one, two = np.append(BEGIN, tokens[:-1]), np.append([BEGIN, BEGIN], tokens[:-2])[: len(tokens)]
    one[first[:-1]] = two[first[:-1]] = BEGIN
    second = first[:-1][np.diff(first) > 1] + 1
    two[second] = BEGIN
    return two, one, tokens, first


def dealt(block: int, shards: int, keys: np.ndarray, counts: list[np.ndarray] | None = None, seen: np.ndarray | None = None) -> pa.Table:
    """One row for each shard with its part of the sorted, distinct keys and their counts.  seen: goes with the first row."""
    of = shard_of(keys, shards)
    first = changes(of)
    ends = np.append(first[1:], len(keys))
    columns = {
        "block": pa.array([block] * len(first), pa.int64()),
        "shard": pa.array(of[first].astype(np.int32)),
        "n": pa.array(ends - first, pa.int64()),
        "keys": pa.array([steps(keys[a:b]) for a, b in zip(first, ends)], pa.binary()),
        "counts": pa.array([packed(*(c[a:b] for c in counts)) if counts else b"" for a, b in zip(first, ends)], pa.binary()),
        "seen": pa.array([seen.tobytes() if seen is not None and k == 0 else b"" for k in range(len(first))], pa.binary()),
    }
    return pa.table(columns)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = reduce(np.logical_or, (c[1:] != c[:-1] for c in columns))
    return np.flatnonzero(new)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Distinct keys in order: for 64-bit numbers, sorting is several times faster than NumPy's own way."""
    keys = np.sort(keys)
    return keys[changes(keys)]


def tallies(keys: np.ndarray, kind: int | np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys with counts above 0 of a kind, in one number each: plain sorting is far faster than sorting one array by another.

    A count that is too large for its bits is split into several tallies.
    """
    marked = ((keys << np.uint64(KIND_BITS)) + np.asarray(kind, np.uint64)) << np.uint64(COUNT_BITS)
    counts = counts.astype(np.uint64)
    if counts.max(initial=0) <= MOST:
        return marked + counts
    full = (counts - np.uint64(1)) // MOST
    return np.append(marked + counts - full * MOST, np.repeat(marked + MOST, full.astype(np.int64)))


def context_tallies(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Tallies of contexts, each continued by an n-gram with this count."""
    more = np.flatnonzero(counts > 2)
    return [tallies(keys, np.minimum(counts, 3) + (ONCE - 1), np.ones_like(counts)), tallies(keys[more], MORE_USES, counts[more])]


def added(parts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys of all tallies in order, and the sums of their counts by kind."""
    every = np.sort(np.concatenate(parts))
    marked = every >> np.uint64(COUNT_BITS)
    first = changes(marked)
    sums = np.add.reduceat(every & MOST, first) if len(every) else every
    marked = marked[first]
    keys = marked >> np.uint64(KIND_BITS)
    first = changes(keys)
    at = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    at += (marked & np.uint64((1 << KIND_BITS) - 1)).astype(np.int64) * len(first)
    counts = np.zeros(len(KINDS) * len(first), np.uint64)
    counts[at] = sums
    return keys[first], list(counts.reshape(len(KINDS), -1))


def opened(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Keys and counts of all rows, by shard.  With one row for each shard, keys are distinct and in order."""
    rows = sorted(zip(*(table.column(name).to_pylist() for name in ("shard", "n", "keys", "counts"))), key=lambda row: row[0])
    none = np.zeros(0, np.uint8)
    keys = np.concatenate([none.astype(np.uint64), *(from_steps(k, n) for _, n, k, _ in rows)])
    return keys, [np.concatenate(parts) for parts in zip([none] * len(KINDS), *(unpacked(c, n, len(KINDS)) for _, n, _, c in rows))]


def joined(bits: int, *numbers: np.ndarray) -> np.ndarray:
    """Numbers of so many bits side by side in one."""
    return reduce(lambda left, right: (left << np.uint64(bits)) + right, (n.astype(np.uint64) for n in numbers))


def parted(bits: int, joint: np.ndarray) -> list[np.ndarray]:
    """The three numbers that `joined` put into one."""
    return [((joint >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)).astype(np.int64) for k in (2, 1, 0)]


def in_order(words: int, *numbers: np.ndarray) -> list[np.ndarray]:
    """Rows of three numbers below `words`, sorted."""
    bits = words.bit_length()
    if 3 * bits <= 64:
        return parted(bits, np.sort(joined(bits, *numbers)))
    order = np.lexsort(numbers[::-1])
    return [n[order] for n in numbers]


class Places:
    """Finds many keys among sorted, distinct ones.  Hashes are spread evenly, so a key's first bits tell about where it is."""

    def __init__(self, keys: np.ndarray, key_bits: int = KEY_BITS):
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(key_bits - bits)
        self.starts = np.zeros((1 << bits) + 1, np.int64)
        np.cumsum(np.bincount((keys >> self.shift).astype(np.int64), minlength=1 << bits), out=self.starts[1:])
        self.keys = np.append(keys, ~np.uint64(0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or the number of known keys if it is not among them."""
        at = self.starts[keys >> self.shift]
        late = np.flatnonzero(self.keys[at] < keys)
        while len(late):
            at[late] += 1
            late = late[self.keys[at[late]] < keys[late]]
        return np.where(self.keys[at] == keys, at, len(self.keys) - 1)


def one_to_four(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def discounts(seen: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more by the modified Kneser-Ney estimates from the numbers of n-grams seen 1 to 4 times."""
    n = [max(1, int(x)) for x in seen]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)])


def fit(texts: DataFrame, shards: int) -> tuple[DataFrame, dict]:
    """Model of (text) rows: its counts, one GRAMS row for each shard, and the discounts and sums that hold for all."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in chunks(batches):
            part = np.stack(trigrams(find_words(batch.column("text"), lower=True))[:3])
            if parts and size + part.shape[1] > WORDS_AT_ONCE:
                yield from grams_of(np.concatenate(parts, axis=1))
                parts, size = [], 0
            parts.append(part)
            size += part.shape[1]
        if size:
            yield from grams_of(np.concatenate(parts, axis=1))

    def grams_of(grams: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, grams.shape[1], WORDS_AT_ONCE):
            two, one, word = grams[:, k : k + WORDS_AT_ONCE]
            # The words before a word are those of the rows above, or the beginning of a text.
            every = np.concatenate([[BEGIN, two[0], one[0]], word])
            words = distinct(every)
            at = Places(words, 64).find(every)
            numbers = np.where(one == BEGIN, at[0], at[2:-1]), at[3:], np.where(two == BEGIN, at[0], at[1:-2])
            # A bigram's uses meet in one shard, and with them those of every trigram that ends with it.
            shard = shard_of(key(one, word), shards).astype(np.min_scalar_type(shards))
            order = np.argsort(shard, kind="stable")
            first, rows, new = changes(shard[order]), [], np.zeros(len(words), np.int64)
            for part in np.split(order, first[1:]):
                own = [n[part] for n in numbers]
                used = distinct(np.concatenate(own))
                new[used] = np.arange(len(used))
                joint = np.sort(joined(len(used).bit_length(), *(new[n] for n in own)))
                rows.append((int(shard[part[0]]), len(part), len(used), steps(words[used]), steps(joint)))
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), types)], ["shard", "n", "n_words", "words", "grams"])

    def count(table: pa.Table) -> pa.Table:
        rows = [(from_steps(words, m), from_steps(grams, n)) for _, n, m, words, grams in zip(*(c.to_pylist() for c in table.columns))]
        words = distinct(np.concatenate([own for own, _ in rows]))
        numbers = [[np.searchsorted(words, own)[n] for n in parted(len(own).bit_length(), grams)] for own, grams in rows]
        one, word, two = in_order(len(words), *map(np.concatenate, zip(*numbers)))
        # Trigrams count their uses; shorter n-grams count the different words they follow.
        first = changes(one, word, two)
        uses = np.diff(np.append(first, len(one)))
        one, word, two = one[first], word[first], words[two[first]]
        first = changes(one, word)
        follows = np.diff(np.append(first, len(one)))
        one, word = words[one], words[word]
        parts = [tallies(key(two, one, word), USES, uses), *context_tallies(key(two, one), uses)]
        one, word = one[first], word[first]
        parts += [tallies(key(one, word), USES, follows), *context_tallies(key(one), follows), tallies(key(word), BEFORE, np.ones_like(follows))]
        seen = np.array(one_to_four(uses) + one_to_four(follows) + [0] * 6)
        return dealt(0, shards, *added(parts), seen)

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = opened(table)
        keys, counts = added([tallies(keys[at], kind, n[at]) for kind, n in enumerate(counts) for at in [np.flatnonzero(n)]])
        seen = np.sum([np.frombuffer(x, np.int64) for x in table.column("seen").to_pylist() if x] + [np.zeros(SEEN, np.int64)], axis=0)
        before = counts[BEFORE]
        seen[8:] = one_to_four(before) + [int((before > 0).sum()), int(before.sum())]
        return dealt(0, shards, keys, counts, seen)

    sent = texts.mapInArrow(send, TEXT_GRAMS).groupBy("shard").applyInArrow(count, GRAMS)
    model = sent.groupBy("shard").applyInArrow(merge, GRAMS).checkpoint()
    seen = np.sum([np.frombuffer(row.seen, np.int64) for row in model.select("seen").toLocalIterator()] + [np.zeros(SEEN, np.int64)], axis=0)
    one, kinds, total = discounts(seen[8:12]), int(seen[12]), int(seen[13])
    taken = one[1] * seen[8] + one[2] * seen[9] + one[3] * (kinds - seen[8] - seen[9])
    unknown = (taken / total if total else 1.0) / (kinds + 1)
    return model, {"discounts": (one, discounts(seen[4:8]), discounts(seen[:4])), "total": max(1, total), "unknown": unknown}


def train(texts: DataFrame) -> dict:
    """The whole model of a few texts, for `log_probabilities`."""
    model, sums = fit(texts, 1)
    return looked_up(sums, *opened(model.toArrow()))


def looked_up(sums: dict, keys: np.ndarray, counts: list[np.ndarray]) -> dict:
    """The model of the n-grams at hand, for `log_probabilities`.  The last value of each array is that of an unknown n-gram."""
    counts = [np.append(n, n.dtype.type(0)) for n in counts]
    less = lambda n, discount: n - discount[np.minimum(n, 3)]
    one, *longer = sums["discounts"]
    once, twice, more, uses = (counts[kind].astype(float) for kind in (ONCE, TWICE, MORE, MORE_USES))
    total = once + 2 * twice + uses
    follows = np.maximum(total, 1)
    back = [np.where(total > 0, (once * d[1] + twice * d[2] + more * d[3]) / follows, 1.0) for d in longer]
    return {
        "places": Places(keys),
        "word": less(counts[BEFORE], one) / sums["total"] + sums["unknown"],
        "total": follows,
        "longer": [(less(counts[USES], discount), b) for discount, b in zip(longer, back)],
    }


def log_probabilities(model: dict, two: np.ndarray, one: np.ndarray, word: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
    """Natural log probability of each word after the two before it, by a model from `looked_up`.

    first: with that of `trigrams`, for all its words, each context is found as the n-gram that ended one word before.
    """
    place = lambda *words: model["places"].find(key(*words))
    grams = place(word), place(one, word), place(two, one, word)
    if first is None:
        contexts = place(one), place(two, one)
    else:
        contexts = tuple(np.append(at[:1], at[:-1]) for at in grams[:2])
        for n, at in enumerate(contexts, 1):
            at[first[:-1]] = place(*[np.array([BEGIN])] * n)
    p = model["word"][grams[0]]
    for (uses, back), context, gram in zip(model["longer"], contexts, grams[1:]):
        p = uses[gram] / model["total"][context] + back[context] * p
    return np.log(p)


def answer(asks: pa.Table, model: pa.Table) -> pa.Table:
    """For each block that asked, those of its n-grams that the model's shard has, with their counts."""
    known, counts = opened(model)
    places, out = Places(known), [asks.slice(0, 0)]
    for block, shard, n, keys in zip(*(asks.column(name).to_pylist() for name in ("block", "shard", "n", "keys"))):
        asked = from_steps(keys, n)
        at = places.find(asked)
        at = at[at < len(known)]
        if len(at):
            out.append(pa.table([[block], [shard], [len(at)], [steps(known[at])], [packed(*(n[at] for n in counts))], [b""]], asks.schema))
    return pa.concat_tables(out)


def perplexities(docs: DataFrame, taught: DataFrame) -> DataFrame:
    """SCORES of all docs by a model of those whose `doc_id` is in `taught`."""
    blocks_of, blocks = in_blocks(docs.select("doc_id", "lang", "text"))
    shards = -(-blocks // BLOCKS_PER_SHARD)
    if taught.count() <= MOST_IDS:
        taught = F.broadcast(taught)
    model, sums = fit(docs.select("doc_id", "text").join(taught, "doc_id").select("text"), shards)

    def ask_grams(table: pa.Table) -> pa.Table:
        # Every other context is an n-gram that ends one word before.
        begin = np.array([BEGIN])
        parts = [key(begin), key(begin, begin)]
        for batch in chunks(iter(table.to_batches())):
            two, one, word, _ = trigrams(find_words(batch.column("text"), lower=True))
            parts += [key(two, one, word), key(one, word), distinct(key(word))]
        return dealt(table.column(BLOCK)[0].as_py(), shards, distinct(np.concatenate(parts)))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, out = looked_up(sums, *opened(answers)), []
        for batch in chunks(iter(table.to_batches())):
            two, one, word, first = trigrams(find_words(batch.column("text"), lower=True))
            total = np.add.reduceat(log_probabilities(known, two, one, word, first), first[:-1])
            count = np.diff(first)
            out.append(pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(count - 1), pa.array(-total / count)], ["doc_id", "lang", "n_words", "log_perplexity"]))
        return pa.Table.from_batches(out)

    scored, rounds = [], min(ROUNDS, blocks)
    for k in range(rounds):
        part = blocks_of.filter(F.col(BLOCK) % rounds == k)
        asks = part.groupBy(BLOCK).applyInArrow(ask_grams, GRAMS)
        answers = asks.groupBy("shard").cogroup(model.groupBy("shard")).applyInArrow(answer, GRAMS)
        # A block without any known n-gram gets no answer, and is scored all the same.
        scored.append(part.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(score, SCORES).checkpoint())
    return reduce(DataFrame.unionAll, scored)


def judge_perplexity(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Perplexity and verdict for every row of docs (`doc_id`, `text`, `lang`; other columns are not read).

    labels: `doc_id` and `quality`; documents with quality 1 are trusted.  Half of
    them, chosen by hash, train the model, and all others set the thresholds.
    Returns doc_id, lang, n_words, perplexity (per word, the end included), threshold (that of the
    document's language) and kept.  Texts without words, null included, are not
    kept.  A language without enough trusted texts, null included, uses the
    threshold of all; without any trusted text everything with words is kept.
    Repeated rows each get their row, and an empty table gives none.
    """
    checkpoint_root(docs.sparkSession)
    taught = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 19)
    trusted = labels.filter("quality = 1 and doc_id is not null").select("doc_id", taught.alias("taught")).distinct()
    with short_lived_shuffles(docs.sparkSession):
        scored = perplexities(docs, trusted.filter("taught").select("doc_id"))
    unseen = scored.join(trusted.filter("not taught"), "doc_id").filter("n_words > 0")
    limit = F.percentile_approx("log_perplexity", quantile, 10_000).alias("limit")
    common = unseen.agg(limit).first().limit
    limits = unseen.groupBy("lang").agg(limit, F.count("*").alias("n")).filter(F.col("n") >= LEAST_TEXTS).withColumnRenamed("lang", "of").drop("n")
    limits = limits.checkpoint()
    if limits.count() <= MOST_BROADCAST:
        limits = F.broadcast(limits)
    judged = scored.join(limits, F.col("lang") == F.col("of"), "left").withColumn("limit", F.coalesce("limit", F.lit(common).cast("double")))
    kept = (F.col("n_words") > 0) & F.coalesce(F.col("log_perplexity") <= F.col("limit"), F.lit(True))
    return judged.select("doc_id", "lang", "n_words", F.exp("log_perplexity").alias("perplexity"), F.exp("limit").alias("threshold"), kept.alias("kept"))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for all documents, trusting those labelled as good."""
    return judge_perplexity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
