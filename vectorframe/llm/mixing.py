"""Mix sources to target weights with a low-discrepancy schedule of equal-word blocks.

The mix is a row of 2**m slots, each holding one block of up to BLOCK_WORDS words.  Slot k goes to
the source whose share of the cumulative targets covers the k-th van der Corput
point, so every stretch of the mix holds the sources in their target shares.
The documents of a source, in a seeded shuffled order, form one long row of
words that is repeated up to the source's target and cut into one block for each
of its slots.  Every source meets its target to the word; one too small for a
slot of its own shares a slot with its neighbour.

Everything is DataFrame operations.  A block's slot follows from its number by a
formula, so no schedule is kept however many slots there are.  Word offsets within a source come from two
levels of running sums, so a source that holds most of the documents is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
#: Most words in a slot's block, but for sources that share a slot.  The number of slots grows with the words of the mix.
BLOCK_WORDS = 1024
#: Parts into which the shuffled order of each source is cut to add up word offsets.
ORDER_PARTS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source.

    sizes: (source, source_size).  Sources in code point order, null last, weigh
    `weights` in turn and divide `share` times all words.  A source gets at most
    `most` times its size; what it cannot take is divided again by weight.
    Adds `source_rank` (from 0), `target` and `share_end` (cumulative share of the targets).
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("fills_at", "source_rank")
    weighed = (
        sizes.withColumn("source_rank", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_rank") % len(weights) + 1).cast("int")).cast("double"))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
    )
    # Sources fill up in the order of limit / weight: if all before one are full, this is what a unit of weight gets.
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    per_weight = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    shared = weighed.withColumn("per_weight", per_weight).withColumn("full", F.col("per_weight") >= F.col("fills_at"))
    unit = F.max(F.when(~F.col("full"), F.col("per_weight"))).over(everything)
    return (
        shared.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * unit))
        .withColumn("share_end", F.sum("target").over(Window.orderBy("source_rank")) / F.sum("target").over(everything))
        .select("source", "source_rank", "source_size", "target", "share_end")
    )


def with_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add `bits` (the mix has 2**bits slots) and the points `first_point` to `end_point` - 1 that a source's share covers.

    `turns` is their number, the source's slots: at least one, and null for a source without a target.
    """
    blocks = F.sum("target").over(Window.partitionBy()) / F.lit(float(block_words))
    slots = F.expr("shiftleft(1L, bits)")
    start = F.coalesce(F.lag("share_end").over(Window.orderBy("source_rank")), F.lit(0.0))
    return (
        targets.withColumn("bits", F.greatest(F.when(blocks > 1, F.ceil(F.log2(blocks))), F.lit(0)).cast("int"))
        .withColumn("first_point", F.least(F.round(start * slots).cast("long"), slots - 1))
        .withColumn("end_point", F.greatest(F.round(F.col("share_end") * slots).cast("long"), F.col("first_point") + 1))
        .withColumn("turns", F.when(F.col("target") > 0, F.col("end_point") - F.col("first_point")))
    )


def slot_of_turn() -> Column:
    """The slot of a source's block number `turn`, from the columns of `with_slots`.

    The k-th van der Corput point is k with its bits reversed.  Of the slots whose
    points the source covers, this is the one of rank `turn`.  It is found bit by
    bit, the highest first: a point's lowest `level` bits are known by then, and so
    is how many covered points go on with a 0.
    """
    zeros = "shiftright(end_point - at.point - 1, level + 1) - shiftright(first_point - at.point - 1, level + 1)"
    one = f"named_struct('turn', at.turn - ({zeros}), 'point', at.point + shiftleft(1L, level), 'slot', at.slot + shiftleft(1L, bits - 1 - level))"
    start = "named_struct('turn', turn, 'point', 0L, 'slot', 0L)"
    return F.expr(f"if(turn is null, null, aggregate(sequence(0, bits), {start}, (at, level) -> if(at.turn < {zeros}, at, {one})).slot)")


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0, block_words: int = BLOCK_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pieces of documents in the mix: one row per document, pass and slot.

    docs: `doc_id`, `text`, `source`; other columns are not read, but for those to
    `keep`.  Returns these, `row` (a number of the input row in this run), `doc_id`, `size` (words; null text has none),
    `source_size`, `target`, `slot`, `pass` and `words` (words of this piece).
    A document that no slot takes has one row with a null slot and 0 words, as
    have documents without words.  Repeated rows are separate documents.  An
    empty table gives no rows.  The same rows give the same mix on every run,
    however they are split and ordered: rows of equal id and text may swap places.
    """
    sized = docs.select(
        *keep, F.monotonically_increasing_id().alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    wanted = F.greatest(F.round("target"), F.lit(1)).cast("long").alias("wanted")
    slots = with_slots(targets, block_words)
    known = slots.select(F.col("source").alias("of"), "source_rank", "source_size", "target", wanted, "bits", "first_point", "end_point", "turns")

    placed = sized.join(known, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", F.pmod("order", F.lit(ORDER_PARTS)))
    parts = placed.groupBy("source_rank", "part").agg(F.sum("size").alias("part_size"))
    running = Window.partitionBy("source_rank").orderBy("part")
    parts = parts.select("source_rank", "part", (F.sum("part_size").over(running) - F.col("part_size")).alias("part_start"))
    within = Window.partitionBy("source_rank", "part").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        placed.withColumn("end", F.sum("size").over(within))
        .join(parts, ["source_rank", "part"])
        .withColumn("end", F.col("end") + F.col("part_start"))
        .withColumn("start", F.col("end") - F.col("size"))
    )
    # Pass p over a source goes on at word p * source_size of its repeated row, which ends after `wanted` words.
    passes = placed.withColumn("pass", F.explode_outer(F.expr("if(size > 0 and start < wanted, sequence(0L, (wanted - 1 - start) div source_size), null)")))
    passes = passes.withColumn("start", F.expr("pass * source_size + start")).withColumn("end", F.expr("least(pass * source_size + end, wanted)"))
    # Turn t takes the words from floor(t * wanted / turns) up to the start of turn t + 1.
    pieces = passes.withColumn("turn", F.explode_outer(F.expr("sequence(((start + 1) * turns - 1) div wanted, (end * turns - 1) div wanted)")))
    words = F.expr("least(end, (turn + 1) * wanted div turns) - greatest(start, turn * wanted div turns)")
    return pieces.withColumn("slot", slot_of_turn()).select(
        *keep, "row", "doc_id", "size", "source_size", "target", "slot", "pass", F.when(F.col("slot").isNotNull(), words).otherwise(0).alias("words")
    )


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all documents takes from each: doc_id, size, source_size, target, taken."""
    pieces = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken")).drop("row")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document once per pass that takes words from it.

    Keeps the columns of docs and adds `mix_pass`, `mix_slot` (its first slot in
    the pass: sort by it to read the mix in order) and `mix_words` (words taken).
    """
    docs = docs.drop("mix_pass", "mix_slot", "mix_words", "mix_key")
    keyed = docs.withColumn("mix_key", F.xxhash64(*docs.columns))
    taken = mix_sources(keyed, keep=("mix_key",)).filter("words > 0").groupBy("mix_key", "row", F.col("pass").alias("mix_pass"))
    taken = taken.agg(F.min("slot").alias("mix_slot"), F.sum("words").alias("mix_words")).drop("row")
    # Rows equal in every column share a key and meet as one; each of them has its own rows in `taken`.
    distinct = keyed.groupBy("mix_key").agg(*(F.first(c).alias(c) for c in docs.columns))
    return distinct.join(taken, "mix_key").drop("mix_key")
