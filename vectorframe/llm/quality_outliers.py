"""Reject documents whose text statistics are far from those of their language and source.

Each text gets a few plain counts.  Ratios of them, transformed to be roughly
symmetric, form a vector; the centre and spread of the vectors of a language
and source are estimated by minimum covariance determinant: concentration steps
that refit mean and covariance to the closest three quarters of the rows.  A
document is rejected if its squared Mahalanobis distance exceeds a limit.

Counts are taken in Arrow batches.  All rows are then added up in the cells of
a fixed grid over the statistics (count, sums, sums of products), and the steps
work on the cells: their number does not grow with the size of a source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.llm.words import IS_SPACE, chunks, find_words, mix, per_text_sum
from vectorframe.session import checkpoint_root

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
LEAST_WORDS = 50
#: Percent of a text's words that may lie in repeated three-word windows.
MOST_REPEATED = 50

#: Expression of each statistic and the least standard deviation it is given, also the width of a
#: grid cell.  Without a floor, a statistic that is 0 in most texts would make any other value an outlier.
FEATURES = {
    "word_length": ("log(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
}
#: Share of rows that the covariance is fitted to, and the factor that makes up for the rows left out (4 statistics, normal data).
CORE_SHARE, CORE_FACTOR = 0.75, 1.6
STEPS = 10
#: Squared distance beyond which a document is rejected: 4 statistics, chance 1e-6 for normal data.
LIMIT = 33.4
#: Groups with fewer rows than this use the estimate of all groups together.
LEAST_ROWS = 100
#: Up to this many groups, the estimates (160 bytes each) are broadcast; more are joined by key.
MOST_BROADCAST = 50_000

COUNTS = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"


def repeated_words(first: np.ndarray, begin: np.ndarray, keys: np.ndarray, size: int, words: int) -> np.ndarray:
    """Mark the words that lie in windows whose key occurs twice or more in one text."""
    text = np.searchsorted(first, begin, side="right").astype(np.uint64)
    order = np.argsort(own := mix(keys + mix(text)), kind="stable")
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(words, bool)
    for k in range(size):
        covered[begin[twice] + k] = True
    return covered


def text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each text of (doc_id, lang, source, text) batches; null text counts as empty."""
    for batch in chunks(batches):
        found = find_words(text := batch.column("text"))
        letters = np.zeros(len(found.data) + 1, np.int64)
        np.cumsum(((found.data & 0xC0) != 0x80) & ~IS_SPACE[found.data], out=letters[1:])
        begin, keys = found.windows(found.hashes(), 3)
        repeated = repeated_words(found.first, begin, keys, 3, len(found.start))
        lines = [[line for line in (t or b"").split(b"\n") if line.strip()] for t in text.cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("doc_id", "lang", "source")),
                pa.array(found.counts, pa.int64()),
                pa.array(np.diff(letters[found.bounds])),
                pa.array(per_text_sum(IS_SYMBOL[found.data], found.bounds)),
                pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
                pa.array(per_text_sum(repeated, found.first)),
                pa.array([len(x) for x in lines], pa.int64()),
            ],
            names=[c.split()[0] for c in COUNTS.split(", ")],
        )


def distance(of: str) -> Column:
    """Squared Mahalanobis distance to the centre and inverse covariance in columns `centre` and `inverse` of struct `of`."""
    names, d = list(FEATURES), len(FEATURES)
    away = [F.col(n) - F.col(f"{of}.centre")[i] for i, n in enumerate(names)]
    return sum((away[i] * away[j] * F.col(f"{of}.inverse")[i * d + j] for i in range(d) for j in range(d)), F.lit(0.0))


def fit(cells: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of a group, from its grid cells."""
    d, floor = len(FEATURES), np.array([f for _, f in FEATURES.values()])
    n, sums, products = cells.n.to_numpy(), np.stack(cells.sums), np.stack(cells.products)
    means = sums / n[:, None]
    centre, inverse = np.empty(d), np.diag(1 / floor**2)
    for i in range(d):
        order = np.argsort(means[:, i], kind="stable")
        centre[i] = means[order, i][np.searchsorted(np.cumsum(n[order]), n.sum() / 2)]
    for _ in range(STEPS):
        away = means - centre
        order = np.argsort(np.einsum("ci,ij,cj->c", away, inverse, away), kind="stable")
        core = order[: np.searchsorted(np.cumsum(n[order]), CORE_SHARE * n.sum()) + 1]
        rows = n[core].sum()
        centre = sums[core].sum(0) / rows
        spread = products[core].sum(0).reshape(d, d) / rows - np.outer(centre, centre)
        inverse = np.linalg.inv(spread * CORE_FACTOR + np.diag(floor**2))
    return pd.DataFrame({"pool": cells.pool[:1], "rows": [n.sum()], "centre": [centre], "inverse": [inverse.ravel()]})


def estimates(rows: DataFrame) -> DataFrame:
    """(pool, rows, centre, inverse) of each group of sound rows, and of all of them together as pool 0."""
    names, cell = list(FEATURES), [f"cell_{n}" for n in FEATURES]
    gridded = rows.withColumns({c: F.floor(F.col(n) / f) for c, (n, (_, f)) in zip(cell, FEATURES.items())})
    add = [F.sum(n) for n in names] + [F.sum(F.col(a) * F.col(b)) for a in names for b in names]
    cells = gridded.groupBy("group", *cell).agg(F.count("*").alias("n"), *(a.alias(f"s{i}") for i, a in enumerate(add)))
    both = cells.withColumn("pool", F.explode(F.array("group", F.lit(0).cast("long"))))
    merged = both.groupBy("pool", *cell).agg(F.sum("n").alias("n"), *(F.sum(f"s{i}").alias(f"s{i}") for i in range(len(add))))
    packed = merged.select("pool", "n", F.array(*(f"s{i}" for i in range(len(names)))).alias("sums"), F.array(*(f"s{i}" for i in range(len(names), len(add)))).alias("products"))
    return packed.groupBy("pool").applyInPandas(fit, "pool long, rows long, centre array<double>, inverse array<double>")


def judge_quality(docs: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Counts and verdict for every row of docs (`doc_id`, `lang`, `source`, `text`; other columns are not read).

    `base_failed`: fewer than 50 words, or more than half of the words in
    repeated three-word windows; such rows are never kept and take no part in
    the estimates.  `distance`: squared Mahalanobis distance, null for them.
    Null text counts as empty, null languages and sources are groups of their
    own, and repeated rows each get their row.  An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    counts = docs.select("doc_id", "lang", "source", "text").mapInArrow(text_counts, COUNTS).checkpoint()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    group = F.xxhash64(F.coalesce("lang", F.lit("\x00")), F.coalesce("source", F.lit("\x00")))
    rows = counts.withColumn("base_failed", failed).withColumn("group", group)
    rows = rows.withColumns({n: F.when(~F.col("base_failed"), F.expr(e)) for n, (e, _) in FEATURES.items()})
    found = estimates(rows.filter("not base_failed")).checkpoint()
    whole = found.filter("pool = 0").select(F.struct("centre", "inverse").alias("estimate")).first()
    own = found.filter(F.col("rows") >= LEAST_ROWS).select(F.col("pool").alias("group"), F.struct("centre", "inverse").alias("own"))
    if own.count() <= MOST_BROADCAST:
        own = F.broadcast(own)
    common = F.lit(None).cast(own.schema["own"].dataType)
    if whole:
        common = F.struct(*(F.array(*map(F.lit, whole.estimate[k])).alias(k) for k in ("centre", "inverse")))
    judged = rows.join(own, "group", "left").withColumn("estimate", F.coalesce("own", common))
    judged = judged.withColumn("distance", F.when(~F.col("base_failed"), distance("estimate")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"), "distance",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for all documents."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
