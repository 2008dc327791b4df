"""Exact and approximate quantiles per group without gathering a group in one task.

The exact rule throughout: the q-quantile of n values is the smallest value v
such that at least q * n values are <= v (a value present in the data).

* ``quantiles_from_counts`` works on (group, value, count) rows and suits
  columns with a bounded number of distinct values (float16 days, years):
  duplicates are merged map-side first, so a hot group costs no more than
  its distinct values.
* ``exact_quantiles`` handles unbounded domains (timings): a quantile
  sketch brackets each target rank in a narrow value band, exact counts
  below the band locate the rank, and only the band's rows are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _fraction(q: float) -> Fraction:
    return Fraction(str(q))


def quantiles_from_counts(counts: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], count: str = "cnt", names: Sequence[str] | None = None) -> DataFrame:
    """One row per group with one column per probability (``names``, default q_<index>) and ``n``.

    The running count over a group's distinct values uses a window that holds
    at most that group's distinct values.
    """
    keys = list(keys)
    names = list(names) if names else [f"q_{k}" for k in range(len(probs))]
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        value,
        F.sum(count).over(w_run).alias("_cum"),
        F.sum(count).over(w_all).alias("_n"),
    )
    aggs = [F.first("_n").alias("n")]
    for q, name in zip(probs, names):
        f = _fraction(q)
        reached = F.col("_cum") * F.lit(f.denominator) >= F.col("_n") * F.lit(f.numerator)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10000, nearest: bool = False) -> DataFrame:
    """(keys, q, value, n): the exact q-quantile of ``value`` per group for every q in ``probs``.

    The quantile is the value at rank ceil(q n) (the smallest value with at
    least q n values at or below it), or with ``nearest`` at the rank closest
    to q n (halves round up, kept within 1..n).

    A Greenwald-Khanna sketch (``percentile_approx`` with rank error n / accuracy)
    gives each target a band [lo, hi] that must contain it; rows below the band
    are counted, rows inside are ranked.  Only about 4 n / accuracy rows per
    group and probability reach the ranking window.
    """
    keys = list(keys)
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        return exact_quantiles(df, ["_all"], value, probs, accuracy, nearest).drop("_all")
    eps = 1.0 / accuracy
    lo_p = [max(q - 2 * eps, 0.0) for q in probs]
    hi_p = [min(q + 2 * eps, 1.0) for q in probs]
    data = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    bands = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", lo_p + hi_p, accuracy).alias("_edges"),
    )
    parts = []
    for idx, q in enumerate(probs):
        f = _fraction(q)
        # A group smaller than the sketch's resolution is ranked whole; for larger ones the
        # band of +/- 2 n / accuracy ranks also covers the neighbouring ranks of the target.
        small = F.col("n") < F.lit(accuracy)
        lo = F.when(small, F.lit(float("-inf"))).otherwise(F.col("_edges")[idx] if lo_p[idx] > 0 else F.lit(float("-inf")))
        hi = F.when(small, F.lit(float("inf"))).otherwise(F.col("_edges")[len(probs) + idx] if hi_p[idx] < 1 else F.lit(float("inf")))
        if nearest:
            target = F.expr(f"greatest(1, least(n, (2 * n * {f.numerator} + {f.denominator}) div {2 * f.denominator}))")
        else:
            target = F.expr(f"(n * {f.numerator} + {f.denominator - 1}) div {f.denominator}")
        parts.append(F.struct(F.lit(float(q)).alias("q"), lo.cast("double").alias("lo"), hi.cast("double").alias("hi"), target.alias("t")))
    # A group's bands travel in one array, so each row is joined once and only rows inside a band are multiplied.
    bands = bands.select(*keys, "n", F.array(*parts).alias("_bands"))
    joined = data.join(bands, keys)
    lower = [F.sum(F.when(F.col("_v") < F.col("_bands")[k]["lo"], 1).otherwise(0)) for k in range(len(probs))]
    below = joined.groupBy(*keys).agg(F.array(*lower).alias("_below"))
    inside = F.filter("_bands", lambda b: (F.col("_v") >= b["lo"]) & (F.col("_v") <= b["hi"]))
    band_rows = joined.select(*keys, "_v", F.explode(inside).alias("_b")).select(*keys, "_v", F.col("_b.q").alias("q"))
    ranked = band_rows.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "q").orderBy("_v")))
    ranks = bands.join(below, keys).select(*keys, "n", F.explode(F.arrays_zip("_bands", "_below")).alias("_z"))
    ranks = ranks.select(*keys, "n", F.col("_z._bands.q").alias("q"), (F.col("_z._bands.t") - F.col("_z._below")).alias("_r"))
    found = ranks.join(ranked, keys + ["q", "_r"], "left")
    checked = F.when(F.col("_v").isNull(), F.raise_error(F.lit("a quantile's rank lies outside its band"))).otherwise(F.col("_v"))
    return found.select(*keys, "q", checked.alias("value"), "n")


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], rank_error: float) -> DataFrame:
    """(keys, q, value): Greenwald-Khanna quantiles with rank error at most ``rank_error`` * n."""
    accuracy = int(math.ceil(1.0 / rank_error))
    agg = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))).groupBy(*keys).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("_qs")
    )
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return agg.select(*keys, F.explode(F.arrays_zip(qs.alias("q"), F.col("_qs").alias("value"))).alias("_z")).select(*keys, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))
