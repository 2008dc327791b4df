"""Top-k, bottom-k, semi joins on frequent keys and per-group limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_counts(df: DataFrame, key: str, name: str = "n_rows") -> DataFrame:
    """Rows per value of ``key`` (a NULL key is its own group), partial counts merged map-side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def ranked_limit(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank`` column.

    Planned as a distributed top-k (``TakeOrderedAndProject``); the rank is
    numbered over the k survivors only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_frequent(df: DataFrame, key: str, k: int, count: str = "n_rows") -> DataFrame:
    """The k most frequent non-null keys with their counts, ties by key ascending, with ``rank``."""
    counts = group_counts(df.where(F.col(key).isNotNull()), key, count)
    return ranked_limit(counts, [F.col(count).desc(), F.col(key).asc()], k)


def least_frequent(df: DataFrame, key: str, k: int, count: str = "n_rows") -> DataFrame:
    """The k least frequent non-null keys with their counts, ties by key ascending, with ``rank``."""
    counts = group_counts(df.where(F.col(key).isNotNull()), key, count)
    return ranked_limit(counts, [F.col(count).asc(), F.col(key).asc()], k)


def keep_top_categories(df: DataFrame, key: str, k: int) -> DataFrame:
    """All rows whose ``key`` is among the k most frequent (semi join).

    The kept keys are at most k rows, so broadcasting them is bounded by k
    whatever the table size.
    """
    top = most_frequent(df, key, k).select(key)
    return df.join(F.broadcast(top), on=key, how="left_semi")


# Parts in which the first rows of a group are found before the parts' winners meet.
GROUP_PARTS = 64


def largest_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based rank.

    The rank filters let Spark keep only k rows per group in each task before a
    shuffle.  Tasks are first brought together in ``GROUP_PARTS`` parts, so the
    final sort of a group takes that many times k rows at most, however many
    tasks there are.
    """
    parted = df.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(GROUP_PARTS)))
    first = parted.withColumn(rank, F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))).where(F.col(rank) <= k)
    last = F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("int")
    return first.drop("_part", rank).withColumn(rank, last).where(F.col(rank) <= k)
