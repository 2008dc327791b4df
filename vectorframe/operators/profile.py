"""Whole-table and per-group summaries: counts, describe, distinct counts, ranges, histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorframe.functions.series import MISSING_BINS


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n, mean, sample std (null when n < 2), min and max, typed as doubles.

    One aggregation pass computes all columns; the single result row is then
    unpivoted into one row per column.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__std")).alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def group_aggregate(df: DataFrame, keys: Sequence[str], spec: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Apply one or more summary functions to each column of ``spec`` per group.

    Outputs are named ``<function>_<column>`` in lower case, in the order of ``spec``.
    """
    wanted = [(fn, column) for column, fns in spec.items() for fn in ([fns] if isinstance(fns, str) else fns)]
    return df.groupBy(*keys).agg(*(F.call_function(fn, F.col(column)).alias(f"{fn}_{column}".lower()) for fn, column in wanted))


def global_aggregate(df: DataFrame, column: str) -> DataFrame:
    """Whole-table n (non-null), mean, max and min of one column."""
    x = F.col(column)
    return df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.max(x).alias("max"), F.min(x).alias("min"))


def approx_distinct_count(df: DataFrame, column: str, keys: Sequence[str] = (), rsd: float = 0.05, name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values (target relative standard deviation ``rsd``)."""
    agg = F.approx_count_distinct(column, rsd).cast("long").alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def sum_reduce(df: DataFrame, column: str) -> DataFrame:
    """Count and exact total of a numeric column.

    Doubles are summed as DECIMAL(38, 18), so the total does not depend on
    how the rows are split among tasks; it is returned as a double.
    """
    x = F.col(column)
    return df.agg(F.count(x).alias("n"), F.sum(x.cast("decimal(38,18)")).cast("double").alias("total"))


def equal_depth_ranges(df: DataFrame, column: str, buckets: int = 10) -> DataFrame:
    """Split non-null values into ``buckets`` ranges of about equal row count with exact cut points.

    Cut c_i (i = 1..buckets-1) is the smallest value with at least i n / buckets
    rows at or below it; a row's bucket is the number of cuts strictly below its
    value, so equal values stay together.  Work happens on per-value counts
    (merged map-side), so only the distinct values are ranked.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))
    w_run = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy()
    ranked = counts.select(column, "cnt", F.sum("cnt").over(w_run).alias("cum"), F.sum("cnt").over(w_all).alias("n"))
    # c_i < value exactly when the rows strictly below the value already reach i n / buckets.
    bucket = F.least(F.expr(f"((cum - cnt) * {int(buckets)}) div n"), F.lit(buckets - 1)).cast("int")
    return ranked.groupBy(bucket.alias("bucket")).agg(
        F.min(column).alias("low_year" if column == "Year" else "low"),
        F.max(column).alias("high_year" if column == "Year" else "high"),
        F.sum("cnt").alias("n_rows"),
    )


def trial_statistics(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group over non-null values: trials, mean, population std, min, max, and mean -/+ std."""
    x = F.col(value)
    stats = df.where(x.isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("trials"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    return stats.withColumn("low", F.col("mean") - F.col("std")).withColumn("high", F.col("mean") + F.col("std"))


def missing_histogram(df: DataFrame, key: str, n_missing: str, keys_frame: DataFrame | None = None, bins: int = MISSING_BINS) -> DataFrame:
    """Per key and bin 0..bins-1: number of records with that missing count, 0 for empty bins.

    Counts are aggregated first (at most keys x bins rows); each key's counts
    then become one map of at most ``bins`` entries that the dense grid reads
    from.  Joining on the key alone keeps the optimizer from pushing a filter
    on the computed count below the aggregation, which would evaluate it twice.
    """
    counts = df.groupBy(key, n_missing).agg(F.count(F.lit(1)).alias("records"))
    # Null counts (bad records) are dropped inside the array, where the filter cannot be moved below the UDF.
    entries = F.collect_list(F.struct(F.col(n_missing).cast("int").alias("k"), F.col("records").alias("v")))
    per_key = counts.groupBy(key).agg(F.map_from_entries(F.filter(entries, lambda e: e["k"].isNotNull())).alias("_bins"))
    keys_df = keys_frame.select(key) if keys_frame is not None else per_key.select(key)
    grid = keys_df.join(per_key, key, "left").select(key, "_bins", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias(n_missing))
    return grid.select(
        key, F.col(n_missing).cast("int").alias(n_missing),
        F.coalesce(F.try_element_at("_bins", F.col(n_missing)), F.lit(0)).cast("long").alias("records"),
    )


def density_summary(df: DataFrame, keys: Sequence[str], defined: str, sparse_below: float) -> DataFrame:
    """Per group: records, mean defined count per record, and whether that mean is below ``sparse_below``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), F.avg(F.col(defined).cast("double")).alias("mean_defined")
    ).withColumn("sparse", F.col("mean_defined") < F.lit(float(sparse_below)))
