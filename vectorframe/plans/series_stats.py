"""Statistics of the daily values of the core weather elements, tolerant of missing days.

Groups are the six core element codes matched exactly (or, regionally, the
state and code); rows count only with a valid packed series, repeats each
time.  Every pass reads the packed bytes straight into Arrow-batched NumPy
accumulators: per-day sums and counts, value counts, and the day-by-day
product matrices.  Shuffles carry per-task partials whose size depends on the
number of groups and days (365 and 365 x 366 / 2), never on the number of
records.  One pass over the records gives products, counts and means together:
packed values have 11 significant bits, so double sums of their products lose
nothing that centring them afterwards would show.  Each group's covariance is
decomposed on an executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorframe.functions.codes import CORE_CODES, hash_sample, seeded_key
from vectorframe.functions.series import DAYS_PER_YEAR, count_missing, is_valid_series
from vectorframe.operators import pca, quantiles, vectors
from vectorframe.plans.decode_sql import DAILY_VALUES_CTE, MISSING_PER_ROW_CTE
from vectorframe.sources import tables

# Quantile levels of the tail report: 0.1%, 1%, 99% and 99.9%.
TAIL_LEVELS = {"low1000": 0.001, "low100": 0.01, "high100": 0.99, "high1000": 0.999}
SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.01
# Largest number of ranks generated from one (group, value) row at a time.
RANK_CHUNK = 10_000
_CORE_IN = ", ".join(f"'{c}'" for c in CORE_CODES)


def core_series(weather: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows of the core codes (exact match) with a valid packed series."""
    rows = weather.where(F.col("Measurement").isin(list(CORE_CODES)) & is_valid_series("Values")).select("Measurement", *extra, "Values")
    return tables.spread_if_narrow(rows)


def sampled(rows: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Reproducible record sample by md5 of '<seed>:<Station>:<Year>' (rows with null Year are never sampled)."""
    return rows.where(hash_sample(seeded_key(seed, F.col("Station"), F.col("Year")), fraction))


def day_sums(series: DataFrame, keys: Sequence[str], dim: int = DAYS_PER_YEAR) -> DataFrame:
    """(keys, day, total, defined, mean): per-day sums of defined values, every day present for every group."""
    sums = vectors.vector_sums(series, keys, "Values", dim)
    return sums.select(
        *keys,
        F.col("pos").alias("day"),
        F.col("total"),
        F.col("defined"),
        F.try_divide(F.col("total"), F.col("defined")).alias("mean"),
    )


def spread(squares: Column, total: Column, count: Column) -> Column:
    """Sum of squared deviations from the mean, from plain sums (never below 0)."""
    return F.when(count > 0, F.greatest(squares - total * total / count, F.lit(0.0)))


def position_means_frame(weather: DataFrame) -> DataFrame:
    return day_sums(core_series(weather), ["Measurement"])


def position_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code and day: total, defined count and mean of defined values (the mean annual curve)."""
    return position_means_frame(tables.weather(spark, sf_dir))


POSITION_MEANS_SQL = (
    "WITH " + DAILY_VALUES_CTE.strip() + f"""
SELECT "Measurement", day::INTEGER AS day, coalesce(sum(value), 0)::DOUBLE AS total, count(value)::BIGINT AS defined,
       (sum(value) / nullif(count(value), 0))::DOUBLE AS mean
FROM daily WHERE "Measurement" IN ({_CORE_IN}) GROUP BY 1, 2"""
)


def position_variance_frame(weather: DataFrame, keys: Sequence[str] = ("Measurement",)) -> DataFrame:
    keys = list(keys)
    series = core_series(weather, [k for k in keys if k != "Measurement"])
    sq = vectors.vector_sums(series, keys, "Values", DAYS_PER_YEAR, squares=True)
    return sq.select(
        *keys,
        F.col("pos").alias("day"),
        F.col("defined"),
        (spread(F.col("squares"), F.col("total"), F.col("defined")) / F.col("defined")).alias("var"),
    )


def position_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code and day: defined count and population variance of the defined values."""
    return position_variance_frame(tables.weather(spark, sf_dir))


POSITION_VARIANCE_SQL = (
    "WITH " + DAILY_VALUES_CTE.strip() + f"""
SELECT "Measurement", day::INTEGER AS day, count(value)::BIGINT AS defined, var_pop(value)::DOUBLE AS var
FROM daily WHERE "Measurement" IN ({_CORE_IN}) GROUP BY 1, 2"""
)


def value_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code: count, mean and population std of all defined daily values, from one pass."""
    series = core_series(tables.weather(spark, sf_dir))
    sums = vectors.vector_sums(series, ["Measurement"], "Values", DAYS_PER_YEAR, squares=True)
    stats = sums.groupBy("Measurement").agg(*(F.sum(c).alias(c) for c in ("defined", "total", "squares")))
    return stats.select(
        "Measurement",
        F.col("defined").cast("long").alias("n_values"),
        F.try_divide(F.col("total"), F.col("defined")).alias("mean"),
        F.sqrt(spread(F.col("squares"), F.col("total"), F.col("defined")) / F.col("defined")).alias("std"),
    )


VALUE_MOMENTS_SQL = (
    "WITH " + DAILY_VALUES_CTE.strip() + f"""
SELECT "Measurement", count(value)::BIGINT AS n_values, avg(value)::DOUBLE AS mean, stddev_pop(value)::DOUBLE AS std
FROM daily WHERE "Measurement" IN ({_CORE_IN}) GROUP BY 1"""
)


def tail_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code: exact 0.1%, 1%, 99% and 99.9% points of the defined daily values."""
    series = core_series(tables.weather(spark, sf_dir))
    counts = vectors.element_value_counts(series, ["Measurement"], "Values", DAYS_PER_YEAR)
    out = quantiles.quantiles_from_counts(counts, ["Measurement"], "value", list(TAIL_LEVELS.values()), names=list(TAIL_LEVELS))
    return out.where(F.col("n") > 0).select("Measurement", *TAIL_LEVELS)


TAIL_QUANTILES_SQL = (
    "WITH " + DAILY_VALUES_CTE.strip() + f""",
counts AS (SELECT "Measurement", value, count(*) AS cnt FROM daily
           WHERE "Measurement" IN ({_CORE_IN}) AND value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, sum(cnt) OVER (PARTITION BY "Measurement" ORDER BY value) AS cum,
                  sum(cnt) OVER (PARTITION BY "Measurement") AS n FROM counts)
SELECT "Measurement",
       min(value) FILTER (WHERE cum * 1000 >= n * 1) AS low1000,
       min(value) FILTER (WHERE cum * 100 >= n * 1) AS low100,
       min(value) FILTER (WHERE cum * 100 >= n * 99) AS high100,
       min(value) FILTER (WHERE cum * 1000 >= n * 999) AS high1000
FROM ranked GROUP BY 1"""
)


def approx_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code: deciles of the defined daily values, each within rank error 0.01 n.

    Float16 values take at most 65,536 distinct values, so counting them per
    code and reading the deciles off the running counts is both exact and
    cheaper than feeding every day into a sketch.
    """
    series = core_series(tables.weather(spark, sf_dir))
    counts = vectors.element_value_counts(series, ["Measurement"], "Values", DAYS_PER_YEAR)
    levels = [k / 10 for k in range(1, 10)]
    names = [f"d{k}" for k in range(1, 10)]
    wide = quantiles.quantiles_from_counts(counts, ["Measurement"], "value", levels, names=names).where(F.col("n") > 0)
    pairs = F.array(*[F.struct(F.lit(q).alias("q"), F.col(n).alias("value")) for q, n in zip(levels, names)])
    return wide.select("Measurement", F.explode(pairs).alias("_p")).select("Measurement", "_p.q", "_p.value")


def ranked(counts: DataFrame, value: str) -> DataFrame:
    """(Measurement, rank, value): every value as often as ``cnt`` says, ranked from 1 in ascending order.

    Equal values are interchangeable, so ranks follow from running counts: no
    group is sorted row by row, and no array holds more than ``RANK_CHUNK`` ranks.
    """
    run = Window.partitionBy("Measurement").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    based = counts.withColumn("_before", F.sum("cnt").over(run) - F.col("cnt"))
    chunks = based.withColumn("_chunk", F.explode(F.expr(f"sequence(0L, (cnt - 1) div {RANK_CHUNK})")))
    first = F.col("_before") + F.col("_chunk") * RANK_CHUNK + 1
    last = F.col("_before") + F.least(F.col("cnt"), (F.col("_chunk") + 1) * RANK_CHUNK)
    return chunks.select("Measurement", F.explode(F.sequence(first, last)).alias("rank"), value)


def sorted_value_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code: the defined values of a reproducible 1% record sample, with their rank in sorted order."""
    w = tables.weather(spark, sf_dir)
    rows = sampled(w.where(F.col("Measurement").isin(list(CORE_CODES)) & is_valid_series("Values")))
    return ranked(vectors.element_value_counts(rows.select("Measurement", "Values"), ["Measurement"], "Values", DAYS_PER_YEAR), "value")


def weather_series_sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The records of the reproducible 1% sample behind the two sample reports."""
    w = tables.weather(spark, sf_dir)
    rows = sampled(w.where(F.col("Measurement").isin(list(CORE_CODES)) & is_valid_series("Values")))
    return rows.select("Station", "Measurement", "Year", "loaded_at", "Values")


WEATHER_SERIES_SAMPLE_ROWS_SQL = f"""SELECT "Station", "Measurement", "Year", loaded_at, "Values" FROM weather_series
WHERE "Measurement" IN ({_CORE_IN}) AND octet_length("Values") = {2 * DAYS_PER_YEAR} AND "Year" IS NOT NULL
  AND ('0x' || substr(md5('42:' || "Station" || ':' || "Year"::VARCHAR), 1, 8))::UBIGINT < 42949672.96"""


def missing_count_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code: missing-day counts of the same reproducible 1% record sample."""
    w = tables.weather(spark, sf_dir)
    rows = sampled(w.where(F.col("Measurement").isin(list(CORE_CODES)) & is_valid_series("Values")))
    return rows.select("Measurement", "Station", "Year", "loaded_at", count_missing("Values").alias("n_missing"))


MISSING_COUNT_SAMPLE_SQL = (
    "WITH " + MISSING_PER_ROW_CTE.strip() + f"""
SELECT "Measurement", "Station", "Year", loaded_at, n_missing::INTEGER AS n_missing FROM missing_per_row
WHERE "Measurement" IN ({_CORE_IN}) AND "Year" IS NOT NULL
  AND ('0x' || substr(md5('42:' || "Station" || ':' || "Year"::VARCHAR), 1, 8))::UBIGINT < 42949672.96"""
)

SORTED_VALUE_SAMPLE_SQL = (
    "WITH " + DAILY_VALUES_CTE.strip() + f""",
picked AS (SELECT "Measurement", value FROM daily
  WHERE "Measurement" IN ({_CORE_IN}) AND value IS NOT NULL AND "Year" IS NOT NULL
    AND ('0x' || substr(md5('42:' || "Station" || ':' || "Year"::VARCHAR), 1, 8))::UBIGINT < 42949672.96)
SELECT "Measurement", (row_number() OVER (PARTITION BY "Measurement" ORDER BY value))::BIGINT AS rank, value FROM picked"""
)


def _cross(weather: DataFrame, keys: Sequence[str], centred: bool) -> DataFrame:
    keys = list(keys)
    series = core_series(weather, [k for k in keys if k != "Measurement"])
    if len(keys) > 1:
        # Groups beyond the six codes are many and sparse in each task.
        series = vectors.split_groups(series, keys, "Values")
    return vectors.vector_cross_products(series, keys, "Values", DAYS_PER_YEAR, centred=centred)


def outer_product_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code and ordered day pair: sum of products and count of records with both days defined (uncentred)."""
    rows = _cross(tables.weather(spark, sf_dir), ["Measurement"], centred=False)
    return vectors.rows_to_pairs(rows, ["Measurement"], ["products", "pairs"])


OUTER_PRODUCT_SUMS_SQL = (
    "WITH " + DAILY_VALUES_CTE.strip() + f""",
core AS (SELECT _rid, "Measurement", day, value FROM daily WHERE "Measurement" IN ({_CORE_IN})),
groups AS (SELECT DISTINCT "Measurement" FROM core),
grid AS (SELECT g."Measurement", a.day AS i, b.day AS j FROM groups g, day_numbers a, day_numbers b),
prods AS (SELECT x."Measurement", x.day AS i, y.day AS j, sum(x.value * y.value) AS products, count(*) AS pairs
          FROM core x JOIN core y ON x._rid = y._rid
          WHERE x.value IS NOT NULL AND y.value IS NOT NULL GROUP BY 1, 2, 3)
SELECT g."Measurement", g.i::INTEGER AS i, g.j::INTEGER AS j, coalesce(p.products, 0)::DOUBLE AS products,
       coalesce(p.pairs, 0)::BIGINT AS pairs
FROM grid g LEFT JOIN prods p ON p."Measurement" = g."Measurement" AND p.i = g.i AND p.j = g.j"""
)


def covariance_rows(weather: DataFrame, keys: Sequence[str] = ("Measurement",)) -> DataFrame:
    """(keys, i, cov, pairs) with one array per matrix row: centred products / pair count (null when no pair)."""
    return with_covariance(_cross(weather, keys, centred=True), keys)


def with_covariance(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, i, cov, pairs) from matrix rows of centred products."""
    cov = F.zip_with("products", "pairs", lambda p, c: F.when(c > 0, p / c))
    return rows.select(*keys, "i", cov.alias("cov"), "pairs")


def pairwise_covariance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code: the 365 x 365 day covariance over records where both days are defined."""
    rows = covariance_rows(tables.weather(spark, sf_dir))
    return vectors.rows_to_pairs(rows, ["Measurement"], ["cov", "pairs"])


PAIRWISE_COVARIANCE_SQL = (
    "WITH " + DAILY_VALUES_CTE.strip() + f""",
core AS (SELECT _rid, "Measurement", day, value FROM daily WHERE "Measurement" IN ({_CORE_IN})),
means AS (SELECT "Measurement", day, avg(value) AS m FROM core GROUP BY 1, 2),
cent AS (SELECT c._rid, c."Measurement", c.day, c.value - m.m AS x FROM core c
         JOIN means m ON m."Measurement" = c."Measurement" AND m.day = c.day WHERE c.value IS NOT NULL),
groups AS (SELECT DISTINCT "Measurement" FROM core),
grid AS (SELECT g."Measurement", a.day AS i, b.day AS j FROM groups g, day_numbers a, day_numbers b),
prods AS (SELECT x."Measurement", x.day AS i, y.day AS j, sum(x.x * y.x) AS s, count(*) AS pairs
          FROM cent x JOIN cent y ON x._rid = y._rid GROUP BY 1, 2, 3)
SELECT g."Measurement", g.i::INTEGER AS i, g.j::INTEGER AS j, (p.s / p.pairs)::DOUBLE AS cov,
       coalesce(p.pairs, 0)::BIGINT AS pairs
FROM grid g LEFT JOIN prods p ON p."Measurement" = g."Measurement" AND p.i = g.i AND p.j = g.j"""
)


def grouped_pca_frame(weather: DataFrame, keys: Sequence[str] = ("Measurement",), top: int | None = None, with_loadings: bool = True) -> DataFrame:
    rows = covariance_rows(weather, keys)
    return pca.grouped_eigen(rows, list(keys), DAYS_PER_YEAR, row="cov", top=top, with_loadings=with_loadings)


def grouped_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code: eigenvalues (descending, negatives kept) and unit eigenvectors of the day covariance."""
    eig = grouped_pca_frame(tables.weather(spark, sf_dir))
    return eig.select("Measurement", "component", "eigenvalue", "loadings")


def explained_variance_by_measurement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code and component: share of the trace and the running share."""
    eig = grouped_pca_frame(tables.weather(spark, sf_dir), with_loadings=False)
    return pca.explained_variance(eig, ["Measurement"]).select("Measurement", "component", "ratio", "cumulative")


def regional_explained_variance(spark: SparkSession, sf_dir: str, components: int = 5) -> DataFrame:
    """Per state and core code: the first components' eigenvalues and cumulative share of the trace."""
    w = tables.weather(spark, sf_dir).where(F.col("state").isNotNull())
    eig = grouped_pca_frame(w, ["state", "Measurement"], top=components, with_loadings=False)
    run = Window.partitionBy("state", "Measurement").orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return eig.select(
        "state", "Measurement", "component", "eigenvalue",
        F.when(F.col("trace") != 0, F.sum("eigenvalue").over(run) / F.col("trace")).alias("cumulative"),
    )


def state_measurement_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per state (null is a group) and core code: valid records, mean defined days, complete records."""
    w = tables.weather(spark, sf_dir)
    rows = w.where(F.col("Measurement").isin(list(CORE_CODES)) & is_valid_series("Values")).select(
        "state", "Measurement", count_missing("Values").alias("_nm")
    )
    return rows.groupBy("state", "Measurement").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg((F.lit(DAYS_PER_YEAR) - F.col("_nm")).cast("double")).alias("mean_defined"),
        F.sum(F.when(F.col("_nm") == 0, 1).otherwise(0)).cast("long").alias("complete"),
    )


STATE_MEASUREMENT_DENSITY_SQL = (
    "WITH " + MISSING_PER_ROW_CTE.strip() + f"""
SELECT state, "Measurement", count(*)::BIGINT AS records, avg(365 - n_missing)::DOUBLE AS mean_defined,
       count(*) FILTER (WHERE n_missing = 0)::BIGINT AS complete
FROM missing_per_row WHERE "Measurement" IN ({_CORE_IN}) GROUP BY 1, 2"""
)


def measurement_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full statistics report per core code, as rows (Measurement, statistic, i, j, value).

    * ``value_sample`` (i = rank) and ``missing_sample`` (i = position): values and missing-day
      counts of the reproducible 1% record sample, each in ascending order;
    * ``mean``, ``std``, ``low1000``, ``low100``, ``high100``, ``high1000``: of all defined values;
    * ``day_total``, ``day_count``, ``day_mean``, ``day_variance``: per day i;
    * ``product_sum``, ``pair_count``, ``covariance``: per pair of days i and j;
    * ``eigenvalue`` of component i, and ``eigenvector`` entry j of component i (both from 1 and 0).

    Every number is a row of its own, so no cell grows with the sample or the
    matrices.  One pass multiplies the series, one counts their values, and two
    read the sample.
    """
    w, key = tables.weather(spark, sf_dir), ["Measurement"]
    series = core_series(w)

    def entry(name: str, value: Column, i: Column | None = None, j: Column | None = None) -> Column:
        place = [(F.lit(None) if k is None else k).cast("long").alias(n) for n, k in (("i", i), ("j", j))]
        return F.struct(F.lit(name).alias("statistic"), *place, value.cast("double").alias("value"))

    def report(df: DataFrame, entries: Column) -> DataFrame:
        return df.select("Measurement", F.explode(entries).alias("_e")).select("Measurement", "_e.*")

    cross = vectors.vector_cross_products(series, key, "Values", DAYS_PER_YEAR, centred=True)
    rows = cross.withColumn("cov", F.zip_with("products", "pairs", lambda p, c: F.when(c > 0, p / c)))
    i, count = F.col("i"), F.get("pairs", F.col("i"))

    def matrix_row(name: str, column: str) -> Column:
        return F.transform(column, lambda value, j: entry(name, value, i, j))

    days = F.array(
        entry("day_total", F.col("total"), i), entry("day_count", count, i),
        entry("day_mean", F.try_divide(F.col("total"), count), i), entry("day_variance", F.get("cov", i), i),
    )
    by_day = report(rows, F.concat(days, matrix_row("product_sum", "raw"), matrix_row("pair_count", "pairs"), matrix_row("covariance", "cov")))
    eigen = pca.grouped_eigen(rows, key, DAYS_PER_YEAR, row="cov")
    component = F.col("component")
    by_component = report(
        eigen,
        F.concat(F.array(entry("eigenvalue", F.col("eigenvalue"), component)), F.transform("loadings", lambda v, j: entry("eigenvector", v, component, j))),
    )

    counts = vectors.element_value_counts(series, key, "Values", DAYS_PER_YEAR)
    x, n = F.col("value"), F.col("cnt")
    sums = counts.groupBy("Measurement").agg(F.sum(n).alias("n"), F.sum(x * n).alias("total"), F.sum(x * x * n).alias("squares"))
    std = F.sqrt(spread(F.col("squares"), F.col("total"), F.col("n")) / F.col("n"))
    moments = report(sums, F.array(entry("mean", F.col("total") / F.col("n")), entry("std", std)))
    tails = quantiles.quantiles_from_counts(counts, key, "value", list(TAIL_LEVELS.values()), names=list(TAIL_LEVELS)).where(F.col("n") > 0)
    tails = report(tails, F.array(*(entry(name, F.col(name)) for name in TAIL_LEVELS)))

    values = report(sorted_value_sample(spark, sf_dir), F.array(entry("value_sample", F.col("value"), F.col("rank"))))
    # The missing counts of a sample take at most 366 values, so their positions come from running counts too.
    missing = missing_count_sample(spark, sf_dir).groupBy("Measurement", "n_missing").agg(F.count(F.lit(1)).alias("cnt"))
    missing = report(ranked(missing, "n_missing"), F.array(entry("missing_sample", F.col("n_missing"), F.col("rank"))))
    return reduce(DataFrame.unionByName, [by_day, by_component, moments, tails, values, missing])
