"""Analysis of timing logs: random-access latencies and paired traversal timings.

Both logs are flat (group, trial, value) tables.  Summaries are built-in
aggregates with map-side partial merging; the long tail per group is a
window top-k that Spark limits per task before the shuffle; medians and
percentiles come from Greenwald-Khanna sketches, refined to exact values
where a job needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.functions.ratios import RATIO_EPSILON, guarded_ratio
from vectorframe.operators import profile, quantiles, ranking
from vectorframe.sources import tables

LATENCY_GROUP = ["medium", "size_bytes"]
# Accesses kept per (medium, size_bytes) in the long-tail report.
SLOWEST_PER_GROUP = 1000
# A trial counts as slow above this multiple of its group's median.
SLOW_FACTOR = 10.0
# Pairs whose guarded ratio reaches this threshold are treated as outliers.
RATIO_OUTLIER = 10.0
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def latency_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per medium and block size: trials, mean, population std, min, max and mean -/+ std of non-null seconds."""
    return profile.trial_statistics(tables.access_latencies(spark, sf_dir), LATENCY_GROUP, "seconds")


LATENCY_REPORT_SQL = """SELECT medium, size_bytes, count(seconds)::BIGINT AS trials, avg(seconds) AS mean,
       stddev_pop(seconds) AS std, min(seconds) AS min, max(seconds) AS max,
       avg(seconds) - stddev_pop(seconds) AS low, avg(seconds) + stddev_pop(seconds) AS high
FROM access_latencies WHERE seconds IS NOT NULL GROUP BY 1, 2"""


def latency_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run, medium and block size: trials, mean, population std and trials slower than 10x the exact median."""
    keys = ["run_id", *LATENCY_GROUP]
    timed = tables.access_latencies(spark, sf_dir).where(F.col("seconds").isNotNull())
    medians = quantiles.exact_quantiles(timed, keys, "seconds", [0.5]).select(*keys, F.col("value").alias("_median"))
    joined = timed.join(medians, keys)
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trials"),
        F.avg("seconds").alias("mean"),
        F.stddev_pop("seconds").alias("std"),
        F.count(F.when(F.col("seconds") > F.lit(SLOW_FACTOR) * F.col("_median"), 1)).alias("slow"),
    )


LATENCY_BY_RUN_SQL = """WITH t AS (SELECT * FROM access_latencies WHERE seconds IS NOT NULL),
r AS (SELECT run_id, medium, size_bytes, seconds,
             row_number() OVER (PARTITION BY run_id, medium, size_bytes ORDER BY seconds) AS rn,
             count(*) OVER (PARTITION BY run_id, medium, size_bytes) AS n FROM t),
m AS (SELECT run_id, medium, size_bytes, min(seconds) AS med FROM r WHERE rn * 2 >= n GROUP BY 1, 2, 3)
SELECT t.run_id, t.medium, t.size_bytes, count(*)::BIGINT AS trials, avg(t.seconds) AS mean,
       stddev_pop(t.seconds) AS std, count(*) FILTER (WHERE t.seconds > 10 * m.med)::BIGINT AS slow
FROM t JOIN m USING (run_id, medium, size_bytes) GROUP BY 1, 2, 3"""


def latency_slowest_trials(spark: SparkSession, sf_dir: str, k: int = SLOWEST_PER_GROUP) -> DataFrame:
    """Per medium and block size: the k slowest accesses, ties by sample_id, with a 1-based rank."""
    timed = tables.access_latencies(spark, sf_dir).where(F.col("seconds").isNotNull())
    top = ranking.largest_per_group(timed, LATENCY_GROUP, [F.col("seconds").desc(), F.col("sample_id").asc()], k)
    return top.select("medium", "size_bytes", "rank", "sample_id", "seconds")


LATENCY_SLOWEST_TRIALS_SQL = """SELECT * FROM (
  SELECT medium, size_bytes,
         (row_number() OVER (PARTITION BY medium, size_bytes ORDER BY seconds DESC, sample_id))::INTEGER AS rank,
         sample_id, seconds
  FROM access_latencies WHERE seconds IS NOT NULL) WHERE rank <= 1000"""


def approx_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per medium and block size: recorded values at the 50th, 90th, 99th and 99.9th percentile.

    Each is the value at the rank nearest to q n, so it lies within any rank
    tolerance of at least half a rank.  A sketch first narrows every target to
    a thin value band; only rows in that band are ranked, so no group is ever
    sorted whole.
    """
    timed = tables.access_latencies(spark, sf_dir).where(F.col("seconds").isNotNull())
    long = quantiles.exact_quantiles(timed, LATENCY_GROUP, "seconds", list(PERCENTILES.values()), nearest=True)
    wide = long.groupBy(*LATENCY_GROUP).agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name) for name, q in PERCENTILES.items()])
    return wide.select(*LATENCY_GROUP, *PERCENTILES)


def total_trial_seconds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and total of all non-null access durations, independent of how the table is split."""
    return profile.sum_reduce(tables.access_latencies(spark, sf_dir), "seconds")


TOTAL_TRIAL_SECONDS_SQL = """SELECT count(seconds)::BIGINT AS n, sum(seconds::DECIMAL(38, 18))::DOUBLE AS total FROM access_latencies"""


def traversal_ratio_frame(timings: DataFrame) -> DataFrame:
    return timings.select("pair_id", "n", "trial", guarded_ratio("row_minor", "row_major").alias("ratio"))


def traversal_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per pair: row_minor / (row_major + 1e-6), null when either timing is null."""
    return traversal_ratio_frame(tables.traversal_timings(spark, sf_dir))


TRAVERSAL_RATIOS_SQL = f"""SELECT pair_id, n, trial, row_minor / (row_major + {RATIO_EPSILON}) AS ratio FROM traversal_timings"""


def fast_traversal_pairs(spark: SparkSession, sf_dir: str, limit: float = RATIO_OUTLIER) -> DataFrame:
    """Pairs whose guarded ratio is non-null and strictly below the outlier threshold."""
    ratios = traversal_ratio_frame(tables.traversal_timings(spark, sf_dir))
    return ratios.where(F.col("ratio") < F.lit(limit))


FAST_TRAVERSAL_PAIRS_SQL = f"""SELECT * FROM ({TRAVERSAL_RATIOS_SQL}) WHERE ratio < {RATIO_OUTLIER}"""


def traversal_ratio_report(spark: SparkSession, sf_dir: str, limit: float = RATIO_OUTLIER) -> DataFrame:
    """Per matrix size: kept pairs, mean, population std, min and max of the non-outlier ratios."""
    kept = fast_traversal_pairs(spark, sf_dir, limit)
    stats = profile.trial_statistics(kept, ["n"], "ratio")
    return stats.select("n", F.col("trials").alias("pairs"), "mean", "std", "min", "max")


TRAVERSAL_RATIO_REPORT_SQL = f"""SELECT n, count(*)::BIGINT AS pairs, avg(ratio) AS mean, stddev_pop(ratio) AS std,
       min(ratio) AS min, max(ratio) AS max FROM ({FAST_TRAVERSAL_PAIRS_SQL}) GROUP BY 1"""
