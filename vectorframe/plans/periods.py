"""Compare climate periods from small stored summaries, one per element code and year.

A summary holds the number of defined values, a quantile sketch of them and a
distinct-count sketch of the stations.  Its size does not depend on the rows it
covers, and summaries of any years merge, so that a new period is answered without
reading the series again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.functions.series import decode_series
from vectorframe.plans.series_stats import core_series
from vectorframe.session import job_path
from vectorframe.sources import tables

#: First and last year of the periods reported.
PERIODS = ((1871, 1900), (1901, 1930), (1931, 1960), (1961, 1990), (1991, 2013), (1871, 2013))
LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
#: Size of the quantile sketches: ranks are within about 0.4 percent.
SKETCH_SIZE = 800


def yearly_summaries(weather: DataFrame) -> DataFrame:
    """(Measurement, Year, n_values, value_sketch, station_sketch) of the core series; rows without Year are left out."""
    rows, key = core_series(weather, ["Station", "Year"]).where(F.col("Year").isNotNull()), ["Measurement", "Year"]
    stations = rows.groupBy(*key).agg(F.hll_sketch_agg("Station").alias("station_sketch"))
    values = rows.select(*key, F.explode(decode_series("Values")).alias("value")).where(F.col("value").isNotNull())
    values = values.groupBy(*key).agg(F.count("value").alias("n_values"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("value_sketch"))
    return stations.join(values, key, "left").select(*key, F.coalesce("n_values", F.lit(0)).alias("n_values"), "value_sketch", "station_sketch")


def summarise_periods(summaries: DataFrame, periods: Sequence[tuple[int, int]] = PERIODS) -> DataFrame:
    """One row per Measurement and period (first and last year, both included) with a summary, from the summaries alone."""
    spans = F.array(*(F.struct(F.lit(a).cast("long").alias("first_year"), F.lit(b).cast("long").alias("last_year")) for a, b in periods))
    fitting = F.filter(spans, lambda s: F.col("Year").between(s.first_year, s.last_year))
    merged = summaries.withColumn("_span", F.explode(fitting)).groupBy("Measurement", "_span").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("value_sketch").alias("_values"), F.hll_union_agg("station_sketch").alias("_stations")
    )
    quantile = lambda q: F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("_values", F.lit(q)))
    return merged.select(
        "Measurement", "_span.first_year", "_span.last_year", "n_values", F.hll_sketch_estimate("_stations").alias("approx_stations"),
        *(quantile(q).alias(name) for name, q in LEVELS.items()),
    )


def period_value_summaries(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Store the yearly summaries of all core series at ``target`` and compare the periods from them."""
    target = target or job_path(spark, "yearly_summaries", sf_dir)
    yearly_summaries(tables.weather(spark, sf_dir)).write.mode("overwrite").parquet(target)
    return summarise_periods(spark.read.parquet(target))
