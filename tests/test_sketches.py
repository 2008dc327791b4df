"""Sketch-based jobs stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vectorframe.operators import quantiles, ranking
from vectorframe.plans import series_stats, timings, weather
from vectorframe.sources import tables


def _ranks_ok(values: np.ndarray, v: float, q: float, tol: float) -> bool:
    """Some rank the value occupies lies within tol * n of q * n, or within half a rank when tol * n is smaller."""
    s = np.sort(values)
    first = np.searchsorted(s, v, "left") + 1
    last = np.searchsorted(s, v, "right")
    target = q * len(s)
    slack = max(tol * len(s), 0.5)
    return first <= last and (first - slack <= target <= last + slack)


def test_station_count_estimates(spark, sf001):
    w = pq.read_table(tables.table_path(sf001, "weather_series"), columns=["Station", "Measurement"]).to_pandas()
    exact = w["Station"].nunique()
    est = weather.approx_station_count(spark, sf001).collect()[0].approx_stations
    assert abs(est - exact) <= 0.15 * exact
    per = weather.approx_distinct_stations_per_measurement(spark, sf001).toPandas().set_index("Measurement")
    truth = w.groupby("Measurement")["Station"].nunique()
    for code, n in truth.items():
        e = per.loc[code, "approx_stations"]
        assert abs(e - n) <= (2 if n < 20 else 0.15 * n)


def test_year_deciles_within_rank_error(spark, sf001):
    years = pq.read_table(tables.table_path(sf001, "weather_series"), columns=["Year"]).to_pandas()["Year"].dropna().to_numpy()
    got = weather.approx_year_deciles(spark, sf001).orderBy("q").collect()
    assert [round(r.q, 1) for r in got] == [round(0.1 * k, 1) for k in range(1, 10)]
    for r in got:
        assert _ranks_ok(years, r.year, r.q, 0.01)
    assert all(a.year <= b.year for a, b in zip(got, got[1:]))


def test_latency_percentiles_within_rank_error(spark, sf001):
    t = pq.read_table(tables.table_path(sf001, "access_latencies")).to_pandas().dropna(subset=["seconds"])
    got = timings.approx_latency_percentiles(spark, sf001).toPandas()
    for r in got.itertuples():
        vals = t[(t.medium == r.medium) & (t.size_bytes == r.size_bytes)]["seconds"].to_numpy()
        for name, q in timings.PERCENTILES.items():
            assert _ranks_ok(vals, getattr(r, name), q, 0.001), (r.medium, r.size_bytes, name)
        assert r.p50 <= r.p90 <= r.p99 <= r.p999


def test_value_deciles_within_rank_error(spark, sf001):
    daily = weather.daily_values_long(spark, sf001).where("Measurement in ('PRCP','SNOW','SNWD','TMAX','TMIN','TOBS') and value is not null")
    values = daily.select("Measurement", "value").toPandas()
    got = series_stats.approx_value_quantiles(spark, sf001).toPandas()
    for r in got.itertuples():
        assert _ranks_ok(values[values.Measurement == r.Measurement]["value"].to_numpy(), r.value, r.q, 0.01)


def test_exact_quantiles_of_groups_larger_than_the_sketch(spark):
    # Made-up values over many tasks; the groups have far more rows than the sketch tells apart.
    df = spark.range(0, 60_000, 1, 24).selectExpr("if(id % 3 = 0, 'a', 'b') AS g", "cast(pow(hash(id) % 5000, 2) AS double) AS v")
    values = df.toPandas()
    probs = [0.001, 0.25, 0.5, 0.999]
    got = {(r.g, r.q): r.value for r in quantiles.exact_quantiles(df, ["g"], "v", probs, accuracy=500).collect()}
    for g, part in values.groupby("g"):
        ordered = np.sort(part["v"].to_numpy())
        for q in probs:
            assert got[g, q] == ordered[int(np.ceil(round(q * len(ordered), 6))) - 1]
    whole = np.sort(values["v"].to_numpy())
    (row,) = quantiles.exact_quantiles(df.limit(60_000), [], "v", [0.5], accuracy=500, nearest=True).collect()
    assert row.value == whole[30_000 - 1]


def test_first_rows_of_a_group_over_many_tasks(spark):
    df = spark.range(0, 30_000, 1, 80).selectExpr("id", "id % 2 AS g")
    got = ranking.largest_per_group(df, ["g"], [F.col("id").desc()], 3).orderBy("g", "rank").collect()
    assert [(r.g, r.rank, r.id) for r in got] == [(0, 1, 29998), (0, 2, 29996), (0, 3, 29994), (1, 1, 29999), (1, 2, 29997), (1, 3, 29995)]
