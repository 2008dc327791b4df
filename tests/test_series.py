"""Float16 series decoding, missing-day counts, one-hot vectors and histogram laws."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vectorframe.functions import series
from vectorframe.operators import profile, vectors
from vectorframe.plans import series_stats, weather
from vectorframe.sources import tables


def test_every_float16_pattern_decodes_exactly():
    patterns = np.arange(65536, dtype=np.uint16)
    cells = pa.array([patterns[i : i + 4].tobytes() for i in range(0, 65536, 4)], type=pa.binary())
    ok, matrix = series.decode_float16_matrix(cells, 4)
    assert ok.all()
    expected = patterns.view("<f2").astype(np.float64).reshape(-1, 4)
    same = (matrix == expected) | (np.isnan(matrix) & np.isnan(expected))
    assert same.all()
    counts = series.missing_counts_to_arrow(cells, 4).to_numpy()
    assert (counts == np.isnan(expected).sum(axis=1)).all()


def test_bad_cells_are_null():
    cells = pa.array([None, b"", b"\x00" * 3, b"\x00\x3c" * 2, b"\x00" * 6], type=pa.binary())
    decoded = series.series_to_arrow_list(cells, 2).to_pylist()
    assert decoded == [None, None, None, [1.0, 1.0], None]
    assert series.missing_counts_to_arrow(cells, 2).to_pylist() == [None, None, None, 0, None]


def test_sliced_batches_decode(spark):
    """Arrow slices carry offsets: decoding must respect them."""
    cells = pa.array([np.array([i, 0x7E00], dtype="<u2").tobytes() for i in range(10)], type=pa.binary())
    part = cells.slice(3, 4)
    ok, m = series.decode_float16_matrix(part, 2)
    assert ok.all() and np.array_equal(m[:, 0], np.arange(3, 7, dtype=np.uint16).view("<f2").astype(np.float64))
    assert series.missing_counts_to_arrow(part, 2).to_pylist() == [1, 1, 1, 1]


def test_one_hot_sums_to_one(spark):
    df = spark.createDataFrame([(0,), (5,), (366,), (None,)], "n INT")
    rows = df.select(series.one_hot("n").alias("v")).collect()
    assert [None if r.v is None else sum(r.v) for r in rows] == [1, 1, 1, None]
    assert all(len(r.v) == 367 for r in rows if r.v is not None)


def test_one_hot_marks_only_places_that_exist(spark):
    index = [0.0, 2.0, 3.0, -1.0, 1.5, 1e12, float("nan"), None]
    found = spark.createDataFrame([(x,) for x in index], "n double").select("n", series.one_hot("n", 3).alias("v"))
    expected = [[1, 0, 0], [0, 0, 1], *[[0, 0, 0]] * 5, None]
    assert [r.v for r in found.collect()] == expected
    # A function applied to each element would be interpreted, element by element.
    assert "lambda" not in found._jdf.queryExecution().executedPlan().toString()


def test_histogram_totals_equal_valid_rows(spark, sf001):
    hist = weather.missing_day_histograms(spark, sf001).groupBy("Measurement").agg(F.sum("records").alias("t")).toPandas()
    w = pq.read_table(tables.table_path(sf001, "weather_series"), columns=["Measurement", "Values"]).to_pandas()
    valid = w[w["Values"].map(lambda v: v is not None and len(v) == 730)]
    per = valid.groupby("Measurement").size()
    for r in hist.itertuples():
        assert per.get(r.Measurement, 0) == r.t


def test_vector_sums_ignore_partitioning(spark):
    # Made-up vectors with a hot key, a null key, NaN elements and a row of the wrong length.
    rows = [("a", [1.0, float("nan"), 3.0])] * 50 + [("b", [2.0, 2.0, 2.0]), (None, [1.0, 1.0, 1.0]), ("b", [1.0, 2.0])]
    df = spark.createDataFrame(rows, "g STRING, v ARRAY<DOUBLE>")
    one = vectors.vector_sums(df.coalesce(1), ["g"], "v", 3).orderBy("g", "pos").collect()
    many = vectors.vector_sums(df.repartition(7), ["g"], "v", 3).orderBy("g", "pos").collect()
    assert one == many
    got = {(r.g, r.pos): (r.total, r.defined) for r in one}
    assert got[("a", 0)] == (50.0, 50) and got[("a", 1)] == (0.0, 0) and got[(None, 2)] == (1.0, 1)
    assert got[("b", 0)] == (2.0, 1)


def test_variance_is_covariance_diagonal(spark, sf001):
    var = series_stats.position_variance(spark, sf001).toPandas().set_index(["Measurement", "day"])
    cov = series_stats.pairwise_covariance(spark, sf001).where(F.col("i") == F.col("j")).toPandas()
    for r in cov.itertuples():
        v = var.loc[(r.Measurement, r.i)]
        assert v["defined"] == r.pairs
        assert (np.isnan(v["var"]) and r.cov is None) or np.isclose(v["var"], r.cov, rtol=1e-9, atol=1e-12)


def test_equal_depth_ranges_keep_ties_together(spark):
    df = spark.createDataFrame([(y,) for y in [1, 1, 1, 1, 2, 3, 3, 4, None]], "Year LONG")
    out = profile.equal_depth_ranges(df, "Year", 4).orderBy("bucket").collect()
    assert sum(r.n_rows for r in out) == 8
    spans = [(r.low_year, r.high_year) for r in out]
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_many_partials_merge_in_two_rounds(spark):
    # Made-up vectors over more tasks than the merge fan-in, so partials are merged twice.
    df = spark.range(0, 20000, numPartitions=vectors.MERGE_FAN_IN + 16).selectExpr("id % 3 AS g", "array(cast(id AS double), 1.0D) AS v")
    got = {r.g: (r.total, r.defined) for r in vectors.vector_sums_wide(df, ["g"], "v", 2).collect()}
    for g in range(3):
        ids = [i for i in range(20000) if i % 3 == g]
        assert got[g] == ([float(sum(ids)), float(len(ids))], [len(ids), len(ids)])


def test_statistics_report_matches_numpy(spark, sf001):
    report = series_stats.measurement_statistics(spark, sf001).toPandas()
    sample = series_stats.weather_series_sample_rows(spark, sf001).toPandas()
    rows = pq.read_table(tables.table_path(sf001, "weather_series"), columns=["Measurement", "Values"]).to_pandas()
    rows = rows[rows["Values"].map(lambda v: v is not None and len(v) == 730)]
    unpack = lambda cells: np.stack([np.frombuffer(c, "<f2").astype(float) for c in cells])
    for code, part in report.groupby("Measurement"):
        x = unpack(rows.loc[rows["Measurement"] == code, "Values"])
        known, values = ~np.isnan(x), np.sort(x[~np.isnan(x)])
        got = {name: g.sort_values(["i", "j"])["value"].to_numpy() for name, g in part.groupby("statistic")}
        plain, count = np.where(known, x, 0), known.sum(0)
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = plain.sum(0) / count
            pairs = known.T.astype(float) @ known
            away = np.where(known, x - mean, 0)
            cov = away.T @ away / pairs
        same = lambda name, expected: np.allclose(got[name], np.ravel(expected), rtol=1e-8, atol=1e-7, equal_nan=True)
        assert same("day_total", plain.sum(0)) and same("day_count", count) and same("day_mean", mean) and same("day_variance", np.diag(cov))
        assert same("product_sum", plain.T @ plain) and same("pair_count", pairs) and same("covariance", cov)
        assert same("mean", values.mean()) and same("std", values.std())
        for name, level in (("low1000", 1), ("low100", 10), ("high100", 990), ("high1000", 999)):
            assert got[name][0] == values[-(-len(values) * level // 1000) - 1]
        cov, vectors_ = np.nan_to_num(cov), got["eigenvector"].reshape(365, 365)
        assert np.allclose(cov @ vectors_.T, vectors_.T * got["eigenvalue"], atol=1e-6 * max(1, got["eigenvalue"][0]))
        picked = unpack(sample.loc[sample["Measurement"] == code, "Values"]) if (sample["Measurement"] == code).any() else np.zeros((0, 365))
        assert np.array_equal(got.get("value_sample", []), np.sort(picked[~np.isnan(picked)]))
        assert np.array_equal(got.get("missing_sample", []), np.sort(np.isnan(picked).sum(1)))
    assert report["statistic"].nunique() == 17
