"""Models of series and images against NumPy, and stored summaries against exact figures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from vectorframe.functions.codes import CORE_CODES
from vectorframe.operators import gap_pca, kmeans
from vectorframe.plans import clustering, digits, periods, series_models, series_stats
from vectorframe.sources import tables


@pytest.fixture(scope="module")
def core(sf0001):
    rows = pq.read_table(tables.table_path(sf0001, "weather_series")).to_pandas()
    rows = rows[rows["Measurement"].isin(CORE_CODES) & rows["Values"].map(lambda v: v is not None and len(v) == 730)]
    return rows.assign(x=[np.frombuffer(v, "<f2").astype(float) for v in rows["Values"]])


@pytest.fixture(scope="module")
def scored(core, spark, sf0001):
    """Scores by NumPy on the components that `grouped_pca` gives."""
    eigen = series_stats.grouped_pca(spark, sf0001).where("component <= 5").toPandas()
    parts = []
    for code, rows in core.groupby("Measurement"):
        x = np.stack(rows["x"])
        known = ~np.isnan(x)
        away = np.where(known, x - np.where(known, x, 0).sum(0) / np.maximum(known.sum(0), 1), 0)
        basis = np.stack(eigen[eigen["Measurement"] == code].sort_values("component")["loadings"])
        scores = away @ basis.T
        parts.append(rows.assign(scores=list(scores), left=1 - (scores**2).sum(1) / (away**2).sum(1)))
    return pd.concat(parts)


def test_component_scores_match_numpy(spark, sf0001, scored):
    key = ["Station", "Measurement", "Year", "loaded_at"]
    got = series_models.series_component_scores(spark, sf0001).toPandas()
    assert len(got) == len(scored) and got["unexplained"].dropna().between(-1e-9, 1 + 1e-9).all()
    sort = lambda rows, last: rows.assign(loaded_at=rows["loaded_at"].astype(str), _u=rows[last].round(6)).sort_values([*key, "_u"])
    a, b = sort(got, "unexplained"), sort(scored, "left")
    assert np.allclose(np.stack(a["scores"]), np.stack(b["scores"]), atol=1e-6)
    assert np.allclose(a["unexplained"].astype(float), b["left"], atol=1e-9, equal_nan=True)


def test_variation_sources_match_pandas(spark, sf0001, scored):
    got = {(r.Measurement, r.component): tuple(r)[2:] for r in series_models.score_variation_sources(spark, sf0001).collect()}
    dated = scored[scored["Year"].notna()]
    rms = lambda x: float(np.sqrt((x**2).mean()))
    for code, rows in dated.groupby("Measurement"):
        for k in range(5):
            s = rows.assign(s=np.stack(rows["scores"])[:, k])
            within = [rms(s["s"] - s["s"].mean()), *(rms(s["s"] - s.groupby(of)["s"].transform("mean")) for of in ("Station", "Year"))]
            assert got[code, k + 1][0] == len(s) and np.allclose(got[code, k + 1][1:], within, atol=1e-6)


def likelihood(x: np.ndarray, model: gap_pca.GapModel) -> float:
    """Log-likelihood of the defined elements from each row's own covariance matrix."""
    total = 0.0
    for row in x:
        at = ~np.isnan(row)
        cov = model.loadings[at] @ model.loadings[at].T + model.noise * np.eye(at.sum())
        away = row[at] - model.mean[at]
        total -= 0.5 * (at.sum() * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + away @ np.linalg.solve(cov, away))
    return total


def test_gap_tolerant_fit_is_the_most_likely_one(spark):
    random = np.random.default_rng(1)
    truth = random.normal(size=(12, 2)) * [3, 1]
    x = 5 + random.normal(size=(400, 2)) @ truth.T + random.normal(size=(400, 12)) * 0.5
    x[random.random(x.shape) < 0.3] = np.nan
    x[:, 11] = np.nan  # never defined
    x[7] = np.nan
    rows = [("a", row.tolist()) for row in x] + [("none", [float("nan")] * 12)]
    rough = lambda: gap_pca.GapModel(np.zeros(12), random.normal(size=(12, 2)), 1.0)
    found = gap_pca.fit_with_gaps(spark.createDataFrame(rows, "g string, v array<double>").repartition(3), "g", "v", {"a": rough(), "none": rough()})
    assert set(found) == {"a"}
    model, likely = found["a"]
    defined = (~np.isnan(x)).sum()
    assert np.isclose(likely, likelihood(x, model) / defined)
    long, last = rough(), -np.inf
    for _ in range(500):
        sums = gap_pca.step_sums(x, long)
        assert sums[-1] >= last - 1e-6
        long, last = gap_pca.next_model(sums, 12, 2, 0.01), sums[-1]
    assert likely > last / defined - 0.002 and 0.2 < model.noise < 0.3
    variances, directions = model.components()
    assert (variances >= 0).all() and np.allclose(directions @ directions.T, np.eye(2)) and not directions[:, 11].any() and model.mean[11] == 0


def test_gap_tolerant_components_of_weather(spark, sf0001):
    got = series_models.gap_tolerant_components(spark, sf0001).toPandas()
    assert set(got["Measurement"]) == set(CORE_CODES) and len(got) == 30
    assert (got["variance"] >= 0).all() and (got["noise"] >= 0.01).all()
    for _, part in got.sort_values("component").groupby("Measurement"):
        assert (part["variance"].diff().dropna() <= 0).all()
        loadings = np.stack(part["loadings"])
        assert np.allclose(loadings @ loadings.T, np.eye(5), atol=1e-9)


def test_digit_predictions_match_numpy(spark, sf0001):
    rows = pq.read_table(tables.table_path(sf0001, "digit_images")).to_pandas()
    rows = rows[rows["features"].map(lambda v: v is not None and len(v) == 784)]
    x = np.stack(rows["features"]).astype(float)
    x = np.where(np.isnan(x), np.nan_to_num(np.nanmean(x, 0)), x)
    labels = np.unique(rows["label"].dropna()).astype(int)
    means = np.stack([x[(rows["label"] == k).to_numpy()].mean(0) for k in labels])
    distance = np.sqrt(((x[:, None] - means) ** 2).sum(2))
    got = digits.digit_label_prediction(spark, sf0001).toPandas().set_index("id").loc[rows["id"]]
    assert (got["predicted"].to_numpy() == labels[distance.argmin(1)]).all() and np.allclose(got["distance"], distance.min(1))


def test_digit_predictions_with_ties_and_without_labels(spark, tmp_path):
    image = lambda value: [float(value)] * 784
    schema = "id long, features array<double>, label int"
    spark.createDataFrame([(1, image(0), 7), (2, image(2), 3), (3, image(1), None), (4, [1.0], 1)], schema).write.parquet(str(tmp_path / "a" / "digit_images.parquet"))
    assert {r.id: r.predicted for r in digits.digit_label_prediction(spark, str(tmp_path / "a")).collect()} == {1: 7, 2: 3, 3: 3}
    spark.createDataFrame([(3, image(1), None)], schema).write.parquet(str(tmp_path / "b" / "digit_images.parquet"))
    assert [tuple(r) for r in digits.digit_label_prediction(spark, str(tmp_path / "b")).collect()] == [(3, None, None, None)]


def test_periods_agree_with_exact_figures(spark, sf0001, core, tmp_path):
    got = {(r.Measurement, r.first_year, r.last_year): r for r in periods.period_value_summaries(spark, sf0001, str(tmp_path / "s")).collect()}
    expected = 0
    for code, rows in core.groupby("Measurement"):
        for first, last in periods.PERIODS:
            part = rows[rows["Year"].between(first, last)]
            expected += len(part) > 0
            if not len(part):
                continue
            row, values = got[code, first, last], np.concatenate(part["x"].to_list())
            values = np.sort(values[~np.isnan(values)])
            n, stations = len(values), part["Station"].nunique()
            assert row.n_values == n and abs(row.approx_stations - stations) <= max(2, 0.15 * stations)
            for value, q in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
                low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
                assert value is None if n == 0 else low <= high and low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1
    assert len(got) == expected


def test_oversampled_start_ends_at_lower_errors(spark):
    # Made-up points in twelve clumps, a few of them small.
    random = np.random.default_rng(2)
    centres = random.uniform(-100, 100, (12, 2))
    x = np.concatenate([c + random.normal(size=(20 if k % 3 else 400, 2)) for k, c in enumerate(centres)])
    points = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)], "id long, features array<double>").cache()
    apart = [kmeans.oversampled_start(points, 12, 2, "id", seed) for seed in range(4)]
    plain = [x[random.choice(len(x), 12, replace=False)] for _ in range(4)]
    errors = [step.sse for step in kmeans.lloyd(points, apart + plain, 2, 10).steps[-1]]
    assert max(errors[:4]) < min(errors[4:]) and max(errors[:4]) < 4 * len(x)
    assert np.array_equal(apart[0], kmeans.oversampled_start(points.repartition(3), 12, 2, "id", 0))
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "id long, features array<double>")
    assert kmeans.oversampled_start(same, 3, 2, "id").tolist() == [[1.0, 2.0]] and len(kmeans.oversampled_start(same.limit(0), 3, 2, "id")) == 0


def test_climate_zones_rest(spark, sf001, tmp_path):
    zones = clustering.station_climate_zones(spark, sf001, target=str(tmp_path / "z")).toPandas()
    again = clustering.station_climate_zones(spark, sf001, target=str(tmp_path / "y")).toPandas()
    assert zones["Station"].is_unique and zones["zone"].between(0, 7).all()
    assert zones.sort_values("Station")["zone"].tolist() == again.sort_values("Station")["zone"].tolist()
    assert len(spark.read.parquet(str(tmp_path / "z" / "centres")).columns) == 37
