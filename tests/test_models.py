"""Principal components and k-means against a NumPy brute force over the same rows."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from vectorframe.operators import features, kmeans, vectors
from vectorframe.plans import clustering, digits, series_stats
from vectorframe.sources import tables


def _digit_matrix(folder):
    t = pq.read_table(tables.table_path(folder, "digit_images")).to_pydict()
    rows = [(i, f, lab) for i, f, lab in zip(t["id"], t["features"], t["label"]) if f is not None and len(f) == 784]
    x = np.array([[np.nan if v is None else v for v in f] for _, f, _ in rows], dtype=np.float64)
    return [r[0] for r in rows], [r[2] for r in rows], x


def _prepared(x):
    defined = ~np.isnan(x)
    means = np.divide(np.where(defined, x, 0).sum(0), defined.sum(0), out=np.zeros(x.shape[1]), where=defined.sum(0) > 0)
    imputed = np.where(defined, x, means)
    std = imputed.std(axis=0)
    return imputed, (imputed - means) / (std + 1e-10)


def test_digit_components_match_numpy(spark, sf001):
    _, _, x = _digit_matrix(sf001)
    _, z = _prepared(x)
    cov = np.cov(z, rowvar=False, ddof=1)
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    got = digits.digit_pca_components(spark, sf001).orderBy("component").toPandas()
    assert np.allclose(got["eigenvalue"].to_numpy(), values[:50], rtol=1e-6, atol=1e-8)
    loadings = np.stack(got["loadings"].to_numpy())
    assert np.allclose(loadings @ loadings.T, np.eye(50), atol=1e-8)
    # C v = lambda v for every reported component.
    assert np.allclose(cov @ loadings.T, loadings.T * got["eigenvalue"].to_numpy(), atol=1e-6)
    lead = loadings[np.arange(50), np.argmax(np.abs(loadings), axis=1)]
    assert (lead > 0).all()


def test_digit_sweep_and_ratios(spark, sf001):
    _, _, x = _digit_matrix(sf001)
    _, z = _prepared(x)
    values = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False, ddof=1)))[::-1]
    share = np.cumsum(values) / values.sum()
    sweep = digits.digit_variance_sweep(spark, sf001).orderBy("k").toPandas()
    assert sweep["k"].tolist() == [40, 60, 80, 100, 120]
    assert np.allclose(sweep["explained"].to_numpy(), share[np.array([40, 60, 80, 100, 120]) - 1], rtol=1e-6)
    ratios = digits.digit_explained_variance(spark, sf001).orderBy("component").toPandas()
    assert abs(ratios["cumulative"].iloc[-1] - 1.0) < 1e-9


def test_digit_scatter_scores(spark, sf001):
    ids, _, x = _digit_matrix(sf001)
    _, z = _prepared(x)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False, ddof=1))
    top = vectors[:, np.argsort(values)[::-1][:2]].T
    top *= np.sign(top[np.arange(2), np.argmax(np.abs(top), axis=1)])[:, None]
    expected = dict(zip(ids, z @ top.T))
    got = digits.digit_pca_scatter(spark, sf001).toPandas()
    assert len(got) == len(ids)
    for r in got.itertuples():
        assert np.allclose([r.pc1, r.pc2], expected[r.id], atol=1e-6)


def _mixture_points(folder):
    t = pq.read_table(tables.table_path(folder, "mixture_points")).to_pydict()
    seen = {}
    for i, f in zip(t["id"], t["features"]):
        if f is None or len(f) != 2 or any(v is None or np.isnan(v) for v in f):
            continue
        seen.setdefault(i, f)
    order = sorted(seen, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    return order, np.array([seen[i] for i in order], dtype=np.float64)


def _lloyd(points, centroids, steps):
    out = []
    c = centroids.copy()
    for _ in range(steps):
        d2 = ((points[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = np.argmin(d2, axis=1)
        sse = d2[np.arange(len(points)), a].sum()
        n = np.bincount(a, minlength=len(c))
        moved = c.copy()
        for k in range(len(c)):
            if n[k]:
                moved[k] = points[a == k].mean(0)
        out.append((n, np.sqrt(sse / (2 * len(points))), moved))
        c = moved
    return out


def test_kmeans_fit_matches_brute_force(spark, sf001):
    _, pts = _mixture_points(sf001)
    expected = _lloyd(pts, pts[:3], 10)
    got = clustering.kmeans_fit(spark, sf001).orderBy("step", "cluster").toPandas()
    for step, (n, err, moved) in enumerate(expected, start=1):
        rows = got[got["step"] == step]
        assert rows["n_points"].tolist() == n.tolist()
        assert np.allclose(rows[["x", "y"]].to_numpy(), moved, rtol=1e-9)
        assert np.allclose(rows["rms_error"].to_numpy(), err, rtol=1e-9)
    errors = got.groupby("step")["rms_error"].first().to_numpy()
    assert (np.diff(errors) <= 1e-12).all()


def test_kmeans_cost_by_k(spark, sf001):
    _, pts = _mixture_points(sf001)
    got = clustering.kmeans_cost_by_k(spark, sf001).orderBy("k").toPandas()
    for k in range(1, 9):
        run = _lloyd(pts, pts[:k], 11)
        assert np.isclose(got["final_rms_error"].iloc[k - 1], run[-1][1], rtol=1e-9)
        assert got["n_points"].iloc[k - 1] == len(pts)


def test_digit_kmeans_purity(spark, sf001):
    ids, labels, x = _digit_matrix(sf001)
    imputed, _ = _prepared(x)
    order = sorted(range(len(ids)), key=lambda r: (hashlib.md5(f"42:{ids[r]}".encode()).hexdigest(), ids[r]))
    run = _lloyd(imputed, imputed[order[:10]], 9)
    c = run[-1][2]
    a = np.argmin(((imputed[:, None, :] - c[None, :, :]) ** 2).sum(-1), axis=1)
    got = clustering.digit_kmeans_purity(spark, sf001).orderBy("cluster").toPandas()
    assert got["n_points"].tolist() == np.bincount(a, minlength=10).tolist()
    for k in range(10):
        labs = [labels[r] for r in range(len(ids)) if a[r] == k and labels[r] is not None]
        assert got["labelled"].iloc[k] == len(labs)
        if labs:
            counts = np.bincount(labs, minlength=10)
            assert got["majority_label"].iloc[k] == counts.argmax()
            assert np.isclose(got["purity"].iloc[k], counts.max() / len(labs))


def test_grouped_pca_invariants(spark, sf001):
    cov = series_stats.pairwise_covariance(spark, sf001).toPandas()
    eig = series_stats.grouped_pca(spark, sf001).toPandas()
    for code, rows in cov.groupby("Measurement"):
        m = np.zeros((365, 365))
        m[rows["i"].to_numpy(), rows["j"].to_numpy()] = rows["cov"].fillna(0.0).to_numpy()
        mine = eig[eig["Measurement"] == code].sort_values("component")
        values = mine["eigenvalue"].to_numpy()
        scale = max(abs(values).max(), 1e-12)
        assert np.allclose(values, np.sort(np.linalg.eigvalsh(m))[::-1], atol=1e-6 * scale)
        assert np.isclose(values.sum(), np.trace(m), atol=1e-6 * scale)
        vectors = np.stack(mine["loadings"].to_numpy())
        assert np.allclose(np.linalg.norm(vectors, axis=1), 1.0)
        assert np.allclose(m @ vectors.T, vectors.T * values, atol=1e-6 * scale)
        lead = vectors[np.arange(365), np.argmax(np.abs(vectors), axis=1)]
        assert (lead > 0).all()


def test_station_regions_cover_points(spark, sf001):
    got = clustering.station_position_clusters(spark, sf001).toPandas()
    w = pq.read_table(tables.table_path(sf001, "weather_series"), columns=["Station", "longitude", "latitude"]).to_pandas()
    triples = w.dropna(subset=["longitude", "latitude"]).drop_duplicates()
    assert got["n_points"].sum() == len(triples)
    assert sorted(got["cluster"]) == list(range(8))


def _shares(x):
    """Eigenvalues (descending) of the covariance of rows with missing days, and their running share of its trace."""
    known = ~np.isnan(x)
    pairs = known.T.astype(float) @ known
    mean = np.where(known, x, 0).sum(0) / np.maximum(known.sum(0), 1)
    centred = np.where(known, x - mean, 0)
    cov = np.divide(centred.T @ centred, pairs, out=np.zeros_like(pairs), where=pairs > 0)
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    return values, np.cumsum(values) / np.trace(cov) if np.trace(cov) else None


def _series_by(folder, keys):
    rows = pq.read_table(tables.table_path(folder, "weather_series"), columns=[*keys, "Values"]).to_pandas().dropna(subset=keys)
    rows = rows[rows["Measurement"].isin(["PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "TOBS"]) & rows["Values"].map(lambda v: v is not None and len(v) == 730)]
    return {k if len(keys) > 1 else k[0]: np.stack([np.frombuffer(v, "<f2").astype(float) for v in g["Values"]]) for k, g in rows.groupby(keys)}


def test_regional_components_match_numpy_when_groups_are_split(spark, sf001, monkeypatch):
    monkeypatch.setattr(vectors.split_groups, "__defaults__", (3,))
    got = series_stats.regional_explained_variance(spark, sf001).toPandas()
    expected = _series_by(sf001, ["state", "Measurement"])
    assert set(zip(got["state"], got["Measurement"])) == set(expected)
    for key, rows in got.sort_values("component").groupby(["state", "Measurement"]):
        values, share = _shares(expected[key])
        scale = max(np.abs(values).max(), 1e-12)
        assert np.allclose(rows["eigenvalue"], values[:5], atol=1e-6 * scale)
        if share is not None and scale > 1e-9:
            assert np.allclose(rows["cumulative"].astype(float), share[:5], atol=1e-6)


def test_explained_variance_by_measurement_matches_numpy(spark, sf001):
    got = series_stats.explained_variance_by_measurement(spark, sf001).toPandas()
    for code, x in _series_by(sf001, ["Measurement"]).items():
        rows = got[got["Measurement"] == code].sort_values("component")
        assert np.allclose(rows["cumulative"], _shares(x)[1], atol=1e-6)


def test_infinite_values_spoil_only_their_own_pairs(spark):
    x = np.array([[1.0, 2.0, 4.0], [3.0, 5.0, 9.0], [np.inf, np.nan, 7.0]])
    df = spark.createDataFrame([(r.tolist(),) for r in x], "v array<double>")
    rows = {r.i: r for r in vectors.vector_cross_products(df, [], "v", 3, centred=True).collect()}
    assert rows[1].pairs == [2, 2, 2] and np.isclose(rows[1].products[1], 4.5)
    assert np.isfinite(rows[1].products[2]) and not np.isfinite(rows[0].products[2])


def test_station_regions_match_brute_force(spark, sf001):
    w = pq.read_table(tables.table_path(sf001, "weather_series"), columns=["Station", "longitude", "latitude"]).to_pandas()
    triples = w.dropna(subset=["longitude", "latitude"]).drop_duplicates()
    ordered = sorted(
        triples.itertuples(index=False),
        key=lambda r: (hashlib.md5(f"42:{r.Station}".encode()).hexdigest(), r.longitude, r.latitude),
    )
    pts = np.array([[r.longitude, r.latitude] for r in ordered])
    run = _lloyd(pts, pts[:8], 10)
    n, _, moved = run[-1]
    got = clustering.station_position_clusters(spark, sf001).orderBy("cluster").toPandas()
    assert got["n_points"].tolist() == n.tolist()
    assert np.allclose(got[["x", "y"]].to_numpy(), moved, rtol=1e-9)


def test_long_batches_of_images_are_handled_in_small_pieces():
    images = np.random.default_rng(1).random((6000, 784))
    column = pa.ListArray.from_arrays(np.arange(0, images.size + 1, 784, dtype=np.int32), images.ravel())
    assign = kmeans.assign_udf([images[:3]], 784).func
    tracemalloc.start()
    found = assign(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < images.nbytes / 4
    assert [row[0]["cluster"] for row in found.to_pylist()] == kmeans.nearest(images, images[:3])[0].tolist()


def test_imputed_and_standardised_vectors_need_no_python(spark):
    df = spark.createDataFrame([(1, [1.0, None, 5.0]), (2, [float("nan"), 4.0, 5.0]), (3, [1.0]), (4, None)], "id int, v array<double>")
    means, stds = np.array([1.0, 3.0, 4.0]), np.array([1.0, 2.0, 0.5])
    full = df.select("id", features.impute("v", means).alias("v"))
    out = full.select("id", "v", features.standardize("v", means, stds, eps=0).alias("z"))
    assert "Python" not in out._jdf.queryExecution().toString()
    rows = {r.id: (r.v, r.z) for r in out.collect()}
    assert rows == {1: ([1, 3, 5], [0, 0, 2]), 2: ([1, 4, 5], [0, 0.5, 2]), 3: (None, None), 4: (None, None)}


def test_sums_over_several_pieces(spark, monkeypatch):
    x = np.random.default_rng(2).random((50, 4))
    df = spark.createDataFrame([(k % 3, row) for k, row in enumerate(x.tolist())], "g int, v array<double>").coalesce(1)
    monkeypatch.setattr(vectors, "PIECE_VALUES", 28)
    assert sum(len(piece) for piece in vectors.pieces(iter([pa.array(range(50))]), 4)) == 50
    sums = {r.g: r.total for r in vectors.vector_sums_wide(df, ["g"], "v", 4).collect()}
    assert all(np.allclose(sums[g], x[g::3].sum(0)) for g in range(3))
