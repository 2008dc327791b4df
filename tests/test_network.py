"""Patterns of the station network against a singular value decomposition of the whole matrix."""

from __future__ import annotations

import numpy as np
import pytest

from vectorframe.functions.codes import CORE_CODES
from vectorframe.plans import climate, network


def test_patterns_equal_singular_vectors(spark, sf001, tmp_path):
    got = network.station_network_patterns(spark, sf001, str(tmp_path / "a")).toPandas()
    months = climate.monthly_values(climate.current_series(spark, sf001)).where("defined > 0").toPandas()
    months = months[months["Measurement"].isin(CORE_CODES)]
    assert set(got["Measurement"]) == set(months["Measurement"])
    months["away"] = months["mean"] - months.groupby(["Measurement", "Station", "month"])["mean"].transform("mean")
    for code, part in months.groupby("Measurement"):
        matrix = part.pivot(index=["Year", "month"], columns="Station", values="away").fillna(0)
        shares = np.linalg.svd(matrix.to_numpy(), compute_uv=False) ** 2
        shares = shares / shares.sum()
        mine = got[got["Measurement"] == code].pivot(index="Station", columns="component", values="loading")
        assert list(mine.columns) == [1, 2, 3, 4, 5] and set(mine.index) == set(matrix.columns)
        loadings = mine.loc[matrix.columns].to_numpy()
        assert np.allclose(loadings.T @ loadings, np.eye(5), atol=1e-7)
        reached = ((matrix.to_numpy() @ loadings) ** 2).sum(0) / (matrix.to_numpy() ** 2).sum()
        assert reached == pytest.approx(shares[:5], rel=1e-7)
        assert got[got["Measurement"] == code].groupby("component")["share"].first().to_numpy() == pytest.approx(shares[:5], rel=1e-7)
        assert (loadings[np.abs(loadings).argmax(0), range(5)] > 0).all()


def test_networks_without_variation_have_no_patterns(spark):
    flat = [("TMAX", "a", [0.0] * network.MONTHS), ("TMIN", "a", [1.0, -1.0] + [0.0] * (network.MONTHS - 2)), ("TMIN", "b", [0.0] * network.MONTHS)]
    schema = "Measurement string, Station string, anomalies array<double>"
    found = {(r.Measurement, r.component, r.Station): (r.share, r.loading) for r in network.network_patterns(spark.createDataFrame(flat, schema)).collect()}
    assert found == {("TMIN", 1, "a"): pytest.approx((1, 1)), ("TMIN", 1, "b"): pytest.approx((1, 0))}
    assert network.network_patterns(spark.createDataFrame([], schema)).count() == 0
