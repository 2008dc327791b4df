"""Monthly values, anomalies and missing spells against plain loops over the current series."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from vectorframe.plans import climate
from vectorframe.sources import tables


@pytest.fixture(scope="module")
def current(spark, sf0001):
    """(station, code) -> year -> 365 values."""
    out = defaultdict(dict)
    for r in climate.current_series(spark, sf0001).collect():
        assert r.Year not in out[r.Station, r.Measurement]
        out[r.Station, r.Measurement][r.Year] = np.frombuffer(bytes(r["Values"]), "<f2").astype(float)
    return out


def test_smoothed_codes_are_spelt_as_in_the_catalog(current):
    assert any(code.endswith("_s20") for _, code in current)


def test_months(spark, sf0001, current, tmp_path):
    rows = climate.monthly_station_values(spark, sf0001, str(tmp_path / "m")).collect()
    assert len(rows) == 12 * sum(map(len, current.values()))
    ends = np.cumsum(climate.MONTH_DAYS)
    for r in rows:
        part = current[r.Station, r.Measurement][r.Year][ends[r.month - 1] - climate.MONTH_DAYS[r.month - 1] : ends[r.month - 1]]
        part = part[~np.isnan(part)]
        assert r.defined == len(part) and np.isclose(r.total, part.sum())
        expected = (part.mean(), part.min(), part.max()) if len(part) else (None, None, None)
        assert (r.mean, r.min, r.max) == pytest.approx(expected) if len(part) else (r.mean, r.min, r.max) == expected


def test_anomalies_add_up_to_nothing(spark, sf0001, current):
    sums, count, stations = defaultdict(float), defaultdict(int), defaultdict(int)
    for (_, code), years in current.items():
        if code in climate.CORE_CODES:
            x = np.stack(list(years.values()))
            known = ~np.isnan(x)
            normal = np.where(known, x, 0).sum(0) / np.maximum(known.sum(0), 1)
            for year, row in years.items():
                some = ~np.isnan(row)
                if some.any():
                    sums[code, year] += (row - normal)[some].sum()
                    count[code, year] += int(some.sum())
                    stations[code, year] += 1
    rows = {(r.Measurement, r.Year): r for r in climate.yearly_anomalies(spark, sf0001).collect()}
    assert rows.keys() == count.keys()
    for key, r in rows.items():
        assert (r.n_values, r.stations) == (count[key], stations[key])
        assert abs(r.mean_anomaly - sums[key] / count[key]) < 1e-6


def test_spells_cover_every_missing_day_once(spark, sf0001, current):
    expected = set()
    for (station, code), years in current.items():
        run = None
        for year in sorted(years):
            if run and year - 1 not in years:
                expected.add((station, code, *run))
                run = None
            for day, value in enumerate(years[year]):
                if np.isnan(value):
                    run = (run[0], run[1], run[2] + 1) if run else (year, day, 1)
                elif run:
                    expected.add((station, code, *run))
                    run = None
        if run:
            expected.add((station, code, *run))
    assert {tuple(r) for r in climate.missing_spells(spark, sf0001).collect()} == expected


def test_spells_of_a_station_keep_its_elements_apart(spark, tmp_path):
    """Elements of one station meet in one call; a run never goes on from one into the next."""

    def series(*missing):
        values = np.ones(365, "<f2")
        for first, last in missing:
            values[first : last + 1] = np.nan
        return values.tobytes()

    # Made-up deliveries: a copy, a station without a name, a year without values and a year that was not delivered.
    delivered = [
        ("S1", "TMIN", 2001, series((0, 4))), ("S1", "TMAX", 2000, series((10, 11), (360, 364))), ("S1", "TMAX", 2000, series((10, 11), (360, 364))),
        ("S1", "TMIN", 2003, series((0, 0))), ("S1", "TMAX_s20", 2001, series()), ("S2", "TMAX", 2002, series((0, 1))), ("S2", "TMAX", 2001, series((0, 364))),
        ("S2", "TMAX", 2000, series((364, 364))), (None, "tmax", 2001, series((0, 2))), ("S1", "TMIN", None, series((5, 5))), ("S1", "TMIN", 2002, None),
    ]
    rows = [(*r, None, None, None, None, None, None, datetime(2014, 1, 1)) for r in delivered]
    spark.createDataFrame(rows, tables.WEATHER_SCHEMA).write.parquet(f"{tmp_path}/weather_series.parquet")
    codes = [(code, code[:4], "core", "", None) for code in ("TMAX", "TMIN", "TMAX_s20")]
    spark.createDataFrame(codes, tables.ELEMENT_CODES_SCHEMA).write.parquet(f"{tmp_path}/element_codes.parquet")
    found = climate.missing_spells(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("S1", "TMAX", 2000, 10, 2), ("S1", "TMAX", 2000, 360, 5), ("S1", "TMIN", 2001, 0, 5), ("S1", "TMIN", 2003, 0, 1),
        ("S2", "TMAX", 2000, 364, 368), (None, "TMAX", 2001, 0, 3),
    ], key=str)
    calls = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "FlatMapGroupsInArrow" in line]
    assert calls and not any("Measurement" in line.split("]")[0] for line in calls)
