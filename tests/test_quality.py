"""Validation reasons and the latest-version merge: idempotent, order-free, ties resolved by bytes."""

from __future__ import annotations

import datetime as dt

from vectorframe.operators import quality
from vectorframe.operators.batches import fingerprint
from vectorframe.sources.tables import ELEMENT_CODES_SCHEMA, WEATHER_SCHEMA

T0 = dt.datetime(2013, 5, 1, 12, 0, 0)
T1 = dt.datetime(2013, 6, 1, 12, 0, 0)
GOOD = b"\x00\x3c" * 365
OTHER = b"\x00\x40" * 365


def _rows(spark, rows):
    full = [(s, m, y, v, 1.0, 2.0, 3.0, 4.0, "KA", "made-up station", t) for s, m, y, v, t in rows]
    return spark.createDataFrame(full, WEATHER_SCHEMA)


def _codes(spark):
    return spark.createDataFrame([("TMAX", "TMAX", "core", "max temp", "degC")], ELEMENT_CODES_SCHEMA)


def test_reasons_in_order(spark):
    # Made-up deliveries: each breaks one rule, the last breaks all three.
    df = _rows(spark, [
        ("ZX1", " tmax ", 2000, GOOD, T0),
        ("ZX1", "TMAX", 2000, b"\x00" * 10, T0),
        ("ZX1", "TMAX", 1870, GOOD, T0),
        ("ZX1", "XXXX", 2000, GOOD, T0),
        ("ZX1", "XXXX", None, None, T0),
    ])
    valid, bad = quality.validate_weather(df, _codes(spark))
    assert [r.Measurement for r in valid.collect()] == ["TMAX"]
    assert sorted(r.reason for r in bad.collect()) == ["bad_values", "bad_values", "bad_year", "unknown_code"]


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    old = _rows(spark, [("ZX1", "TMAX", 2000, GOOD, T0), ("ZX2", "TMAX", 2001, GOOD, T0)])
    new = _rows(spark, [("ZX1", "TMAX", 2000, OTHER, T1), ("ZX2", "TMAX", 2001, OTHER, T0)])
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for rows, batch in ((old, 1), (new, 2), (new, 2), (old, 3)):
        quality.add_delivery(rows, a, batch)
    for rows, batch in ((new, 1), (old, 2)):
        quality.add_delivery(rows, b, batch)
    ra = sorted(tuple(r) for r in quality.current_series(spark, a).collect())
    rb = sorted(tuple(r) for r in quality.current_series(spark, b).collect())
    assert ra == rb and len(ra) == 2
    by_station = {r[0]: r for r in ra}
    assert by_station["ZX1"][3] == OTHER  # later delivery wins
    assert by_station["ZX2"][3] == OTHER  # same time: greater bytes win


def test_only_several_deliveries_are_merged_on_reading(spark, tmp_path):
    # Made-up deliveries: a copy, a revision, and rows without a station.
    first = [("ZX1", "TMAX", 2000, GOOD, T0), ("ZX1", "TMAX", 2000, GOOD, T0), ("ZX1", "TMAX", 2000, OTHER, T1), (None, "TMAX", 2000, GOOD, T0), (None, "TMAX", 2000, OTHER, T0)]
    path = str(tmp_path / "latest")
    assert quality.current_series(spark, path).collect() == []
    quality.add_delivery(_rows(spark, first).repartition(3), path, 0)
    found = quality.current_series(spark, path)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.Station, r["Values"], r.loaded_at) for r in found.collect()} == {("ZX1", OTHER, T1), (None, OTHER, T0)} and found.count() == 2
    quality.add_delivery(_rows(spark, [("ZX1", "TMAX", 2000, GOOD, T0), ("ZX2", "TMAX", 2000, GOOD, T0)]), path, 1)
    merged = quality.current_series(spark, path)
    assert {(r.Station, r["Values"]) for r in merged.collect()} == {("ZX1", OTHER), (None, OTHER), ("ZX2", GOOD)} and merged.count() == 3


def test_fingerprint_depends_on_rows_alone(spark):
    rows = _rows(spark, [("ZX1", "TMAX", 2000 + k, GOOD, T0) for k in range(20)])
    assert fingerprint(rows) == fingerprint(rows.repartition(5)) != fingerprint(rows.union(rows.limit(1)))
    assert fingerprint(rows.limit(0)) != fingerprint(rows.limit(1))


def test_validated_rows_lie_in_tables_of_their_own(spark, tmp_path):
    df = _rows(spark, [("ZX1", " tmax ", 2000, GOOD, T0), ("ZX1", "TMAX", 1870, GOOD, T0)])
    for _ in range(2):
        quality.write_validated(df, _codes(spark), str(tmp_path))
    assert [r.Measurement for r in spark.read.parquet(str(tmp_path / "valid")).collect()] == ["TMAX"]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "quarantined")).collect()] == ["bad_year"]
    assert tuple(spark.read.parquet(str(tmp_path / "counts")).first()) == (1, 1)
