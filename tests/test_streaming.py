"""Streaming jobs: several batches, a stop and a resume give the same result as one batch over the whole table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from oracle import compare, duckdb_connection
from vectorframe.functions.codes import CORE_CODES
from vectorframe.operators import batches
from vectorframe.plans import delivery, series_stats, weather
from vectorframe.streaming import jobs
from vectorframe.sources import tables


def _land(source_folder, landing, name, parts, start=0):
    """Copy a table into ``landing`` as several delivery files, in file order."""
    t = pq.read_table(tables.table_path(source_folder, name))
    step = -(-t.num_rows // parts)
    for k in range(parts):
        pq.write_table(t.slice(k * step, step), str(landing / f"{name}-{start + k:03d}.parquet"))


def test_counts_survive_stop_and_resume(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    target = jobs.StreamTarget(str(tmp_path / "ck"), str(tmp_path / "result"))
    t = pq.read_table(tables.table_path(sf0001, "weather_series"))
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half // 2), str(landing / "weather_series-000.parquet"))
    pq.write_table(t.slice(half // 2, half - half // 2), str(landing / "weather_series-001.parquet"))
    jobs.streaming_measurement_counts(spark, str(landing), target, max_files_per_trigger=1)
    # The job stops; more deliveries land; the same checkpoint resumes.
    pq.write_table(t.slice(half), str(landing / "weather_series-002.parquet"))
    got = jobs.streaming_measurement_counts(spark, str(landing), target, max_files_per_trigger=1).toPandas()
    expected = weather.measurement_row_counts(spark, sf0001).toPandas()
    assert compare(got, expected) == []


def test_latest_series_in_batches_equals_batch_job(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(sf0001, landing, "weather_series", 3)
    pq.write_table(pq.read_table(tables.table_path(sf0001, "element_codes")), str(landing / "element_codes.parquet"))
    target = jobs.StreamTarget(str(tmp_path / "ck"), str(tmp_path / "result"))
    got = jobs.streaming_latest_series(spark, str(landing), target, max_files_per_trigger=1).toPandas()
    con = duckdb_connection(sf0001)
    assert compare(got, con.sql(delivery.LATEST_SERIES_UPSERT_SQL).df()) == []
    quarantine = spark.read.parquet(f"{target.result}/quarantine")
    assert quarantine.select("reason").distinct().count() >= 1


def test_batch_aggregates_in_batches(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(sf0001, landing, "weather_series", 4)
    _land(sf0001, landing, "access_latencies", 3)
    pq.write_table(pq.read_table(tables.table_path(sf0001, "element_codes")), str(landing / "element_codes.parquet"))
    con = duckdb_connection(sf0001)
    cases = [
        (jobs.streaming_missing_histograms, jobs.STREAMING_MISSING_HISTOGRAMS_SQL),
        (jobs.streaming_position_means, jobs.STREAMING_POSITION_MEANS_SQL),
        (jobs.streaming_latency_stats, jobs.STREAMING_LATENCY_STATS_SQL),
        (jobs.streaming_load_volume_by_day, jobs.STREAMING_LOAD_VOLUME_BY_DAY_SQL),
    ]
    for k, (job, sql) in enumerate(cases):
        target = jobs.StreamTarget(str(tmp_path / f"ck{k}"), str(tmp_path / f"result{k}"))
        got = job(spark, str(landing), target, max_files_per_trigger=1).toPandas()
        assert compare(got, con.sql(sql).df(), rel=1e-9) == [], job.__name__


def test_replayed_batch_is_not_applied_twice(spark, tmp_path):
    path, one = str(tmp_path / "t"), spark.createDataFrame([(1,)], "n INT")

    def add(batch_id):
        known = batches.read_result(spark, path, before=batch_id)
        batches.write_result(one if known is None else known.unionByName(one), path, batch_id)

    for batch_id in (0, 0, 1, 2, 2):
        add(batch_id)
    assert batches.read_result(spark, path).count() == 3
    for batch_id in (0, 1, 1):
        batches.write_batch(one, str(tmp_path / "b"), batch_id)
    assert batches.read_batches(spark, str(tmp_path / "b"), "n INT").count() == 2
    assert batches.read_batches(spark, str(tmp_path / "none"), "n INT").count() == 0 and batches.read_result(spark, str(tmp_path / "none")) is None


def test_covariance_in_batches_equals_one_pass(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    target = jobs.StreamTarget(str(tmp_path / "ck"), str(tmp_path / "result"))
    table = pq.read_table(tables.table_path(sf0001, "weather_series"))
    # A batch without core codes, two of unequal size, a stop, and the rest.
    pq.write_table(table.filter(pc.equal(table["Measurement"], "none")), str(landing / "weather_series-000.parquet"))
    pq.write_table(table.slice(0, 40), str(landing / "weather_series-001.parquet"))
    pq.write_table(table.slice(40, 150), str(landing / "weather_series-002.parquet"))
    jobs.streaming_measurement_statistics(spark, str(landing), target, max_files_per_trigger=1)
    pq.write_table(table.slice(190), str(landing / "weather_series-003.parquet"))
    got = jobs.streaming_measurement_statistics(spark, str(landing), target, max_files_per_trigger=1)
    expected = series_stats.pairwise_covariance(spark, sf0001)
    assert got.columns == expected.columns and compare(got.toPandas(), expected.toPandas(), rel=1e-9) == []
    parts = jobs.read_components(spark, target).select("Measurement", "component", "eigenvalue").toPandas()
    assert compare(parts, series_stats.grouped_pca(spark, sf0001).select("Measurement", "component", "eigenvalue").toPandas(), rel=1e-6) == []


def test_station_normals_follow_revisions(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    target = jobs.StreamTarget(str(tmp_path / "ck"), str(tmp_path / "result"))
    pq.write_table(pq.read_table(tables.table_path(sf0001, "element_codes")), str(landing / "element_codes.parquet"))
    table = pq.read_table(tables.table_path(sf0001, "weather_series"))
    # Newest deliveries first: older versions that come later must change nothing.
    pq.write_table(table.slice(200), str(landing / "weather_series-000.parquet"))
    jobs.streaming_station_normals(spark, str(landing), target, max_files_per_trigger=1)
    pq.write_table(table.slice(0, 90), str(landing / "weather_series-001.parquet"))
    pq.write_table(table.slice(90, 110), str(landing / "weather_series-002.parquet"))
    got = jobs.streaming_station_normals(spark, str(landing), target, max_files_per_trigger=1).toPandas()
    current = duckdb_connection(sf0001).sql(delivery.LATEST_SERIES_UPSERT_SQL).df()
    assert compare(got, _normals(current)) == []

    # Made-up revisions: every series of one station is withdrawn, each of its days being missing now.
    core = current[current["Measurement"].isin(CORE_CODES)]
    gone = core["Station"].iloc[0]
    withdrawn = core[core["Station"] == gone].assign(Values=np.full(365, np.nan, "<f2").tobytes(), loaded_at=pd.Timestamp("2020-01-01", tz="UTC"))
    pq.write_table(pa.Table.from_pandas(withdrawn[table.column_names], table.schema, preserve_index=False), str(landing / "weather_series-003.parquet"))
    got = jobs.streaming_station_normals(spark, str(landing), target).toPandas()
    assert compare(got, _normals(current[current["Station"] != gone])) == [] and gone not in set(got["Station"])


def _normals(current):
    month = np.repeat(np.arange(1, 13), [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31])
    rows = []
    for (station, code), series in current[current["Measurement"].isin(CORE_CODES)].groupby(["Station", "Measurement"]):
        x = np.stack([np.frombuffer(v, "<f2").astype(float) for v in series["Values"]])
        for m in range(1, 13):
            part = x[:, month == m]
            known = ~np.isnan(part)
            if known.any():
                rows.append((station, code, m, int(known.any(1).sum()), int(known.sum()), part[known].mean()))
    return pd.DataFrame(rows, columns=["Station", "Measurement", "month", "years", "n_values", "normal"])


@pytest.mark.parametrize("layout", ["file", "deliveries", "folder"])
def test_stream_reads_every_layout_and_no_other_table(spark, sf0001, tmp_path, layout):
    table = pq.read_table(tables.table_path(sf0001, "weather_series"))
    if layout == "file":
        pq.write_table(table, str(tmp_path / "weather_series.parquet"))
    elif layout == "deliveries":
        _land(sf0001, tmp_path, "weather_series", 3)
    else:
        (tmp_path / "weather_series.parquet").mkdir()
        for k in range(3):
            pq.write_table(table.slice(k * 120, 120 if k < 2 else None), str(tmp_path / "weather_series.parquet" / f"part-{k}.parquet"))
    pq.write_table(table, str(tmp_path / "weather_series_old.parquet"))
    got = jobs.streaming_measurement_counts(spark, str(tmp_path)).toPandas()
    assert compare(got, weather.measurement_row_counts(spark, sf0001).toPandas()) == []


def test_every_stream_goes_on_where_it_stopped(spark, sf0001, tmp_path):
    """Half of each table lands, the jobs run and stop, the rest lands, and the same calls finish the work."""
    for name in ("weather_series", "access_latencies"):
        table = pq.read_table(tables.table_path(sf0001, name))
        pq.write_table(table.slice(0, table.num_rows // 2), str(tmp_path / f"{name}-000.parquet"))
    pq.write_table(pq.read_table(tables.table_path(sf0001, "element_codes")), str(tmp_path / "element_codes.parquet"))
    cases = [
        (jobs.streaming_measurement_counts, jobs.STREAMING_MEASUREMENT_COUNTS_SQL),
        (jobs.streaming_missing_histograms, jobs.STREAMING_MISSING_HISTOGRAMS_SQL),
        (jobs.streaming_position_means, jobs.STREAMING_POSITION_MEANS_SQL),
        (jobs.streaming_latency_stats, jobs.STREAMING_LATENCY_STATS_SQL),
        (jobs.streaming_load_volume_by_day, jobs.STREAMING_LOAD_VOLUME_BY_DAY_SQL),
        (jobs.streaming_latest_series, jobs.STREAMING_LATEST_SERIES_SQL),
    ]
    for job, _ in cases:
        job(spark, str(tmp_path)).count()
    for name in ("weather_series", "access_latencies"):
        table = pq.read_table(tables.table_path(sf0001, name))
        pq.write_table(table.slice(table.num_rows // 2), str(tmp_path / f"{name}-001.parquet"))
    con = duckdb_connection(sf0001)
    for job, sql in cases:
        assert compare(job(spark, str(tmp_path)).toPandas(), con.sql(sql).df(), rel=1e-9) == [], job.__name__
