"""Physical plans: filters and columns reach the scan, small sides are broadcast, top-k limits per task."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_list_filter_is_pushed_and_columns_pruned(spark, sf001):
    from vectorframe.plans import weather

    plan = _plan(weather.rows_of_measurements(spark, sf001))
    assert "PushedFilters: [In(Measurement" in plan
    assert "ReadSchema: struct<Station:string,Measurement:string,Year:bigint,Values:binary>" in plan


def test_top_codes_are_broadcast_for_the_semi_join(spark, sf001):
    from vectorframe.plans import weather

    plan = _plan(weather.top_measurement_rows(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_slowest_trials_limit_rows_before_the_shuffle(spark, sf001):
    from vectorframe.plans import timings

    plan = _plan(timings.latency_slowest_trials(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_partition_read_is_pruned(spark, sf001):
    from vectorframe.plans import delivery

    plan = _plan(delivery.state_partitioned_copy(spark, sf001))
    assert "PartitionFilters: [isnotnull(state" in plan and "(state#" in plan


def test_histogram_scan_reads_two_columns(spark, sf001):
    from vectorframe.plans import weather

    plan = _plan(weather.missing_day_histograms(spark, sf001))
    assert "ReadSchema: struct<Measurement:string,Values:binary>" in plan


def test_daily_rows_are_written_in_even_shares(spark, tmp_path):
    import datetime as dt

    import numpy as np
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from vectorframe.plans import weather
    from vectorframe.sources import tables

    at, packed = dt.datetime(2020, 1, 2, 3, 4, 5, 678901), np.arange(365, dtype="<f2").tobytes()
    for part, count in enumerate((40, 1, 1, 1, 1, 1, 1)):
        rows = [(f"S{part}-{n}", "TMAX", 2000, packed, *[None] * 6, at) for n in range(count)]
        spark.createDataFrame(rows, tables.WEATHER_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "weather_series.parquet"))
    kind = spark.conf.get("spark.sql.parquet.outputTimestampType")
    daily = weather.daily_values_long(spark, str(tmp_path))
    shares = [r["count"] for r in daily.groupBy(F.input_file_name()).count().collect()]
    assert sum(shares) == 46 * 365 and max(shares) <= 9 * 365
    assert pq.read_schema(daily.inputFiles()[0].removeprefix("file://")).field("loaded_at").type.unit == "us"
    assert daily.select("loaded_at").distinct().collect() == [(at,)]
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == kind
