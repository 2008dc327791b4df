"""Delivery jobs keep their tables between runs: a rerun replaces or merges, and never piles up copies."""

from __future__ import annotations

import pyarrow.parquet as pq

from oracle import compare, duckdb_connection
from vectorframe.functions.series import register_sql_functions
from vectorframe.operators import quality
from vectorframe.operators.batches import fingerprint
from vectorframe.plans import delivery, weather
from vectorframe.sources import tables
from vectorframe.sources.files import write_partitioned


def test_upsert_twice_then_with_a_new_delivery(spark, sf0001, tmp_path):
    source, target = tmp_path / "in", str(tmp_path / "latest")
    source.mkdir()
    table = pq.read_table(tables.table_path(sf0001, "weather_series"))
    pq.write_table(pq.read_table(tables.table_path(sf0001, "element_codes")), str(source / "element_codes.parquet"))
    pq.write_table(table.slice(0, 200), str(source / "weather_series.parquet"))
    first = delivery.latest_series_upsert(spark, str(source), target).toPandas()
    assert compare(delivery.latest_series_upsert(spark, str(source), target).toPandas(), first) == []
    # The next delivery holds only the remaining rows; the table still has the earlier ones.
    later = tmp_path / "later"
    later.mkdir()
    pq.write_table(pq.read_table(tables.table_path(sf0001, "element_codes")), str(later / "element_codes.parquet"))
    pq.write_table(table.slice(200), str(later / "weather_series.parquet"))
    got = delivery.latest_series_upsert(spark, str(later), target).toPandas()
    assert compare(got, duckdb_connection(sf0001).sql(delivery.LATEST_SERIES_UPSERT_SQL).df()) == []


def test_upsert_after_an_interrupted_commit(spark, sf0001, tmp_path):
    target = str(tmp_path / "latest")
    # A run that stopped part-way has left some of its rows behind.
    rows = delivery.valid_weather(spark, sf0001)
    quality.add_delivery(rows.limit(5), target, fingerprint(rows))
    got = delivery.latest_series_upsert(spark, sf0001, target).toPandas()
    assert compare(got, duckdb_connection(sf0001).sql(delivery.LATEST_SERIES_UPSERT_SQL).df()) == []


def test_partitioned_copy_is_replaced(spark, sf0001, tmp_path):
    target = str(tmp_path / "by_state")
    for _ in range(2):
        delivery.state_partitioned_copy(spark, sf0001, target=target).count()
    assert spark.read.parquet(target).count() == tables.weather(spark, sf0001).count()


def test_a_large_partition_value_is_split_by_size(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        rows = spark.range(0, 40_000, 1, 8).selectExpr("id", "uuid() AS pad", "if(id % 100 = 0, 'small', 'large') AS state")
        write_partitioned(rows, str(tmp_path / "t"), "state")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {p.name: len(list(p.glob("*.parquet"))) for p in (tmp_path / "t").iterdir() if p.is_dir()}
    assert files["state=large"] > 3


def test_validation_counts(spark, sf0001, tmp_path):
    valid = delivery.validate_weather_rows(spark, sf0001, str(tmp_path / "v"))
    counts = spark.read.parquet(str(tmp_path / "v" / "counts")).first()
    assert counts["valid"] == valid.count()
    assert counts["valid"] + counts["quarantined"] == tables.weather(spark, sf0001).count()


def test_unpacked_words_hold_the_same_bytes(spark, sf0001):
    import numpy as np

    register_sql_functions(spark)
    stored = {}
    for r in tables.weather(spark, sf0001).select("Station", "Measurement", "Year", "loaded_at", "Values").collect():
        stored.setdefault((r[0], r[1], r[2], r[3]), []).append(r["Values"])
    for r in weather.unpack_series_sql(spark, sf0001).collect():
        cells = stored[r[0], r[1], r[2], r[3]]
        if r["words"] is None:
            assert any(c is None or len(c) != 730 for c in cells) and r["day_values"] is None and r["n_missing"] is None
        else:
            packed = np.array(r["words"], "<i2").tobytes()
            assert packed in [bytes(c) for c in cells if c is not None]
            days = np.frombuffer(packed, "<f2").astype(float)
            assert np.array_equal(days, np.array([np.nan if v is None else v for v in r["day_values"]]), equal_nan=True)
            assert r["n_missing"] == np.isnan(days).sum()
