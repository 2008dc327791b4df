"""Streaming jobs over weather deliveries and timing rows.

Sources are file streams over a landing folder (new Parquet files are new
deliveries), read with the declared schema.  Progress lives in the query's
checkpoint, so a stopped job resumes where it left off.  Results are plain
Parquet folders named by batch id (see ``operators/batches.py``), so a batch
replayed after a failure is not applied twice.

* Running aggregates (counts, histograms, day sums, latency moments) are
  Structured Streaming aggregations; Spark keeps their state in its state
  store and each batch writes the complete, small result.
* The latest-series table, the daily load volumes and the covariances keep state
  that is not a plain aggregate; each batch is reduced and merged into that state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorframe.functions.codes import CORE_CODES
from vectorframe.functions.series import DAYS_PER_YEAR, count_missing, is_valid_series
from vectorframe.operators import batches, pca, quality, vectors
from vectorframe.plans import climate, delivery, series_stats
from vectorframe.plans.decode_sql import MISSING_PER_ROW_CTE
from vectorframe.session import job_path
from vectorframe.sources import tables

# A row is late when its Year is at least this far below the largest Year delivered on an earlier day.
LATE_YEARS = 10


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder`` with its declared schema.

    The table is ``<name>.parquet``, a file or a folder of parts, and all
    deliveries beside it named ``<name>-<number>.parquet``.
    """
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-[0-9]*}}.parquet")


@dataclass
class StreamTarget:
    """Where a streaming job keeps its checkpoint and its result table."""

    checkpoint: str
    result: str

    @classmethod
    def of(cls, spark: SparkSession, name: str, folder: str) -> StreamTarget:
        """The same place on every run over ``folder``, so that a stopped job goes on where it was."""
        path = job_path(spark, f"stream_{name}", folder)
        return cls(f"{path}/checkpoint", f"{path}/result")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_complete(result: DataFrame, target: StreamTarget, until_done: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in complete mode; each batch replaces the whole (small) result."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batches.write_result(batch, target.result, batch_id)

    writer = result.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", target.checkpoint)
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        _run(query)
    return query


def merge_batches(source: DataFrame, target: StreamTarget, merge: Callable[[DataFrame, int], None], until_done: bool = True) -> StreamingQuery:
    """Hand every micro-batch to ``merge(batch, batch_id)``, which must be idempotent per batch id."""
    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", target.checkpoint)
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        _run(query)
    return query


def read_result(spark: SparkSession, target: StreamTarget) -> DataFrame:
    current = batches.read_result(spark, target.result)
    if current is None:
        raise RuntimeError(f"no batch has been written to {target.result}")
    return current


# ---------------------------------------------------------------- running aggregates


def measurement_counts(weather: DataFrame) -> DataFrame:
    return weather.groupBy("Measurement").agg(F.count(F.lit(1)).alias("n_rows"))


def missing_histograms(weather: DataFrame) -> DataFrame:
    valid = weather.where(is_valid_series("Values")).select("Measurement", count_missing("Values").alias("n_missing"))
    return valid.groupBy("Measurement", "n_missing").agg(F.count(F.lit(1)).alias("records"))


def position_sums(weather: DataFrame) -> DataFrame:
    """Per core code and day: sum and count of defined values.  Each task adds up its series before anything is shuffled."""
    core = weather.where(F.col("Measurement").isin(list(CORE_CODES)) & is_valid_series("Values"))
    partial = vectors.vector_partial_sums(core, ["Measurement"], "Values", DAYS_PER_YEAR)
    day = F.col("day")
    days = partial.select("Measurement", "_vec", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_YEAR - 1))).alias("day"))
    return days.groupBy("Measurement", "day").agg(
        F.sum(F.get("_vec", day)).alias("total"), F.sum(F.get("_vec", day + DAYS_PER_YEAR)).cast("long").alias("defined")
    )


def latency_stats(latencies: DataFrame) -> DataFrame:
    timed = latencies.where(F.col("seconds").isNotNull())
    return timed.groupBy("medium", "size_bytes").agg(
        F.count(F.lit(1)).alias("trials"), F.avg("seconds").alias("mean"), F.min("seconds").alias("min"), F.max("seconds").alias("max")
    )


def streaming_measurement_counts(spark: SparkSession, sf_dir: str, target: StreamTarget | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row count per Measurement as stored, over a stream of weather deliveries."""
    target = target or StreamTarget.of(spark, "measurement_counts", sf_dir)
    write_complete(measurement_counts(table_stream(spark, sf_dir, "weather_series", max_files_per_trigger)), target)
    return read_result(spark, target)


def streaming_missing_histograms(spark: SparkSession, sf_dir: str, target: StreamTarget | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of valid records per Measurement and missing-day count."""
    target = target or StreamTarget.of(spark, "missing_histograms", sf_dir)
    write_complete(missing_histograms(table_stream(spark, sf_dir, "weather_series", max_files_per_trigger)), target)
    return read_result(spark, target)


def streaming_position_means(spark: SparkSession, sf_dir: str, target: StreamTarget | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-day sums, counts and means of the core codes' defined values (the mean annual curve)."""
    target = target or StreamTarget.of(spark, "position_means", sf_dir)
    write_complete(position_sums(table_stream(spark, sf_dir, "weather_series", max_files_per_trigger)), target)
    sums = read_result(spark, target)
    return sums.select("Measurement", "day", "total", "defined", F.try_divide(F.col("total"), F.col("defined")).alias("mean"))


def streaming_latency_stats(spark: SparkSession, sf_dir: str, target: StreamTarget | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count, mean, minimum and maximum of non-null access times per medium and block size."""
    target = target or StreamTarget.of(spark, "latency_stats", sf_dir)
    write_complete(latency_stats(table_stream(spark, sf_dir, "access_latencies", max_files_per_trigger)), target)
    return read_result(spark, target)


# ---------------------------------------------------------------- merged state


def streaming_latest_series(spark: SparkSession, sf_dir: str, target: StreamTarget | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate each batch of deliveries, quarantine invalid rows and upsert valid ones into the latest-series table."""
    target = target or StreamTarget.of(spark, "latest_series", sf_dir)
    codes = tables.element_codes(spark, sf_dir)
    latest, quarantine = f"{target.result}/latest", f"{target.result}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        tagged = quality.tag_weather_rows(batch, codes).persist()
        try:
            batches.write_batch(quality.quarantined_rows(tagged), quarantine, batch_id)
            quality.add_delivery(quality.valid_rows(tagged), latest, batch_id)
        finally:
            tagged.unpersist()

    merge_batches(table_stream(spark, sf_dir, "weather_series", max_files_per_trigger), target, merge)
    return quality.current_series(spark, latest)


def streaming_station_normals(spark: SparkSession, sf_dir: str, target: StreamTarget | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly normals of every station's core codes over its current series, kept up to date batch by batch.

    Returns (Station, Measurement, month, years, n_values, normal).  A revised
    series replaces its earlier version, so normals are not running sums: a batch
    recomputes those of the stations and codes that it delivers, from their
    current series, and leaves all others as they are.
    """
    target = target or StreamTarget.of(spark, "station_normals", sf_dir)
    codes = tables.element_codes(spark, sf_dir)
    latest, normals = f"{target.result}/latest", f"{target.result}/normals"
    key, months = ["Station", "Measurement"], "months array<struct<month int, years long, n_values long, normal double>>"

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = quality.valid_rows(quality.tag_weather_rows(batch, codes))
        quality.add_delivery(valid.where(F.col("Measurement").isin(list(CORE_CODES))), latest, batch_id)
        delivered = spark.read.schema(tables.SCHEMAS["weather_series"]).parquet(f"{latest}/batch={batch_id}").select(*key).distinct()
        series = batches.read_batches(spark, latest, tables.SCHEMAS["weather_series"]).join(delivered, key, "left_semi")
        found = climate.station_normals(quality.latest_versions(series)).groupBy(*key).agg(
            F.sort_array(F.collect_list(F.struct("month", "years", "n_values", "normal"))).alias("months")
        )
        # A revision may leave a station without any value: its normals are then replaced by none.
        changed = delivered.join(found, key, "left").withColumn("made_by", F.lit(batch_id).cast("long"))
        batches.write_batch(changed, normals, batch_id)

    merge_batches(table_stream(spark, sf_dir, "weather_series", max_files_per_trigger), target, merge)
    kept = batches.read_batches(spark, normals, f"Station string, Measurement string, {months}, made_by long")
    return kept.groupBy(*key).agg(F.max_by("months", "made_by").alias("months")).select(*key, F.inline("months"))


def streaming_measurement_statistics(spark: SparkSession, sf_dir: str, target: StreamTarget | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running day covariance of each core code, with its principal components in a second table.

    Returns (Measurement, i, j, cov, pairs) as ``pairwise_covariance`` does for a
    whole table; ``read_components`` gives the components.  A batch is multiplied
    out once and its sums are added to those of the batches before it.  These sums,
    some 2 MB a code, are all that is kept of the series, so a batch costs the same
    after a year as on the first day.
    """
    target = target or StreamTarget.of(spark, "measurement_statistics", sf_dir)
    key = ["Measurement"]
    sums_path, covariance_path = f"{target.result}/sums", f"{target.result}/covariance"

    def merge(batch: DataFrame, batch_id: int) -> None:
        core = batch.where(F.col("Measurement").isin(list(CORE_CODES)) & is_valid_series("Values"))
        sums = vectors.cross_product_sums(core, key, "Values", DAYS_PER_YEAR, centred=True)
        known = batches.read_result(spark, sums_path, before=batch_id)
        if known is not None:
            sums = vectors.merge_vectors(known.unionByName(sums), [*key, "chunk"], column="_sum")
        batches.write_result(sums, sums_path, batch_id)
        sums = batches.read_result(spark, sums_path)
        covariance = series_stats.with_covariance(vectors.cross_product_rows(sums, key, DAYS_PER_YEAR, centred=True), key)
        batches.write_result(covariance, covariance_path, batch_id)
        components = pca.grouped_eigen(batches.read_result(spark, covariance_path), key, DAYS_PER_YEAR, row="cov")
        batches.write_result(components.drop("trace"), f"{target.result}/components", batch_id)

    merge_batches(table_stream(spark, sf_dir, "weather_series", max_files_per_trigger), target, merge)
    covariance = batches.read_result(spark, covariance_path)
    if covariance is None:
        raise RuntimeError(f"no batch has been written to {target.result}")
    return vectors.rows_to_pairs(covariance, key, ["cov", "pairs"])


def read_components(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Components of the newest covariance that ``streaming_measurement_statistics`` keeps, as ``grouped_pca`` gives them."""
    return batches.read_result(spark, f"{target.result}/components")


def streaming_load_volume_by_day(spark: SparkSession, sf_dir: str, target: StreamTarget | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per delivery day: rows, valid rows, distinct stations and late rows, maintained batch by batch.

    The state is two small tables: row and valid counts per (day, Year) and
    the distinct (day, Station) pairs.  Lateness depends on earlier days
    only, so it is derived from the state after each batch and stays right
    when a day's rows arrive in several batches or out of order.
    """
    target = target or StreamTarget.of(spark, "load_volume", sf_dir)
    codes = tables.element_codes(spark, sf_dir)
    counts_path, stations_path = f"{target.result}/day_year_counts", f"{target.result}/day_stations"

    def merge(batch: DataFrame, batch_id: int) -> None:
        tagged = quality.tag_weather_rows(batch, codes).withColumn("load_date", utc_date("loaded_at"))
        counts = tagged.groupBy("load_date", "Year").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("reason").isNull(), 1)).alias("valid")
        )
        stations = tagged.select("load_date", "Station").distinct()

        # A batch only adds its own reduced rows; they are combined on reading.
        batches.write_batch(counts, counts_path, batch_id)
        batches.write_batch(stations, stations_path, batch_id)

    merge_batches(table_stream(spark, sf_dir, "weather_series", max_files_per_trigger), target, merge)
    counts = batches.read_batches(spark, counts_path, "load_date date, Year long, rows long, valid long")
    counts = counts.groupBy("load_date", "Year").agg(F.sum("rows").alias("rows"), F.sum("valid").alias("valid"))
    stations = batches.read_batches(spark, stations_path, "load_date date, Station string").distinct()
    return load_volume_from_state(counts, stations)


def utc_date(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def load_volume_from_state(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily rows, valid rows, distinct stations and late rows from the (day, Year) counts and (day, Station) pairs."""
    per_day = counts.groupBy("load_date").agg(
        F.sum("rows").alias("rows"), F.sum("valid").alias("valid"), F.max("Year").alias("_max_year")
    )
    # One row per delivery day: the running maximum over earlier days is a window over days only.
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_day.select("load_date", F.max("_max_year").over(earlier).alias("_prior"))
    late = counts.join(prior, "load_date").groupBy("load_date").agg(
        F.sum(F.when(F.col("Year") <= F.col("_prior") - LATE_YEARS, F.col("rows")).otherwise(0)).alias("late")
    )
    distinct_stations = stations.groupBy("load_date").agg(F.count("Station").alias("stations"))
    out = per_day.join(late, "load_date").join(distinct_stations, "load_date", "left")
    return out.select(
        "load_date", F.col("rows").cast("long"), F.col("valid").cast("long"),
        F.coalesce(F.col("stations"), F.lit(0)).cast("long").alias("stations"), F.col("late").cast("long"),
    )


# SQL statements of the results: a finished stream equals the same computation over the whole table.
STREAMING_MEASUREMENT_COUNTS_SQL = 'SELECT "Measurement", count(*)::BIGINT AS n_rows FROM weather_series GROUP BY 1'

STREAMING_LATENCY_STATS_SQL = """SELECT medium, size_bytes, count(seconds)::BIGINT AS trials, avg(seconds) AS mean,
       min(seconds) AS min, max(seconds) AS max FROM access_latencies WHERE seconds IS NOT NULL GROUP BY 1, 2"""

STREAMING_MISSING_HISTOGRAMS_SQL = (
    "WITH " + MISSING_PER_ROW_CTE.strip() + """
SELECT "Measurement", n_missing::INTEGER AS n_missing, count(*)::BIGINT AS records FROM missing_per_row GROUP BY 1, 2"""
)

STREAMING_MEASUREMENT_STATISTICS_SQL = series_stats.PAIRWISE_COVARIANCE_SQL

STREAMING_POSITION_MEANS_SQL = series_stats.POSITION_MEANS_SQL

STREAMING_LATEST_SERIES_SQL = delivery.LATEST_SERIES_UPSERT_SQL

STREAMING_LOAD_VOLUME_BY_DAY_SQL = f"""WITH tagged AS (
  SELECT w.*, (w.loaded_at AT TIME ZONE 'UTC')::DATE AS load_date,
         (octet_length(w."Values") = {2 * DAYS_PER_YEAR} AND w."Year" BETWEEN 1871 AND 2013
          AND upper(trim(w."Measurement", ' \t\n\r')) IN (SELECT code FROM element_codes)) AS ok
  FROM weather_series w),
per_day AS (
  SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE ok) AS valid, count(DISTINCT "Station") AS stations,
         max("Year") AS max_year FROM tagged GROUP BY 1),
prior AS (
  SELECT load_date, max(max_year) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM per_day)
SELECT d.load_date, d.rows::BIGINT AS rows, d.valid::BIGINT AS valid, d.stations::BIGINT AS stations,
       (SELECT count(*) FROM tagged t WHERE t.load_date = d.load_date AND t."Year" <= p.prior_max - {LATE_YEARS})::BIGINT AS late
FROM per_day d JOIN prior p USING (load_date)"""
