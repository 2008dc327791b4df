"""Jobs over delivered weather rows: validation, de-duplication, current versions and catalog checks.

Deliveries repeat rows, revise series, and carry dirty codes and impossible
years.  These jobs separate valid rows from quarantined ones, keep one
current row per (Station, Measurement, Year), and reconcile the delivered
codes with the element catalog.  Large inputs are reduced by key before any
join; the catalog (a fixed, small dimension table) is the only side ever
broadcast.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.functions.codes import FIRST_YEAR, LAST_YEAR, normalise_code
from vectorframe.functions.series import DAYS_PER_YEAR, count_missing, decode_series
from vectorframe.operators import quality
from vectorframe.operators.batches import fingerprint
from vectorframe.plans.decode_sql import DAILY_VALUES_CTE
from vectorframe.session import job_path
from vectorframe.sources import tables
from vectorframe.sources.files import read_partition, write_partitioned

WEATHER_COLUMNS = quality.WEATHER_COLUMNS
log = logging.getLogger(__name__)
# Attributes that describe a station and should agree on all its rows.
STATION_ATTRIBUTES = ("name", "state", "latitude", "longitude", "elevation", "dist_coast")
PARTITION_STATE = "KA"


def validate_weather_rows(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write valid rows (normalised codes), quarantined rows (with a reason) and the counts of both; return the valid ones.

    The tables lie below ``target``: ``valid``, ``quarantined`` and ``counts``.
    """
    target = target or job_path(spark, "weather_validated", sf_dir)
    valid, _, counts = quality.write_validated(tables.weather(spark, sf_dir), tables.element_codes(spark, sf_dir), target)
    found = counts.first()
    log.warning("weather rows: %d valid, %d quarantined (%s)", found["valid"], found["quarantined"], target)
    return valid


_VALID_SQL = f"""SELECT "Station", upper(trim("Measurement", ' \t\n\r')) AS "Measurement", "Year", "Values", dist_coast, latitude,
       longitude, elevation, state, name, loaded_at
FROM weather_series
WHERE octet_length("Values") = {2 * DAYS_PER_YEAR} AND "Year" BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
  AND upper(trim("Measurement", ' \t\n\r')) IN (SELECT code FROM element_codes)"""

VALIDATE_WEATHER_ROWS_SQL = _VALID_SQL


def valid_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    valid, _ = quality.validate_weather(tables.weather(spark, sf_dir), tables.element_codes(spark, sf_dir))
    return valid


def latest_series_upsert(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Merge the valid rows into a table of current rows per (Station, Measurement, Year) and return that table.

    The table lies at ``target`` and outlasts the run: later deliveries update
    it, and merging the same rows again changes nothing.
    """
    target = target or job_path(spark, "latest_series", sf_dir)
    rows = valid_weather(spark, sf_dir)
    quality.add_delivery(rows, target, fingerprint(rows))
    return quality.current_series(spark, target)


_LATEST_SQL = f"""SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY "Station", "Measurement", "Year"
                               ORDER BY loaded_at DESC, "Values" DESC, dist_coast DESC NULLS LAST, latitude DESC NULLS LAST,
                                        longitude DESC NULLS LAST, elevation DESC NULLS LAST, state DESC NULLS LAST,
                                        name DESC NULLS LAST) AS _rn
  FROM ({_VALID_SQL})) WHERE _rn = 1"""

LATEST_SERIES_UPSERT_SQL = _LATEST_SQL


def weather_exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one copy of every distinct delivered row as a table and return it."""
    path = job_path(spark, "weather_dedup", sf_dir)
    quality.exact_dedup(tables.weather(spark, sf_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(tables.WEATHER_SCHEMA).parquet(path)


WEATHER_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM weather_series"


def series_revision_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid (Station, Measurement, Year) keys delivered with two or more distinct contents."""
    return quality.revision_report(valid_weather(spark, sf_dir))


SERIES_REVISION_REPORT_SQL = f"""SELECT "Station", "Measurement", "Year", count(DISTINCT "Values")::BIGINT AS versions,
       count(*)::BIGINT AS deliveries, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM ({_VALID_SQL}) GROUP BY 1, 2, 3 HAVING count(DISTINCT "Values") >= 2"""


def station_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station over its current series: year span, distinct years and codes, series and mean defined days."""
    current = quality.latest_versions(valid_weather(spark, sf_dir))
    rows = current.select(
        "Station", "Measurement", "Year", "name", "state", "loaded_at",
        (F.lit(DAYS_PER_YEAR) - count_missing("Values")).alias("_defined"),
    )
    # Latest delivery first, then Measurement and Year ascending: the smallest of this struct names the station.
    newest = F.min(F.struct((-F.unix_micros("loaded_at")).alias("t"), "Measurement", "Year", "name", "state")).alias("_newest")
    agg = rows.groupBy("Station").agg(
        newest,
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count_distinct("Year").alias("years"),
        F.count_distinct("Measurement").alias("elements"),
        F.count(F.lit(1)).alias("series"),
        F.avg(F.col("_defined").cast("double")).alias("mean_defined_days"),
    )
    return agg.select(
        "Station", F.col("_newest.name").alias("name"), F.col("_newest.state").alias("state"),
        "first_year", "last_year", "years", "elements", "series", "mean_defined_days",
    )


STATION_COVERAGE_SQL = (
    f"WITH latest AS ({_LATEST_SQL}),\n"
    + DAILY_VALUES_CTE.strip().replace("FROM weather_series WHERE", "FROM latest WHERE", 1)
    + """,
per_row AS (
  SELECT _rid, any_value("Station") AS "Station", any_value("Measurement") AS m, any_value("Year") AS y,
         any_value(name) AS name, any_value(state) AS state, any_value(loaded_at) AS t, count(value) AS defined
  FROM daily GROUP BY _rid)
SELECT "Station", arg_min_null(name, (-epoch_us(t), m, y)) AS name, arg_min_null(state, (-epoch_us(t), m, y)) AS state,
       min(y)::BIGINT AS first_year, max(y)::BIGINT AS last_year, count(DISTINCT y)::BIGINT AS years,
       count(DISTINCT m)::BIGINT AS elements, count(*)::BIGINT AS series, avg(defined)::DOUBLE AS mean_defined_days
FROM per_row GROUP BY 1"""
)


def measurement_catalog_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every catalogued code with its rows, stations and in-range year span among delivered rows (0 when unused)."""
    w = tables.weather(spark, sf_dir)
    year = F.when(F.col("Year").between(FIRST_YEAR, LAST_YEAR), F.col("Year"))
    usage = w.groupBy(normalise_code("Measurement").alias("code")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Station").alias("n_stations"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )
    codes = tables.element_codes(spark, sf_dir)
    joined = codes.join(usage, "code", "left")
    return joined.select(
        "code", "kind", "unit",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations"),
        "first_year", "last_year",
    )


MEASUREMENT_CATALOG_SUMMARY_SQL = f"""WITH u AS (
  SELECT upper(trim("Measurement", ' \t\n\r')) AS code, count(*) AS n_rows, count(DISTINCT "Station") AS n_stations,
         min("Year") FILTER (WHERE "Year" BETWEEN {FIRST_YEAR} AND {LAST_YEAR}) AS first_year,
         max("Year") FILTER (WHERE "Year" BETWEEN {FIRST_YEAR} AND {LAST_YEAR}) AS last_year
  FROM weather_series GROUP BY 1)
SELECT c.code, c.kind, c.unit, coalesce(u.n_rows, 0)::BIGINT AS n_rows, coalesce(u.n_stations, 0)::BIGINT AS n_stations,
       u.first_year::BIGINT AS first_year, u.last_year::BIGINT AS last_year
FROM element_codes c LEFT JOIN u ON u.code = c.code"""


def unknown_code_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered codes that match no catalogued code even after trimming and upper-casing, with their row counts."""
    w = tables.weather(spark, sf_dir)
    counts = w.groupBy("Measurement").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "Measurement", normalise_code("Measurement").alias("normalised"), "n_rows"
    )
    codes = tables.element_codes(spark, sf_dir).select(F.col("code").alias("normalised"))
    return counts.join(codes, "normalised", "left_anti").select("Measurement", "normalised", "n_rows")


UNKNOWN_CODE_REPORT_SQL = """SELECT "Measurement", upper(trim("Measurement", ' \t\n\r')) AS normalised, count(*)::BIGINT AS n_rows
FROM weather_series GROUP BY 1
HAVING upper(trim("Measurement", ' \t\n\r')) NOT IN (SELECT code FROM element_codes)"""


def station_attribute_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stations whose descriptive attributes take more than one distinct combination across rows."""
    w = tables.weather(spark, sf_dir)
    sets = w.select("Station", *STATION_ATTRIBUTES).distinct()
    return sets.groupBy("Station").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)


STATION_ATTRIBUTE_CONFLICTS_SQL = f"""SELECT "Station", count(*)::BIGINT AS variants
FROM (SELECT DISTINCT "Station", {", ".join(STATION_ATTRIBUTES)} FROM weather_series) GROUP BY 1 HAVING count(*) > 1"""


def stack_core_and_smoothed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of core codes (variant 'raw') stacked with rows of their smoothed twins (variant 's20'), by base code."""
    codes = tables.element_codes(spark, sf_dir).where(F.col("kind").isin("core", "smoothed"))
    variant = F.when(F.col("kind") == "core", "raw").otherwise("s20")
    chosen = codes.select(F.col("code").alias("Measurement"), "base_code", variant.alias("variant"))
    return tables.weather(spark, sf_dir).join(chosen, "Measurement").select("Station", "base_code", "variant", "Year", "Values")


STACK_CORE_AND_SMOOTHED_SQL = """SELECT w."Station", c.base_code, CASE c.kind WHEN 'core' THEN 'raw' ELSE 's20' END AS variant,
       w."Year", w."Values"
FROM weather_series w JOIN element_codes c ON c.code = w."Measurement" WHERE c.kind IN ('core', 'smoothed')"""


def state_partitioned_copy(spark: SparkSession, sf_dir: str, state: str = PARTITION_STATE, target: str | None = None) -> DataFrame:
    """Write the weather table to ``target`` partitioned by state, then read back only one state's partition."""
    path = target or job_path(spark, "weather_by_state", sf_dir)
    write_partitioned(tables.weather(spark, sf_dir), path, "state")
    return read_partition(spark, path, tables.WEATHER_SCHEMA, "state", state)


STATE_PARTITIONED_COPY_SQL = f"""SELECT * FROM weather_series WHERE state = '{PARTITION_STATE}'"""


def daily_temperature_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station and year with both current TMAX and TMIN: shared days, their mean range, and days on which TMIN is higher."""
    both = valid_weather(spark, sf_dir).where(F.col("Measurement").isin("TMAX", "TMIN"))
    current = quality.latest_versions(both)
    packed = [F.max(F.when(F.col("Measurement") == code, F.col("Values"))).alias(code) for code in ("TMAX", "TMIN")]
    pairs = current.groupBy("Station", "Year").agg(*packed).where("TMAX IS NOT NULL AND TMIN IS NOT NULL")
    ranges = F.filter(F.zip_with(decode_series("TMAX"), decode_series("TMIN"), lambda high, low: high - low), lambda r: r.isNotNull())
    found = pairs.select("Station", "Year", ranges.alias("ranges")).withColumn("days", F.size("ranges"))
    total = F.aggregate("ranges", F.lit(0.0), lambda acc, r: acc + r)
    return found.select(
        "Station", "Year", "days", F.try_divide(total, F.col("days")).alias("mean_range"), F.size(F.filter("ranges", lambda r: r < 0)).alias("conflicts")
    )


DAILY_TEMPERATURE_RANGE_SQL = (
    f"WITH latest AS ({_LATEST_SQL}),\n"
    + DAILY_VALUES_CTE.strip().replace("FROM weather_series WHERE", "FROM latest WHERE", 1)
    + """
SELECT h."Station", h."Year", count(h.value - l.value)::INTEGER AS days, avg(h.value - l.value)::DOUBLE AS mean_range,
       (count(*) FILTER (WHERE l.value > h.value))::INTEGER AS conflicts
FROM daily h JOIN daily l ON l."Station" = h."Station" AND l."Year" = h."Year" AND l.day = h.day
WHERE h."Measurement" = 'TMAX' AND l."Measurement" = 'TMIN' GROUP BY 1, 2"""
)
