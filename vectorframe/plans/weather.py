"""Exploration jobs over the weather table: projections, filters, counts, rankings and summaries.

Element codes are compared exactly as stored unless a job says otherwise,
so dirty spellings (lower case, blanks) are codes of their own here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.functions.codes import normalise_code
from vectorframe.functions.series import count_missing, decode_series, is_valid_series, one_hot, register_sql_functions
from vectorframe.operators import profile, quantiles, ranking
from vectorframe.plans.decode_sql import DAILY_VALUES_CTE, MISSING_PER_ROW_CTE
from vectorframe.session import job_path
from vectorframe.sources import tables
from vectorframe.sources.files import sql_on_file, sql_on_view

# Numeric weather columns that the describe job summarises.
NUMERIC_WEATHER_COLUMNS = ("Year", "dist_coast", "latitude", "longitude", "elevation")
# Element codes selected by the list filter job.
LISTED_CODES = ("TMAX", "TMIN", "TOBS")
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def project_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Select columns by name in any letter case; outputs keep the stored names, in the requested order."""
    lookup = {c.lower(): c for c in df.columns}
    return df.select(*[lookup[n.lower()] for n in names])


def weather_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of delivered weather rows, repeated and invalid rows included."""
    return profile.row_count(tables.weather(spark, sf_dir), "n_rows")


WEATHER_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM weather_series"


def station_year_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Station, Measurement and Year of every row (names resolved in any case)."""
    return project_columns(tables.weather(spark, sf_dir), ["station", "measurement", "year"])


STATION_YEAR_PROJECTION_SQL = 'SELECT "Station", "Measurement", "Year" FROM weather_series'


def station_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(longitude, latitude) of every row, duplicates and nulls kept, for mapping."""
    return tables.weather(spark, sf_dir).select("longitude", "latitude")


STATION_COORDINATES_SQL = "SELECT longitude, latitude FROM weather_series"


def rows_of_measurements(spark: SparkSession, sf_dir: str, codes: tuple[str, ...] = LISTED_CODES) -> DataFrame:
    """Rows whose Measurement equals one of ``codes`` exactly (an IN filter pushed to the scan)."""
    w = tables.weather(spark, sf_dir)
    return w.where(F.col("Measurement").isin(list(codes))).select("Station", "Measurement", "Year", "Values")


ROWS_OF_MEASUREMENTS_SQL = """SELECT "Station", "Measurement", "Year", "Values" FROM weather_series
WHERE "Measurement" IN ('TMAX', 'TMIN', 'TOBS')"""


def snow_depth_rows_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SNWD rows by a SQL statement that names the Parquet file instead of a registered table."""
    query = "SELECT Station, Year, `Values`, state FROM {table} WHERE Measurement = 'SNWD'"
    return sql_on_file(spark, tables.table_path(sf_dir, "weather_series"), query)


SNOW_DEPTH_ROWS_SQL = """SELECT "Station", "Year", "Values", state FROM weather_series WHERE "Measurement" = 'SNWD'"""


def measurement_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per Measurement as stored."""
    return ranking.group_counts(tables.weather(spark, sf_dir), "Measurement", "n_rows")


MEASUREMENT_ROW_COUNTS_SQL = 'SELECT "Measurement", count(*)::BIGINT AS n_rows FROM weather_series GROUP BY 1'


def top_measurements(spark: SparkSession, sf_dir: str, k: int = 7) -> DataFrame:
    """The k most frequent Measurement values, ties by code, with rank 1..k."""
    top = ranking.most_frequent(tables.weather(spark, sf_dir), "Measurement", k)
    return top.select("rank", "Measurement", "n_rows")


TOP_MEASUREMENTS_SQL = """SELECT (row_number() OVER (ORDER BY n_rows DESC, "Measurement"))::INTEGER AS rank, "Measurement", n_rows
FROM (SELECT "Measurement", count(*)::BIGINT AS n_rows FROM weather_series GROUP BY 1)
ORDER BY n_rows DESC, "Measurement" LIMIT 7"""


def rarest_measurements(spark: SparkSession, sf_dir: str, k: int = 6) -> DataFrame:
    """The k least frequent Measurement values, ties by code, with rank 1..k."""
    low = ranking.least_frequent(tables.weather(spark, sf_dir), "Measurement", k)
    return low.select("rank", "Measurement", "n_rows")


RAREST_MEASUREMENTS_SQL = """SELECT (row_number() OVER (ORDER BY n_rows, "Measurement"))::INTEGER AS rank, "Measurement", n_rows
FROM (SELECT "Measurement", count(*)::BIGINT AS n_rows FROM weather_series GROUP BY 1)
ORDER BY n_rows, "Measurement" LIMIT 6"""


def top_measurement_rows(spark: SparkSession, sf_dir: str, k: int = 30) -> DataFrame:
    """All rows of the k most frequent codes (semi join against at most k broadcast keys)."""
    w = tables.weather(spark, sf_dir)
    return ranking.keep_top_categories(w, "Measurement", k).select("Station", "Measurement", "Year", "Values", "loaded_at")


TOP_MEASUREMENT_ROWS_SQL = """WITH top AS (
  SELECT "Measurement" FROM weather_series GROUP BY 1 ORDER BY count(*) DESC, "Measurement" LIMIT 30)
SELECT "Station", "Measurement", "Year", "Values", loaded_at FROM weather_series
WHERE "Measurement" IN (SELECT "Measurement" FROM top)"""


def counts_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact rows per non-null Year, in Year order."""
    w = tables.weather(spark, sf_dir)
    return w.where(F.col("Year").isNotNull()).groupBy("Year").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("Year")


COUNTS_BY_YEAR_SQL = """SELECT "Year", count(*)::BIGINT AS n_rows FROM weather_series WHERE "Year" IS NOT NULL GROUP BY 1 ORDER BY 1"""


def measurement_summary_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and earliest year per Measurement by SQL over a registered view, largest counts first."""
    query = """SELECT Measurement, COUNT(*) AS n_rows, MIN(Year) AS first_year
               FROM {view} GROUP BY Measurement ORDER BY n_rows DESC, Measurement"""
    return sql_on_view(tables.weather(spark, sf_dir), "weather_series_view", query)


MEASUREMENT_SUMMARY_SQL = """SELECT "Measurement", count(*)::BIGINT AS n_rows, min("Year")::BIGINT AS first_year
FROM weather_series GROUP BY 1 ORDER BY n_rows DESC, "Measurement\""""


def distinct_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct codes as stored and after normalisation (trim, upper case)."""
    codes = tables.weather(spark, sf_dir).select("Measurement").where(F.col("Measurement").isNotNull()).distinct()
    return codes.agg(F.count(F.lit(1)).alias("n_codes"), F.count_distinct(normalise_code("Measurement")).alias("n_normalised"))


DISTINCT_MEASUREMENTS_SQL = """SELECT count(DISTINCT "Measurement")::BIGINT AS n_codes,
       count(DISTINCT upper(trim("Measurement")))::BIGINT AS n_normalised FROM weather_series"""


def elevation_global_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole-table count, mean, max and min of elevation (the -999.9 sentinel counts as a value)."""
    return profile.global_aggregate(tables.weather(spark, sf_dir), "elevation")


ELEVATION_GLOBAL_SUMMARY_SQL = """SELECT count(elevation)::BIGINT AS n, avg(elevation) AS mean, max(elevation) AS max, min(elevation) AS min
FROM weather_series"""


def describe_weather_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample std, min and max of each numeric weather column in one pass."""
    return profile.describe_columns(tables.weather(spark, sf_dir), list(NUMERIC_WEATHER_COLUMNS))


DESCRIBE_WEATHER_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count("{c}")::BIGINT AS n, avg("{c}"::DOUBLE) AS mean,
       CASE WHEN count("{c}") >= 2 THEN stddev_samp("{c}"::DOUBLE) END AS std,
       min("{c}")::DOUBLE AS min, max("{c}")::DOUBLE AS max FROM weather_series"""
    for c in NUMERIC_WEATHER_COLUMNS
)


def approx_station_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations (relative standard deviation 0.05)."""
    return profile.approx_distinct_count(tables.weather(spark, sf_dir), "Station", rsd=0.05, name="approx_stations")


def approx_distinct_stations_per_measurement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per Measurement as stored."""
    return profile.approx_distinct_count(tables.weather(spark, sf_dir), "Station", ["Measurement"], rsd=0.05, name="approx_stations")


def approx_year_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greenwald-Khanna deciles of Year with rank error 0.01 n."""
    w = tables.weather(spark, sf_dir)
    out = quantiles.approx_quantiles(w, [], "Year", DECILES, rank_error=0.01)
    return out.select(F.col("q").cast("double"), F.col("value").cast("long").alias("year"))


def year_equal_depth_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten Year ranges of about equal row count with exact cuts; equal years stay together."""
    return profile.equal_depth_ranges(tables.weather(spark, sf_dir), "Year", 10)


YEAR_EQUAL_DEPTH_RANGES_SQL = """WITH counts AS (
  SELECT "Year" AS y, count(*) AS cnt FROM weather_series WHERE "Year" IS NOT NULL GROUP BY 1),
ranked AS (SELECT y, cnt, sum(cnt) OVER (ORDER BY y) AS cum, sum(cnt) OVER () AS n FROM counts)
SELECT least(((cum - cnt) * 10) // n, 9)::INTEGER AS bucket, min(y)::BIGINT AS low_year, max(y)::BIGINT AS high_year,
       sum(cnt)::BIGINT AS n_rows
FROM ranked GROUP BY 1"""


def first_rows_ordered(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The first n rows by Station, Measurement, Year (nulls first), loaded_at and packed bytes."""
    w = tables.weather(spark, sf_dir)
    order = [F.col("Station").asc(), F.col("Measurement").asc(), F.col("Year").asc_nulls_first(), F.col("loaded_at").asc(), F.col("Values").asc()]
    return w.orderBy(*order).limit(n).select("Station", "Measurement", "Year", "loaded_at")


FIRST_ROWS_ORDERED_SQL = """SELECT "Station", "Measurement", "Year", loaded_at FROM weather_series
ORDER BY "Station", "Measurement", "Year" NULLS FIRST, loaded_at, "Values" LIMIT 20"""


# ---------------------------------------------------------------- missing days


def missing_days_per_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row with its number of missing days (null for a null or wrongly sized series)."""
    w = tables.weather(spark, sf_dir)
    return w.select("Station", "Measurement", "Year", "loaded_at", count_missing("Values").alias("n_missing"))


MISSING_DAYS_PER_RECORD_SQL = (
    "WITH " + MISSING_PER_ROW_CTE.strip() + """
SELECT "Station", "Measurement", "Year", loaded_at, n_missing::INTEGER AS n_missing FROM missing_per_row
UNION ALL
SELECT "Station", "Measurement", "Year", loaded_at, NULL::INTEGER FROM weather_series
WHERE "Values" IS NULL OR octet_length("Values") <> 730"""
)


MISSING_COUNT_ONE_HOT_SQL = (
    "WITH " + MISSING_PER_ROW_CTE.strip() + """
SELECT "Station", "Measurement", "Year", loaded_at,
       list_transform(range(367), lambda b: CASE WHEN b = n_missing THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM missing_per_row
UNION ALL
SELECT "Station", "Measurement", "Year", loaded_at, NULL::INTEGER[] FROM weather_series
WHERE "Values" IS NULL OR octet_length("Values") <> 730"""
)


def missing_count_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row with a 367-long indicator of its missing-day count (null for a bad series)."""
    w = tables.weather(spark, sf_dir)
    # The count is materialised as a column first: a higher-order function cannot call a Python UDF.
    counted = w.select("Station", "Measurement", "Year", "loaded_at", count_missing("Values").alias("_n"))
    return counted.select("Station", "Measurement", "Year", "loaded_at", one_hot("_n").alias("one_hot"))


def missing_day_histograms(spark: SparkSession, sf_dir: str, k: int = 30) -> DataFrame:
    """For the k most frequent codes: valid records per missing-day count 0..366, empty bins as 0.

    The ranking scans the code column once; its k codes (a bounded list) come
    back to the driver and filter the main scan with an IN list that reaches
    the Parquet reader.  The Arrow decoder counts missing days and only
    (code, count) partials are shuffled.
    """
    w = tables.weather(spark, sf_dir)
    codes = [r["Measurement"] for r in ranking.most_frequent(w, "Measurement", k).select("Measurement").collect()]
    kept = w.where(F.col("Measurement").isin(codes) & is_valid_series("Values"))
    counted = kept.select("Measurement", count_missing("Values").alias("n_missing"))
    keys = spark.createDataFrame([(c,) for c in codes], "Measurement STRING")
    return profile.missing_histogram(counted, "Measurement", "n_missing", keys_frame=keys)


MISSING_DAY_HISTOGRAMS_SQL = (
    "WITH " + MISSING_PER_ROW_CTE.strip() + """,
top AS (SELECT "Measurement" FROM weather_series GROUP BY 1 ORDER BY count(*) DESC, "Measurement" LIMIT 30),
bins AS (SELECT range AS n_missing FROM range(367)),
counts AS (SELECT "Measurement", n_missing, count(*) AS records FROM missing_per_row GROUP BY 1, 2)
SELECT t."Measurement", b.n_missing::INTEGER AS n_missing, coalesce(c.records, 0)::BIGINT AS records
FROM top t CROSS JOIN bins b
LEFT JOIN counts c ON c."Measurement" = t."Measurement" AND c.n_missing = b.n_missing"""
)


def measurement_density(spark: SparkSession, sf_dir: str, sparse_below: float = 60.0) -> DataFrame:
    """Per Measurement as stored: valid records, mean defined days per record, and a sparse flag."""
    w = tables.weather(spark, sf_dir)
    rows = w.where(is_valid_series("Values")).select("Measurement", (F.lit(365) - count_missing("Values")).alias("defined"))
    return profile.density_summary(rows, ["Measurement"], "defined", sparse_below)


MEASUREMENT_DENSITY_SQL = (
    "WITH " + MISSING_PER_ROW_CTE.strip() + """
SELECT "Measurement", count(*)::BIGINT AS records, avg(365 - n_missing)::DOUBLE AS mean_defined,
       avg(365 - n_missing) < 60 AS sparse
FROM missing_per_row GROUP BY 1"""
)


def daily_rows(weather: DataFrame) -> DataFrame:
    """One row per day of every valid series: key columns, day 0..364 and value (null for a missing day)."""
    decoded = weather.where(is_valid_series("Values")).select("Station", "Measurement", "Year", "loaded_at", decode_series("Values").alias("v"))
    return decoded.select("Station", "Measurement", "Year", "loaded_at", F.posexplode("v").alias("day", "value")).select(
        "Station", "Measurement", "Year", "loaded_at", F.col("day").cast("int"), "value"
    )


def daily_values_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one row per day of every valid series as a Parquet table and return that table."""
    path = job_path(spark, "daily_values", sf_dir)
    w = tables.weather(spark, sf_dir)
    # Every input row becomes 365 output rows, so the packed series are dealt evenly to all cores first.
    write_daily_values(daily_rows(tables.spread_evenly(w)), path)
    return spark.read.parquet(path)


DAILY_VALUES_LONG_SQL = (
    "WITH " + DAILY_VALUES_CTE.strip() + """
SELECT "Station", "Measurement", "Year", loaded_at, day::INTEGER AS day, value FROM daily"""
)


def write_daily_values(daily: DataFrame, path: str) -> None:
    """Write daily rows as a Parquet table (replaced on rerun); each task writes the days of its own records.

    Times are stored as 64-bit microseconds: Spark's default, 12 bytes long, takes
    a quarter more time for the whole table and has no statistics to filter by.
    """
    settings, kind = daily.sparkSession.conf, "spark.sql.parquet.outputTimestampType"
    before = settings.get(kind)
    settings.set(kind, "TIMESTAMP_MICROS")
    try:
        daily.write.mode("overwrite").parquet(path)
    finally:
        settings.set(kind, before)


# What the summary of each element code holds: column to functions.
CODE_SUMMARY = {"Year": ("min", "max"), "Station": "count", "loaded_at": "max"}


def group_aggregate(spark: SparkSession, sf_dir: str, spec: Mapping[str, str | Sequence[str]] = CODE_SUMMARY) -> DataFrame:
    """Per Measurement as stored, the summaries that ``spec`` asks for (default: year span, rows with a station, last delivery)."""
    return profile.group_aggregate(tables.weather(spark, sf_dir), ["Measurement"], spec)


GROUP_AGGREGATE_SQL = """SELECT "Measurement", min("Year") AS min_year, max("Year") AS max_year,
       count("Station")::BIGINT AS count_station, max(loaded_at) AS max_loaded_at FROM weather_series GROUP BY 1"""


def unpack_series_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every series unpacked as float16 values and as int16 words, with its missing days, by SQL functions."""
    register_sql_functions(spark)
    query = """SELECT Station, Measurement, Year, loaded_at, unpack_series(`Values`, 'float16') AS day_values,
                      CAST(unpack_series(`Values`, 'int16') AS ARRAY<SMALLINT>) AS words, count_missing_days(`Values`) AS n_missing
               FROM {view}"""
    return sql_on_view(tables.weather(spark, sf_dir), "weather_series_packed", query)
