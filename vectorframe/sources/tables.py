"""Declared schemas and readers for the tables the jobs consume.

Reading with a declared schema skips footer inference differences between
files and makes a job fail fast when a delivery changes shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("Station", T.StringType()),
        T.StructField("Measurement", T.StringType()),
        T.StructField("Year", T.LongType()),
        T.StructField("Values", T.BinaryType()),
        T.StructField("dist_coast", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ELEMENT_CODES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("base_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)

DIGIT_IMAGES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]
)

MIXTURE_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

ACCESS_LATENCIES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("medium", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)

TRAVERSAL_TIMINGS_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("row_minor", T.DoubleType()),
        T.StructField("row_major", T.DoubleType()),
    ]
)

SCHEMAS = {
    "weather_series": WEATHER_SCHEMA,
    "element_codes": ELEMENT_CODES_SCHEMA,
    "digit_images": DIGIT_IMAGES_SCHEMA,
    "mixture_points": MIXTURE_POINTS_SCHEMA,
    "access_latencies": ACCESS_LATENCIES_SCHEMA,
    "traversal_timings": TRAVERSAL_TIMINGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema (stored schema if none is declared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_series")


def element_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "element_codes")


def digit_images(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "digit_images")


def mixture_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mixture_points")


def access_latencies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_latencies")


def traversal_timings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traversal_timings")


# Splits up to which a scan counts as narrow: at the default split size about 1 GB is shuffled at most.
NARROW_SPLITS = 8


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin a plain scan of at most ``NARROW_SPLITS`` splits over the cluster's cores.

    For jobs that do heavy per-row work (decoding, matrix products), a small
    table read as one or two splits would otherwise run on one or two cores.
    Larger scans pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < min(cores, NARROW_SPLITS + 1) else df


# Tasks for each core where every row becomes many: with equal shares, no core waits long for the last task.
TASKS_PER_CORE = 2


def spread_evenly(df: DataFrame) -> DataFrame:
    """Deal the rows of a plain scan in equal shares to a multiple of the cluster's cores.

    For jobs that make far more rows than they read.  Splits follow files and
    row groups: a few more of them than cores take twice as long as one for
    each core.  Larger scans keep at least as many tasks as they have splits.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * max(TASKS_PER_CORE, -(-df.rdd.getNumPartitions() // cores)))
