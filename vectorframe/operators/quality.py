"""Validation, de-duplication and latest-version upserts of delivered weather rows.

Delivered rows can repeat (re-deliveries), be revised (same station, code
and year with new values and a later delivery time), carry dirty codes or
impossible years.  These operators split valid from quarantined rows and
reduce revisions to one current row per key.  The reduction is a ``max``
over a struct ordered by delivery time and then packed values, which is
commutative, associative and idempotent: partial results merge map-side
(a hot key is collapsed before the shuffle), and merging the same batch
twice, or batches in any order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vectorframe.functions.codes import FIRST_YEAR, LAST_YEAR, normalise_code
from vectorframe.functions.series import DAYS_PER_YEAR
from vectorframe.operators.batches import count_batches, read_batches, write_batch
from vectorframe.sources.tables import WEATHER_SCHEMA

WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]
SERIES_KEY = ["Station", "Measurement", "Year"]


def tag_weather_rows(weather: DataFrame, codes: DataFrame, days: int = DAYS_PER_YEAR) -> DataFrame:
    """All delivered rows with ``_code`` (normalised Measurement) and ``reason`` (null when valid).

    Checks in order: packed values of the right length ('bad_values'), a year
    in range ('bad_year'), a catalogued code ('unknown_code').  The catalog is
    joined by the planner's size rule (a small dimension table is broadcast).
    """
    catalog = codes.select(F.col("code").alias("_code"), F.lit(True).alias("_known")).dropDuplicates(["_code"])
    rows = weather.withColumn("_code", normalise_code("Measurement"))
    joined = rows.join(catalog, "_code", "left")
    reason = (
        F.when(F.coalesce(F.octet_length("Values") != 2 * days, F.lit(True)), F.lit("bad_values"))
        .when(F.coalesce(~F.col("Year").between(FIRST_YEAR, LAST_YEAR), F.lit(True)), F.lit("bad_year"))
        .when(F.col("_known").isNull(), F.lit("unknown_code"))
    )
    return joined.withColumn("reason", reason).drop("_known")


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Valid rows with every weather column, Measurement replaced by its normalised code."""
    cols = [F.col("_code").alias("Measurement") if c == "Measurement" else F.col(c) for c in WEATHER_COLUMNS]
    return tagged.where(F.col("reason").isNull()).select(*cols)


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """Invalid rows with all original columns and their ``reason``."""
    return tagged.where(F.col("reason").isNotNull()).select(*WEATHER_COLUMNS, "reason")


def validate_weather(weather: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of a weather delivery."""
    tagged = tag_weather_rows(weather, codes)
    return valid_rows(tagged), quarantined_rows(tagged)


def write_validated(weather: DataFrame, codes: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the tables ``valid``, ``quarantined`` and ``counts`` below ``path`` and return them.

    The delivery is read once for each of the first two; nothing is held in
    between.  A rerun replaces all three.
    """
    spark = weather.sparkSession
    written, found = {}, {}
    for name, rows in zip(("valid", "quarantined"), validate_weather(weather, codes)):
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{path}/{name}")
        written[name], found[name] = spark.read.schema(rows.schema).parquet(f"{path}/{name}"), seen.get["rows"]
    counts = spark.createDataFrame([tuple(found.values())], "valid LONG, quarantined LONG")
    counts.coalesce(1).write.mode("overwrite").parquet(f"{path}/counts")
    return written["valid"], written["quarantined"], spark.read.parquet(f"{path}/counts")


def exact_dedup(df: DataFrame) -> DataFrame:
    """Distinct rows, every column compared (null equals null, binaries byte by byte).

    Copies within a task collapse before the shuffle, so a heavily repeated
    row does not overload the task that owns it.
    """
    return df.distinct()


def latest_versions(rows: DataFrame, key: Sequence[str] = SERIES_KEY, columns: Sequence[str] = WEATHER_COLUMNS) -> DataFrame:
    """One row per key: the greatest ``loaded_at``, then the greatest ``Values`` in unsigned byte order.

    Ties on both compare the remaining columns, so the choice is deterministic.
    """
    key = list(key)
    rest = [c for c in columns if c not in key and c not in ("loaded_at", "Values")]
    best = F.max(F.struct("loaded_at", "Values", *rest)).alias("_best")
    reduced = rows.groupBy(*key).agg(best)
    return reduced.select(*[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in columns])


def revision_report(valid: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Keys delivered with at least two distinct contents: versions, deliveries, first and last delivery."""
    return (
        valid.groupBy(*key)
        .agg(
            F.count_distinct("Values").alias("versions"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("versions") >= 2)
    )


def add_delivery(rows: DataFrame, path: str, batch: int | str) -> None:
    """Add valid, normalised rows to the current series at ``path``, reduced to one row per key first."""
    write_batch(latest_versions(rows), path, batch)


def current_series(spark: SparkSession, path: str) -> DataFrame:
    """One row per station, code and year: the latest of all deliveries at ``path``, in whatever order they came."""
    rows = read_batches(spark, path, WEATHER_SCHEMA)
    # Each delivery was reduced when it was added, so the first load of a table has nothing to merge.
    return latest_versions(rows) if count_batches(rows) > 1 else rows
