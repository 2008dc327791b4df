"""SQL over files and views, and partitioned copies with partition-pruned reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_on_file(spark: SparkSession, path: str, query: str, fmt: str = "parquet") -> DataFrame:
    """Run ``query`` with ``{table}`` standing for the file itself (no table registration)."""
    escaped = path.replace("`", "``")
    return spark.sql(query.format(table=f"{fmt}.`{escaped}`"))


def sql_on_view(df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``query`` with ``{view}`` standing for its name."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query.format(view=view))


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` as Parquet partitioned by ``column``; a rerun replaces the folder.

    Rows are brought together by ``column`` so that a small value lands in one
    file.  The rebalance hint lets Spark split a value that holds much of the
    table into files of the advisory partition size.  Rows with a null ``column``
    land in Spark's default partition and read back as null.
    """
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def read_partition(spark: SparkSession, path: str, schema: T.StructType, column: str, value) -> DataFrame:
    """Read back only the partition ``column = value`` (pruned from the folder listing).

    The declared schema fixes the partition column's type, so values that look
    numeric are not re-typed; columns come back in the schema's order.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col(column) == F.lit(value)).select(*[f.name for f in schema.fields])
