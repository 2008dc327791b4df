"""Tables that grow or change batch by batch, kept as plain Parquet folders.

Two forms cover deliveries and micro-batches.  Both give the same table if a
batch is applied again after a failure:

* each batch keeps its rows in a folder of its own, and readers combine all of
  them by an ordinary aggregation (`write_batch`, `read_batches`);
* each batch replaces a small whole result, made from the one before if need be;
  two folders take turns, so the last result stays until the next is complete
  (`write_result`, `read_result`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column that tells which batch made a result.
BATCH = "_batch_id"


def write_batch(rows: DataFrame, path: str, batch: int | str) -> None:
    """Keep the rows of one batch below ``path``; the same batch written again replaces them."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all batches below ``path``, none if there is no batch yet."""
    try:
        return spark.read.schema(schema).parquet(f"{path}/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def count_batches(rows: DataFrame) -> int:
    """How many batches have files among ``rows``, as `read_batches` gives them; no row is read."""
    return len({file.rsplit("/", 2)[-2] for file in rows.inputFiles()})


def fingerprint(rows: DataFrame) -> str:
    """A name for a delivery that depends on its rows alone, whatever their order and files."""
    row = F.xxhash64(*rows.columns).cast("decimal(20,0)")
    found = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
    return f"{found[0]}x{int(found[1]) % (1 << 64):016x}"


def write_result(rows: DataFrame, path: str, batch_id: int) -> None:
    """Replace the result at ``path`` by ``rows``, the whole result after batch ``batch_id``.

    It must be small, as it becomes one file: readers see all of it or none.
    """
    rows.withColumn(BATCH, F.lit(batch_id).cast("long")).repartition(1).write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")


def read_result(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest result at ``path``, or the newest that was made before batch ``before``; None if there is none."""
    try:
        rows = spark.read.parquet(f"{path}/turn=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    rows = rows if before is None else rows.where(F.col(BATCH) < before)
    newest = rows.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return rows.drop(BATCH) if before is None else None
    # Only the folder of that batch is read, as the other one may be replaced meanwhile.
    return spark.read.parquet(f"{path}/turn={newest % 2}").where(F.col(BATCH) == newest).drop(BATCH)
