"""Prepare a training corpus from the documents table, one stage after the other.

Each stage takes (spark, docs, folder), works on everything the stage before it
kept, and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.llm.decontamination import without_benchmark
from vectorframe.llm.mixing import mixed_documents
from vectorframe.llm.near_duplicates import one_per_class
from vectorframe.llm.substring_dedup import remove_repeats
from vectorframe.llm.toxicity import without_toxic
from vectorframe.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, taught by the labels table, does not reject."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return one_per_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that several of them share.  A text may end up empty."""
    cleaned = remove_repeats(docs).drop("dedup_words", "dedup_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents once per pass over their source, with their place in it."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_benchmark),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from the documents table in folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
