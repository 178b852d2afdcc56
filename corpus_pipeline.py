"""A training corpus from raw documents, in stages that each work on what the last one kept.

Quality rules, near copies, repeated passages, benchmark leaks and tokens, in that order.
Each stage is a function of (spark, docs, data folder); its result is written as Parquet
and read again as the next stage's input, so a lost executor never reaches further back
than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import bpe, decontaminate, near_copies, quality, repeated_passages
from furrow.llm.store import written


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and whose host isn't a source of junk."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_per_component(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; emptied ones go."""
    cut, removed = repeated_passages.remove_repeats(docs)
    left = (F.size(removed) == 0) | (F.length("text") > 0)
    return cut.where(left).withColumn("n_chars", F.when(F.size(removed) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, packed as 32-bit integers, and their number."""
    coded, ids = bpe.encoded(docs)
    return coded.select("doc_id", "lang", "source", (F.length(ids) / 4).cast("long").alias("n_tokens"), F.col(ids).alias("token_ids"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result over ``documents``, every stage written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
