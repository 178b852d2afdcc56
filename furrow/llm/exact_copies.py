"""Exact copies among documents: texts that are the same but for white space.

Copies are merged in three steps, and each step compares whole texts, because the text
is part of the grouping key.  Every task first merges the copies among its own rows.
What is left is merged by digest and salt, so that a text with very many copies is spread
over :data:`SALTS` tasks.  The winners of all salts are then merged by digest.  Only the
groups of two and more are kept, without their texts, and documents look up their group
by a digest of 256 bits.

Defined results for odd rows: a null text counts as empty, and empty texts are copies of
each other.  A row without an id stays only if no copy has an id.  Rows that repeat the id
and the length of the row that stays are marked as kept with it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.lookup import lookup
from furrow.llm.store import written

#: Tasks over which the copies of one text are spread before the last step.
SALTS = 256
BLANKS = r"[\x20\x09-\x0D]+"


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal texts as one: the longest original, of these the smallest id."""
    rank = F.col("chars") * F.lit(Decimal(1 << 64)) - F.coalesce("id", F.lit(Decimal(1 << 63)))
    return rows.groupBy(*keys).agg(F.max_by("id", rank).alias("id"), F.max("chars").alias("chars"), F.sum("size").alias("size"))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the copy that stays), ``group_size``,
    ``kept`` and ``text_sha256``, the digest of its text without white space."""
    whole = F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.length(whole).alias("chars"), F.regexp_replace(whole, BLANKS, "").alias("content"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("content", 256)))
    salted = rows.withColumns({"size": F.lit(1).cast("long"), "salt": F.spark_partition_id() % SALTS})
    groups = _merged(_merged(salted, "digest", "salt", "content"), "digest", "content").where("size > 1")
    groups = written(groups.select("digest", F.col("id").alias("keep_id"), F.col("chars").alias("most"), "size"), "exact-copies")
    found = lookup(rows.drop("content"), groups, ["digest"], "size", docs.count(), F.col("id"))
    alone = F.col("size").isNull()
    return found.select(
        F.col("id").alias("doc_id"),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("most")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
