"""Tables in which a key can have several versions, and text in several spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _extremes(df: DataFrame, key: str, recorded: str) -> DataFrame:
    """Per key, the greatest and the least of the rows with the latest ``recorded`` time.

    They differ if and only if different rows share that time.  Both are aggregates that
    Spark combines before the shuffle, so a key may have any number of rows.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in df.columns))
    at = F.coalesce(F.unix_micros(F.col(recorded).cast("timestamp")), F.lit(-(1 << 62)))
    latest = df.groupBy(key).agg(F.max(F.struct(at.alias("at"), row.alias("row"))).alias("most"), F.min(F.struct((-at).alias("at"), row.alias("row"))).alias("least"))
    return latest.select(key, F.col("most.at").alias("at"), F.col("most.row").alias("row"), F.col("most.row").eqNullSafe(F.col("least.row")).alias("settled"))


def latest_versions(df: DataFrame, key: str, recorded: str) -> tuple[DataFrame, DataFrame]:
    """One row per key, its latest version, and the rows that contradict each other.

    Exact copies count once.  If different rows share a key's latest time, they all go to
    the second table and the key is missing from the first.  A null time is the earliest.
    """
    found = _extremes(df, key, recorded)
    at = F.coalesce(F.unix_micros(F.col(recorded).cast("timestamp")), F.lit(-(1 << 62)))
    open_keys = found.where(~F.col("settled")).select(F.col(key).alias("_key"), F.col("at").alias("_at"))
    contradicting = df.join(open_keys, F.col(key).eqNullSafe(F.col("_key")) & (at == F.col("_at")), "left_semi")
    return found.where("settled").select("row.*"), contradicting.distinct()


def trimmed(column: str):
    """Text without outer white space; null if nothing is left."""
    text = F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(text != "", text)


def common_spelling(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values that differ only in case take the spelling that most rows have; of equally
    frequent ones, the lowest in code-point order."""
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns)))
    counted = df.select(pairs.alias("p")).where("p.value is not null").groupBy("p.name", "p.value").agg(F.count("*").alias("n"))
    chosen = counted.groupBy("name", F.lower("value").alias("folded")).agg(F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("best"))
    renamed = counted.withColumn("folded", F.lower("value")).join(chosen, ["name", "folded"]).where("value <> best.value")
    out = df
    for c in columns:
        spelling = renamed.where(F.col("name") == c).select(F.col("value").alias(c), F.col("best.value").alias("_spelled"))
        out = out.join(spelling, c, "left").withColumn(c, F.coalesce("_spelled", c)).drop("_spelled")
    return out.select(df.columns)
