"""Intermediate tables in the cluster's shared folder.

A stage whose result is read more than once, or whose lineage should end, is
written as Parquet below ``spark.checkpoint.dir``.  A lost executor then costs only
its running tasks, and the planner knows the table's true size, so it broadcasts a
small one and shuffles for a large one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.session import new_run_root


def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    path = new_run_root(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Bits of a key filter, 8 MB however many keys there are, and places set for each key.
FILTER_BITS = 26
FILTER_PLACES = 5


def key_filter(df: DataFrame, key: Column) -> np.ndarray:
    """A Bloom filter of 64-bit keys, small enough to broadcast at any size.

    :func:`may_hold` is true for every key of ``df`` and for few others.  A filter that
    fills up lets more keys pass, so it may only spare work, never decide.
    """
    keys = df.select(key.alias("key"), F.explode(F.sequence(F.lit(0), F.lit(FILTER_PLACES - 1))).alias("i"))
    mask = (1 << FILTER_BITS) - 1
    places = keys.select(F.expr(f"((key & {mask}) + i * (shiftrightunsigned(key, {FILTER_BITS}) & {mask} | 1)) & {mask}").alias("place"))
    bits = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return out.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mask = np.uint64((1 << FILTER_BITS) - 1)
    step = keys >> np.uint64(FILTER_BITS) & mask | np.uint64(1)
    held = np.ones(len(keys), bool)
    for i in range(FILTER_PLACES):
        place = (keys & mask) + np.uint64(i) * step & mask
        held &= (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return held
