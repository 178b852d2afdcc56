"""Running totals over long sequences, without ordering a whole sequence in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, keys: list[str], block: Column, order: list[Column], total: Callable, join: Callable, names: list[str]) -> DataFrame:
    """Replaces each column of ``names`` by its total over this row and all before it.

    Within ``keys``, rows follow ``block`` first and then ``order``.  Blocks are summed up
    apart from each other; the totals of earlier blocks, one row each, are added after.
    ``total`` is the aggregate function and ``join`` puts two totals together.  Keys and
    blocks must not be null, and the rows must come out the same when computed twice.
    """
    rows = rows.withColumn("_block", block)
    here = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, "_block").agg(*(total(n).alias(n) for n in names))
    before = blocks.select(*keys, "_block", *(F.coalesce(total(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in names))
    within = rows.withColumns({n: total(n).over(here) for n in names})
    return within.join(before, [*keys, "_block"]).withColumns({n: join(F.col(n), F.col(f"_{n}")) for n in names}).drop("_block", *(f"_{n}" for n in names))


def running_sum(rows: DataFrame, keys: list[str], block: Column, order: list[Column], names: list[str]) -> DataFrame:
    return running(rows, keys, block, order, F.sum, lambda a, b: a + b, names)


def running_xor(rows: DataFrame, keys: list[str], block: Column, order: list[Column], names: list[str]) -> DataFrame:
    return running(rows, keys, block, order, F.bit_xor, lambda a, b: a.bitwiseXOR(b), names)
