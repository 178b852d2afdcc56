"""Left joins in which a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is frequent if more than one in this many rows has it, so there are fewer such keys.
FREQUENT = 1000


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], uses: str, total: int, spread: Column) -> DataFrame:
    """``rows`` with the other columns of ``table``, null where it has no such key.

    ``table`` has each key once; its column ``uses`` says how many of the ``total`` rows
    have that key.  Frequent keys are broadcast, which is fewer than :data:`FREQUENT`
    rows at any size.  The other keys are shuffled, and rows that are served already are
    dealt over all tasks by ``spread``, a value of their own.
    """
    values = [c for c in table.columns if c not in keys]
    frequent = F.col(uses) * FREQUENT > total
    found = F.struct(*values)
    served = rows.join(F.broadcast(table.where(frequent).select(*keys, found.alias("_frequent"))), keys, "left")
    served = served.withColumn("_aside", F.when(F.col("_frequent").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(spread), F.lit(1 << 20))))
    others = table.where(~frequent).select(*keys, found.alias("_other"), F.lit(0).cast("long").alias("_aside"))
    joined = served.join(others, [*keys, "_aside"], "left").withColumn("_found", F.coalesce("_frequent", "_other"))
    return joined.select(*rows.columns, *(F.col("_found")[c].alias(c) for c in values))
