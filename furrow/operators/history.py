"""What was known at a point in time: running figures of each group's earlier values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.running import running_sum


def values_known_before(moments: DataFrame, values: DataFrame) -> DataFrame:
    """Rows (member, at, n_known, mean_known) for every distinct (member, at) of ``moments``.

    ``values`` has rows (member, known_at, value).  A value counts from just after it was
    known, so a moment never sees one that came at the same time or later.  Null members
    have no history; null and NaN values never count.

    Values are first summed up for each member and time.  The sums then run within a day,
    and the days' totals after them, so a member with very many rows is split by days.
    """
    day = F.unix_date(F.to_date("at"))
    values = values.where(F.col("value").isNotNull() & ~F.isnan("value")).select("member", F.col("known_at").alias("at"), F.lit(True).alias("is_fact"), F.lit(1).cast("long").alias("n_known"), F.col("value").cast("double").alias("sum_known"))
    asked = moments.select("member", "at", F.lit(False).alias("is_fact"), F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("sum_known"))
    # One aggregate for both, with the filters that the running sums would add to one of their
    # two passes, so that its result is shuffled once for both.
    rows = asked.unionByName(values).where(F.col("member").isNotNull() & F.col("at").isNotNull() & day.isNotNull())
    rows = rows.groupBy("member", "at", "is_fact").agg(F.sum("n_known").alias("n_known"), F.sum("sum_known").alias("sum_known"))
    known = running_sum(rows, ["member"], day, [F.col("at"), F.col("is_fact")], ["n_known", "sum_known"])
    mean = F.when(F.col("n_known") > 0, F.col("sum_known") / F.col("n_known"))
    return known.where(~F.col("is_fact")).select("member", "at", "n_known", mean.alias("mean_known"))
