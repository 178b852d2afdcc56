"""Least squares with one categorical of any number of levels, such as a farm.

The categorical gets no slots.  For given weights of the other inputs, the best effect of a
member is its mean residual, so its rows only enter as sums: how the other inputs vary
within members decides their weights, and the effects follow from the members' means.
Only statistics as wide as the other inputs reach the driver.

Of equally good fits the least in scaled weights is taken, as in
:func:`furrow.operators.regression.least_norm_fit`, with the effects among the weights.
That matters where all rows of each member share a category of another input.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.moments import gram_statistics, grouped_statistics
from furrow.operators.regression import COLLINEAR, linear_predict
from furrow.sources.tables import read_table, write_table


@dataclass
class MemberFit:
    """``effects`` has rows (member, n, weight); a prediction is ``w.x + intercept + weight``."""

    weights: np.ndarray
    intercept: float
    effects: DataFrame
    n_train: int


def _sums_over_members(sums: DataFrame, width: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Products of the members' means (x, y, 1), summed with two weights for each member:
    its rows, and the variance of a slot that marks them (0 for rows without a member)."""
    means = F.transform(F.concat("x", F.array("y", F.col("n").cast("double"))), lambda v: v / F.col("n"))
    share = F.col("n") / n
    own = F.when(F.col("member").isNotNull(), share * (1 - share)).otherwise(0.0)
    kinds = F.explode(F.array(F.struct(F.lit(0).alias("g"), F.col("n").cast("double").alias("weight")), F.struct(F.lit(1).alias("g"), own.alias("weight"))))
    rows = sums.select(means.alias("m"), kinds.alias("k")).select("k.g", array_to_vector(F.transform("m", lambda v: v * F.sqrt("k.weight"))).alias("features"), F.lit(0.0).alias("label"))
    return tuple(s.xtx for s in grouped_statistics(rows, width + 2, F.col("g"), 2))


def fit_member_effects(train: DataFrame, width: int, folder: str, member: str, features: str = "features", label: str = "label") -> MemberFit:
    """Fit ``label`` by ``features`` and an effect of each ``member``; null members have none.

    The members' sums are written to ``folder``; a member with very many rows is summed up
    by every task before the shuffle.
    """
    spark = train.sparkSession
    stats = gram_statistics(train, width, features, label)
    sums = train.groupBy(F.col(member).alias("member")).agg(F.count("*").alias("n"), Summarizer.sum(F.col(features)).alias("x"), F.sum(F.col(label).cast("double")).alias("y"))
    write_table(sums.withColumn("x", vector_to_array("x")), folder)
    sums = read_table(spark, folder)
    by_rows, by_variance = _sums_over_members(sums, width, stats.n)

    deviations = stats.deviations()
    used = np.flatnonzero(deviations > 0)
    scale = deviations[used]
    within = (stats.xtx - by_rows[:width, :width])[np.ix_(used, used)] / stats.n / np.outer(scale, scale)
    target = (stats.xty - by_rows[:width, width])[used] / stats.n / scale
    spread, directions = np.linalg.eigh(within)
    fixed = spread > COLLINEAR * max(1.0, spread.max(initial=0))
    scaled = directions[:, fixed] @ (directions[:, fixed].T @ target / spread[fixed])

    # Effects are y - x.w - b in members' means.  Rows without a member fix b; without
    # such rows it is open, like the directions in which inputs never vary within members.
    without = sums.where("member is null").first()
    origin = np.zeros(width + 1) if without is None else np.append(without.x, without.y) / without.n
    shift = np.eye(width + 2)
    shift[:-1, -1] = -origin
    moved = shift @ by_variance @ shift.T
    keep = np.append(used, [width, width + 1])
    unit = np.append(scale, [1.0, 1.0])
    moved = moved[np.ix_(keep, keep)] / np.outer(unit, unit)
    m = len(used)
    open_ways = np.zeros((m + 1, int((~fixed).sum()) + (without is None)))
    open_ways[:m, : (~fixed).sum()] = directions[:, ~fixed]
    if without is None:
        open_ways[m, -1] = 1.0
    start = np.append(scaled, 0.0)
    cost = moved[np.ix_([*range(m), m + 1], [*range(m), m + 1])] + np.diag(np.append(np.ones(m), 0.0))
    slope = open_ways.T @ (moved[[*range(m), m + 1], m] - cost @ start)
    solved = start + open_ways @ np.linalg.lstsq(open_ways.T @ cost @ open_ways, slope, rcond=None)[0]

    weights = np.zeros(width)
    weights[used] = solved[:m] / scale
    intercept = float(solved[m] + origin[-1] - origin[:-1] @ weights)
    means = array_to_vector(F.transform("x", lambda v: v / F.col("n")))
    effects = sums.where("member is not null").withColumn("means", means)
    effects = effects.select("member", "n", (F.col("y") / F.col("n") - linear_predict("means", weights.tolist(), intercept)).alias("weight"))
    return MemberFit(weights, intercept, effects, stats.n)
