"""Linear regression: split, fit, score and evaluate.

Every fit works on sufficient statistics from one pass over the training rows, see
:mod:`furrow.operators.moments`; only they reach the driver.

Least squares often has many solutions here: the slots of a one-hot block sum to 1 if every
row has a level, and a rare level may occur in a single region.  Of equally good fits,
:func:`least_norm_fit` takes the one with the least ``sum((s_j w_j)^2)``, ``s_j`` being the
population standard deviation of slot ``j``.  It doesn't depend on how levels are ordered,
and a category that no training row has counts as an average one.

Penalised fits minimise
``sum((y - w.x - b)^2) / (2n) + lam * (alpha * sum|s_j w_j| + (1 - alpha) / 2 * sum (s_j w_j)^2)``
with an unpenalised intercept: exactly for ridge and by coordinate descent otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from furrow.functions.hashing import is_test_row
from furrow.operators.encode import FeatureLayout
from furrow.operators.moments import GramStats, gram_statistics

def split_column(key: str, salt: str, train_fraction: float) -> Column:
    """``is_test`` for a keyed split; copies of a key share a side."""
    return is_test_row(key, salt, train_fraction)


def keyed_split(df: DataFrame, key: str, salt: str, train_fraction: float) -> tuple[DataFrame, DataFrame]:
    test = split_column(key, salt, train_fraction)
    return df.where(~test), df.where(test)


@dataclass
class LinearFit:
    coefficients: list[float]
    intercept: float
    model: PipelineModel
    n_train: int


#: Slots up to which a fit decomposes the dense square; wider ones iterate over its cells.
DENSE_SLOTS = 1500
#: Directions whose variance is below this share of the largest one count as collinear.
COLLINEAR = 1e-10


def least_norm_fit(stats: GramStats, dense_slots: int = DENSE_SLOTS) -> tuple[np.ndarray, float]:
    """Least squares with an intercept; of equally good fits, the least in scaled weights."""
    weights = np.zeros(stats.width)
    if not stats.n:
        return weights, 0.0
    means, label_mean = stats.sum_x / stats.n, stats.sum_y / stats.n
    deviations = stats.deviations()
    used = np.flatnonzero(deviations > 0)
    scale = 1 / deviations[used]
    target = scale * (stats.xty[used] / stats.n - means[used] * label_mean)
    if len(used) <= dense_slots:
        covariance = stats.xtx[np.ix_(used, used)] / stats.n - np.outer(means[used], means[used])
        spread, directions = np.linalg.eigh(covariance * np.outer(scale, scale))
        kept = spread > COLLINEAR * spread.max(initial=0)
        scaled = directions[:, kept] @ (directions[:, kept].T @ target / spread[kept])
    else:
        scaled = _least_norm_by_cells(stats, used, scale, means[used], target)
    weights[used] = scale * scaled
    return weights, float(label_mean - means @ weights)


def _least_norm_by_cells(stats: GramStats, used: np.ndarray, scale: np.ndarray, means: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Conjugate gradients on the correlation matrix, which is never formed.

    Started at zero, they stay among the combinations of its columns, where the least
    solution lies.
    """
    place = np.full(stats.width, -1)
    place[used] = np.arange(len(used))
    row, column = place[stats.row], place[stats.column]
    inside = (row >= 0) & (column >= 0)
    row, column, value = row[inside], column[inside], stats.value[inside] / stats.n
    across = row != column

    def times(v: np.ndarray) -> np.ndarray:
        v = scale * v
        out = np.bincount(row, value * v[column], len(v)) + np.bincount(column[across], value[across] * v[row[across]], len(v))
        return scale * (out - means * (means @ v))

    found, rest = np.zeros(len(used)), target.copy()
    step, size = rest.copy(), rest @ rest
    enough = size * 1e-26
    for _ in range(20 * len(used)):
        if size <= enough:
            break
        moved = times(step)
        length = size / (step @ moved)
        found += length * step
        rest -= length * moved
        size, before = rest @ rest, size
        step = rest + size / before * step
    return found


def linear_model(spark: SparkSession, weights: np.ndarray, intercept: float, features: str = "features", prediction: str = "prediction") -> PipelineModel:
    """A Spark ML model with the given weights.

    Spark only makes such models by fitting them, so this one is fitted to its own values
    at the origin and at 1 and -1 on every axis, which determine it.
    """
    width = len(weights)
    points = [(Vectors.sparse(width, {}), float(intercept))]
    points += [(Vectors.sparse(width, {j: side}), float(intercept + side * w)) for j, w in enumerate(weights) for side in (1.0, -1.0)]
    learner = LinearRegression(featuresCol=features, labelCol="value", predictionCol=prediction, solver="normal" if width <= 4096 else "l-bfgs", maxIter=1000, tol=1e-14)
    return PipelineModel([learner.fit(spark.createDataFrame(points, [features, "value"]))])


def fit_linear(train: DataFrame, layout: FeatureLayout, features: str = "features", label: str = "label", prediction: str = "prediction") -> LinearFit:
    """Least squares with an intercept, see :func:`least_norm_fit`."""
    stats = gram_statistics(train, layout.width, features, label)
    if not stats.varies.any():
        raise ValueError("no feature slot differs between the training rows")
    weights, intercept = least_norm_fit(stats)
    return LinearFit(weights.tolist(), intercept, linear_model(train.sparkSession, weights, intercept, features, prediction), stats.n)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``prediction = w.x + b``, unclipped."""
    return model.transform(df)


COEFFICIENT_SCHEMA = StructType(
    [
        StructField("slot", IntegerType(), False),
        StructField("name", StringType(), False),
        StructField("coefficient", DoubleType(), False),
    ]
)


def coefficient_rows(layout: FeatureLayout, coefficients: Sequence[float], intercept: float) -> list[tuple]:
    names = layout.slot_names()
    rows = [(j, names[j], float(coefficients[j])) for j in range(layout.width)]
    rows.append((-1, "intercept", float(intercept)))
    return rows


def linear_predict(features: str, coefficients: Sequence[float], intercept: float) -> Column:
    """``w.x + b`` for literal coefficients, with SQL higher-order functions."""
    coef = F.array(*[F.lit(float(c)) for c in coefficients])
    products = F.zip_with(vector_to_array(F.col(features)), coef, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) + F.lit(float(intercept))


# ---------------------------------------------------------------- metrics


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _pair(label: str | Column, prediction: str | Column) -> tuple[Column, Column, Column]:
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return y, p, _usable(y) & _usable(p)


def rmse(label: str | Column = "label", prediction: str | Column = "prediction") -> Column:
    """Aggregate: root mean squared error over rows with a usable label and
    prediction; null without such rows.  Works in ``agg`` and ``groupBy().agg``."""
    y, p, ok = _pair(label, prediction)
    return F.sqrt(F.avg(F.when(ok, (y - p) * (y - p))))


def r2(label: str | Column = "label", prediction: str | Column = "prediction") -> Column:
    """Aggregate: ``1 - SSE / SST`` about the rows' own mean label; null without
    rows or for a constant label."""
    y, p, ok = _pair(label, prediction)
    sse = F.sum(F.when(ok, (y - p) * (y - p)))
    sst = F.var_pop(F.when(ok, y)) * F.count(F.when(ok, 1))
    return F.when(sst > 0, F.lit(1.0) - sse / sst)


def usable_count(label: str | Column = "label", prediction: str | Column = "prediction") -> Column:
    _, _, ok = _pair(label, prediction)
    return F.count(F.when(ok, 1)).cast("bigint")


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", n_name: str = "n") -> DataFrame:
    """One row: ``n`` usable rows, ``rmse`` and ``r2`` about their own mean label.

    Rows with a null or NaN label or prediction are left out; both metrics are
    null without rows, and ``r2`` is null for a constant label.
    """
    return df.agg(
        usable_count(label, prediction).alias(n_name),
        rmse(label, prediction).alias("rmse"),
        r2(label, prediction).alias("r2"),
    )


def split_metrics(
    df: DataFrame, is_test: Column, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One aggregate over scored rows of both sides: ``n_train`` rows, and the
    hold-out ``n_test``, ``rmse`` and ``r2`` (as :func:`regression_metrics`)."""
    y, p = F.col(label), F.col(prediction)
    ok = is_test & _usable(y) & _usable(p)
    err = F.when(ok, y - p)
    agg = df.agg(
        F.count(F.when(~is_test, 1)).alias("n_train"),
        F.count(err).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(F.when(ok, y)).alias("var_y"),
    )
    n = F.col("n")
    return agg.select(
        F.col("n_train").cast("bigint"),
        n.cast("bigint").alias("n_test"),
        F.when(n > 0, F.sqrt(F.col("sse") / n)).alias("rmse"),
        F.when((n > 0) & (F.col("var_y") > 0), F.lit(1.0) - F.col("sse") / (F.col("var_y") * n)).alias("r2"),
    )


def grouped_residuals(df: DataFrame, keys: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: ``n`` rows with label and prediction, mean residual and RMSE."""
    y, p = F.col(label), F.col(prediction)
    ok = y.isNotNull() & p.isNotNull()
    err = F.when(ok, y - p)
    return df.groupBy(*keys).agg(
        F.count(err).cast("bigint").alias("n"),
        F.avg(err).alias("mean_residual"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


# ------------------------------------------------------- penalised fits


def penalised_fit(stats: GramStats, lam: float, alpha: float, tol: float = 1e-15, max_sweeps: int = 100000) -> tuple[np.ndarray, float]:
    """Elastic-net solution of the objective in the module docstring."""
    cxx, cxy, mx, my = stats.centred()
    p = len(cxy)
    sd = stats.deviations()
    active = np.flatnonzero(sd > 0)
    w = np.zeros(p)
    if len(active) == 0:
        return w, my
    a = cxx[np.ix_(active, active)]
    c = cxy[active]
    s = sd[active]
    l1 = lam * alpha * s
    l2 = lam * (1.0 - alpha) * s * s
    if alpha == 0.0 or lam == 0.0:
        sol = np.linalg.lstsq(a + np.diag(l2), c, rcond=None)[0]
    else:
        sol = _coordinate_descent(a, c, l1, l2, tol, max_sweeps)
    w[active] = sol
    return w, float(my - mx @ w)


def _objective(a, c, l1, l2, w) -> float:
    return 0.5 * w @ a @ w - c @ w + np.sum(l1 * np.abs(w)) + 0.5 * np.sum(l2 * w * w)


def _coordinate_descent(a, c, l1, l2, tol, max_sweeps) -> np.ndarray:
    w = np.zeros(len(c))
    grad = a @ w
    prev = _objective(a, c, l1, l2, w)
    for _ in range(max_sweeps):
        for j in range(len(c)):
            diag = a[j, j] + l2[j]
            if diag <= 0:
                continue
            r = c[j] - (grad[j] - a[j, j] * w[j])
            new = np.sign(r) * max(abs(r) - l1[j], 0.0) / diag
            if new != w[j]:
                grad += a[:, j] * (new - w[j])
                w[j] = new
        obj = _objective(a, c, l1, l2, w)
        if abs(prev - obj) <= tol * max(abs(obj), 1e-300):
            break
        prev = obj
    return w
