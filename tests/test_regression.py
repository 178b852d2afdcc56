"""Least squares and penalised fits against numpy on data built here."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from furrow.operators import moments
from furrow.operators.encode import FeatureLayout
from furrow.operators.regression import (
    fit_linear,
    gram_statistics,
    linear_predict,
    penalised_fit,
    score,
)


def design(n=400, seed=3):
    """A complete 3-level block (singular with the intercept), a level no row
    has, and two numerics with a planted signal."""
    rng = np.random.default_rng(seed)
    level = rng.integers(0, 3, n)
    block = np.zeros((n, 4))
    block[np.arange(n), level] = 1.0
    x1 = rng.normal(10, 3, n)
    x2 = rng.normal(0, 1, n)
    y = 1.0 + 0.5 * level + 0.2 * x1 - 0.3 * x2 + rng.normal(0, 0.1, n)
    X = np.column_stack([block, x1, x2])
    layout = FeatureLayout(["c"], {"c": ["a", "b", "c", "never"]}, ["x1", "x2"])
    return X, y, layout


def frame(spark, X, y):
    rows = [(Vectors.dense(X[i].tolist()), float(y[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, ["features", "label"])


def least_norm(X, y):
    """The fit of least scaled weights by numpy's own pseudo-inverse."""
    sd = X.std(axis=0)
    used = np.ptp(X, axis=0) > 0
    w = np.zeros(X.shape[1])
    w[used] = np.linalg.pinv((X[:, used] - X[:, used].mean(0)) / sd[used], rcond=1e-9) @ (y - y.mean()) / sd[used]
    return w, y.mean() - X.mean(0) @ w


def test_singular_design_takes_the_least_of_equal_fits(spark):
    X, y, layout = design()
    df = frame(spark, X, y)
    fit = fit_linear(df, layout)
    w, b = least_norm(X, y)
    assert fit.coefficients == pytest.approx(w, abs=1e-9) and fit.intercept == pytest.approx(b, abs=1e-9)
    assert fit.coefficients[3] == 0.0
    got = np.array([r.prediction for r in score(fit.model, df).collect()])
    assert np.max(np.abs(got - (X @ w + b))) < 1e-9
    # A level that no training row has isn't scored like any one level.
    assert fit.intercept not in [pytest.approx(fit.intercept + c) for c in fit.coefficients[:3]]


def test_centred_coefficients(spark):
    X, y, layout = design()
    fit = fit_linear(frame(spark, X, y), layout)
    shares = X[:, :3].mean(0)
    assert abs(float(np.dot(shares * (1 - shares), fit.coefficients[:3]))) < 1e-9


def test_collinear_and_constant_columns(spark):
    X, y, _ = design()
    X = np.column_stack([X, 3 * X[:, 4] - 7, np.full(len(y), 25.3), X[:, 0]])
    layout = FeatureLayout([], {}, [f"x{i}" for i in range(X.shape[1])])
    fit = fit_linear(frame(spark, X, y), layout)
    w, b = least_norm(X, y)
    assert fit.coefficients == pytest.approx(w, abs=1e-8) and fit.intercept == pytest.approx(b, abs=1e-7)
    assert fit.coefficients[7] == 0


def test_thousands_of_levels(spark):
    rng = np.random.default_rng(5)
    width, n = 5000, 20_000
    level, x = np.concatenate((np.arange(width), rng.integers(0, width, n - width))), rng.normal(5, 2, n)
    effect = rng.normal(0, 1, width)
    y = effect[level] + 0.7 * x
    rows = [(Vectors.sparse(width + 1, {int(k): 1.0, width: float(v)}), float(t)) for k, v, t in zip(level, x, y)]
    df = spark.createDataFrame(rows, ["features", "label"]).repartition(4)
    fit = fit_linear(df, FeatureLayout(["c"], {"c": [str(i) for i in range(width)]}, ["x"]))
    w = np.array(fit.coefficients)
    assert w[-1] == pytest.approx(0.7, abs=1e-6)
    assert np.ptp(w[:-1] - effect) < 1e-5
    errors = score(fit.model, df).selectExpr("max(abs(prediction - label))").first()[0]
    assert errors < 1e-5


def test_statistics_of_groups_add_up(spark):
    X, y, _ = design(n=90)
    df = frame(spark, X, y).withColumn("g", F.floor(F.col("label") * 100) % 3)
    whole = gram_statistics(df, X.shape[1])
    parts = moments.grouped_statistics(df, X.shape[1], F.col("g"), 3)
    together = moments.combine(parts, X.shape[1])
    assert together.n == 90 and 0 < parts[0].n < 90
    assert np.allclose(together.xtx, whole.xtx) and np.allclose(together.xty, whole.xty) and (together.varies == whole.varies).all()


def test_gram_statistics(spark):
    X, y, _ = design(n=50)
    stats = gram_statistics(frame(spark, X, y), X.shape[1])
    assert stats.n == 50
    assert np.allclose(stats.xtx, X.T @ X, rtol=1e-12)
    assert np.allclose(stats.xty, X.T @ y, rtol=1e-12)


def objective(X, y, w, b, lam, alpha):
    n = len(y)
    sd = X.std(axis=0)
    r = y - X @ w - b
    return r @ r / (2 * n) + lam * (alpha * np.sum(np.abs(sd * w)) + (1 - alpha) / 2 * np.sum((sd * w) ** 2))


def test_ridge_closed_form(spark):
    X, y, _ = design()
    w, b = penalised_fit(gram_statistics(frame(spark, X, y), X.shape[1]), 0.1, 0.0)
    sd = X.std(axis=0)
    active = sd > 0
    Xc = X[:, active] - X[:, active].mean(axis=0)
    yc = y - y.mean()
    n = len(y)
    want = np.linalg.solve(Xc.T @ Xc / n + 0.1 * np.diag(sd[active] ** 2), Xc.T @ yc / n)
    assert np.allclose(w[active], want, atol=1e-9)
    assert w[3] == 0.0


@pytest.mark.parametrize("alpha", [1.0, 0.5])
def test_elastic_net_is_optimal(spark, alpha):
    X, y, _ = design()
    lam = 0.1
    w, b = penalised_fit(gram_statistics(frame(spark, X, y), X.shape[1]), lam, alpha)
    best = objective(X, y, w, b, lam, alpha)
    rng = np.random.default_rng(0)
    for _ in range(200):
        step = rng.normal(0, 1e-4, len(w)) * (X.std(axis=0) > 0)
        bb = y.mean() - X.mean(axis=0) @ (w + step)
        assert objective(X, y, w + step, bb, lam, alpha) >= best - 1e-12


def test_zero_penalty_equals_least_squares(spark):
    X, y, layout = design()
    df = frame(spark, X, y)
    w, b = penalised_fit(gram_statistics(df, X.shape[1]), 0.0, 0.0)
    fit = fit_linear(df, layout)
    assert np.max(np.abs((X @ w + b) - (X @ np.array(fit.coefficients) + fit.intercept))) < 1e-8


def test_linear_predict_expression(spark):
    X, y, _ = design(n=20)
    w = np.arange(X.shape[1], dtype=float)
    got = [r.p for r in frame(spark, X, y).select(linear_predict("features", w.tolist(), 2.5).alias("p")).collect()]
    assert np.allclose(got, X @ w + 2.5, rtol=1e-12)


def test_planted_slopes_are_recovered(spark):
    X, y, layout = design(n=2000, seed=11)
    fit = fit_linear(frame(spark, X, y), layout)
    assert abs(fit.coefficients[4] - 0.2) < 0.01 and abs(fit.coefficients[5] + 0.3) < 0.01
    centred = fit.coefficients
    assert abs((centred[1] - centred[0]) - 0.5) < 0.02 and abs((centred[2] - centred[1]) - 0.5) < 0.02


def test_same_fitted_values_as_spark_on_the_singular_design(spark):
    from pyspark.ml.regression import LinearRegression

    X, y, layout = design()
    df = frame(spark, X, y)
    ours = np.array([r.prediction for r in score(fit_linear(df, layout).model, df).collect()])
    stock = LinearRegression(featuresCol="features", labelCol="label", maxIter=1000, tol=1e-12).fit(df)
    theirs = np.array([r.prediction for r in stock.transform(df).collect()])
    assert np.max(np.abs(ours - theirs)) < 1e-5


def test_metrics_match_the_stock_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    from furrow.operators.regression import regression_metrics

    rng = np.random.default_rng(4)
    y = rng.normal(5, 1, 300)
    p = y + rng.normal(0, 0.5, 300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert abs(r.rmse - RegressionEvaluator(metricName="rmse").evaluate(df)) < 1e-12
    assert abs(r.r2 - RegressionEvaluator(metricName="r2").evaluate(df)) < 1e-12
