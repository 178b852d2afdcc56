"""Backtests, penalties, inputs and promotion against separate fits in numpy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from furrow.functions.hashing import unit_hash
from furrow.plans import backtest
from furrow.plans.layers import bronze_layer
from furrow.spec import CROP_YIELD

BLOCKS = ["Crop", "Region", "SoilType"]


@pytest.fixture(scope="module")
def bronze(spark, small_dir):
    """Bronze rows in pandas, with missing measures as NaN and the fold of each row."""
    raw = spark.read.parquet(f"{small_dir}/crop_observations.parquet")
    rows = bronze_layer(raw, CROP_YIELD).withColumns({"fold": F.floor(unit_hash("obs_id", "fold") * 5), "u": unit_hash("obs_id", "split42")}).toPandas()
    return rows.rename(columns={"Yield_tons_per_hectare": "y"})


def design(train: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Inputs of ``rows``, with levels and means of ``train``."""
    columns = []
    for c in BLOCKS:
        columns += [(rows[c] == level).to_numpy(float) for level in sorted(set(train[c].dropna()) - {""})]
    for c in ("Rainfall_mm", "Temperature_Celsius", "Rainfall"):
        columns.append(rows[c].fillna(train[c].mean()).to_numpy(float))
    columns.append(rows[["Nitrogen", "Phosphorus", "Potassium"]].mean(axis=1).to_numpy())
    return np.column_stack(columns)


def errors(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    known = train.dropna(subset="y")
    X, y = design(train, known), known.y.to_numpy()
    used = np.ptp(X, axis=0) > 0
    sd = X[:, used].std(0)
    w = np.linalg.pinv((X[:, used] - X[:, used].mean(0)) / sd, rcond=1e-9) @ (y - y.mean()) / sd
    return test.y.to_numpy() - (design(train, test)[:, used] - X[:, used].mean(0)) @ w - y.mean()


def test_backtest_equals_separate_fits(spark, small_dir, bronze, scratch):
    found = {r.year: r for r in backtest.backtest_by_year(spark, small_dir).collect()}
    assert len(found) >= 10
    for year in (2016, 2019, 2026):
        start = pd.Timestamp(f"{year}-01-01")
        known = bronze[(bronze.harvested_at < start) & (bronze.recorded_at < start)]
        test = bronze[bronze.harvested_at.dt.year == year].dropna(subset="y")
        e, r = errors(known, test), found[year]
        assert (r.n_train, r.n_test) == (known.y.notna().sum(), len(test))
        assert r.rmse == pytest.approx(np.sqrt(np.mean(e**2)), rel=1e-7)
        assert r.r2 == pytest.approx(1 - np.sum(e**2) / np.sum((test.y - test.y.mean()) ** 2), rel=1e-6)
    # Rows recorded once a year has begun, here with made-up yields, don't change its error.
    raw = spark.read.parquet(f"{small_dir}/crop_observations.parquet")
    late = raw.where("harvested_at < '2019-01-01'").withColumns({"recorded_at": F.lit("2020-02-01").cast("timestamp"), "Yield_tons_per_hectare": F.lit(500.0)})
    again = {r.year: r for r in backtest.backtest(spark, raw.unionByName(late.where("year(harvested_at) < 2018")), scratch).collect()}
    assert again[2019].rmse == pytest.approx(found[2019].rmse, rel=1e-9) and again[2021].rmse > 2 * found[2021].rmse
