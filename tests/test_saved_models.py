"""What training saves: units that score raw rows, and the metrics beside a model."""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from furrow.plans import modelling
from furrow.plans.preparation import MeanFill, load_model, score_raw
from furrow.plans.stages import LayeredRun
from furrow.spec import CROP_YIELD


def test_a_damaged_mean_shows_in_the_round_trip(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/crop_observations.parquet")
    modelling.fit_without_leakage(spark, raw, scratch)
    unit = load_model(f"{scratch}/unit")
    same = modelling.score_differences(unit, load_model(f"{scratch}/unit"), raw).first()
    assert (same.n_rows, same.n_differ) == (raw.count(), 0)
    fills = json.loads(unit.stages[1].getOrDefault("fills"))
    fills["Rainfall_mm"][2] += 100
    damaged = PipelineModel([unit.stages[0], MeanFill(fills=json.dumps(fills)), *unit.stages[2:]])
    without = raw.where(F.col("Rainfall_mm").isNull() | F.isnan("Rainfall_mm")).count()
    assert modelling.score_differences(unit, damaged, raw).first().n_differ == without > 0


def test_the_unit_fitted_without_leakage_scores_requests(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/crop_observations.parquet")
    metrics = modelling.fit_without_leakage(spark, raw, scratch).first()
    unit = load_model(f"{scratch}/unit")
    requests = spark.read.parquet(f"{small_dir}/scoring_requests.parquet")
    scored = score_raw(unit, requests, key="request_id")
    assert scored.where(F.col("prediction").isNotNull() & ~F.isnan("prediction")).count() == requests.count()
    labelled = raw.where(F.col(CROP_YIELD.target).isNotNull() & ~F.isnan(CROP_YIELD.target))
    held = unit.transform(labelled).where(modelling._test_flag())
    error = held.select(F.sqrt(F.avg((F.col(CROP_YIELD.target) - F.col("prediction")) ** 2))).first()[0]
    assert error == pytest.approx(metrics.rmse, rel=1e-9)


def test_metrics_stay_beside_the_model(spark, small_dir, scratch):
    run = LayeredRun(spark, spark.read.parquet(f"{small_dir}/crop_observations.parquet"), scratch, CROP_YIELD)
    run.run(("bronze", "silver", "gold", "train"))
    kept = run.metrics_table().first()
    held = run.model().transform(run.gold_table()).where(modelling._test_flag())
    error = held.select(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)), F.count("*")).first()
    assert (kept.rmse, kept.n_test) == (pytest.approx(error[0], rel=1e-9), error[1])


def test_training_from_landed_csv(spark, small_dir):
    trained = modelling.train_from_landed_csv(spark, small_dir).first()
    valid = modelling.csv_landing_counts(spark, small_dir).first().n_valid
    assert trained.n_train + trained.n_test == valid
    assert trained.rmse > 0
