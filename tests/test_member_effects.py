"""Effects of many members against a fit with a slot for each of them."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from furrow.operators.member_effects import fit_member_effects
from furrow.plans import farm_effects


@pytest.mark.parametrize("nulls", [True, False])
def test_effects_equal_the_least_fit_with_slots(spark, scratch, nulls):
    rng = np.random.default_rng(7)
    n, members = 500, 12
    member = np.minimum(rng.integers(0, 40, n), members - 1)  # one has most rows
    region = member % 3  # never varies within a member
    soil = rng.integers(0, 2, n)
    x = rng.normal(20, 4, n)
    if nulls:
        member[rng.random(n) < 0.1] = -1
    X = np.column_stack([np.eye(3)[region], np.eye(2)[soil], x, np.full(n, 3.3)])
    y = 2 + 0.1 * x + 0.4 * soil + 0.3 * member + region + rng.normal(0, 0.2, n)
    full = np.column_stack([X, np.eye(members + 1)[member][:, :members]])
    sd = full.std(0) * (np.ptp(full, axis=0) > 0)
    used = sd > 0
    want = np.zeros(full.shape[1])
    want[used] = np.linalg.pinv((full[:, used] - full[:, used].mean(0)) / sd[used], rcond=1e-10) @ (y - y.mean()) / sd[used]
    rows = [(None if m < 0 else int(m), Vectors.dense(v.tolist()), float(t)) for m, v, t in zip(member, X, y)]
    fit = fit_member_effects(spark.createDataFrame(rows, ["member", "features", "label"]), X.shape[1], scratch, "member")
    assert fit.weights == pytest.approx(want[: X.shape[1]], abs=1e-7)
    assert fit.intercept == pytest.approx(y.mean() - full.mean(0) @ want, abs=1e-6)
    effects = {r.member: r.weight for r in fit.effects.collect()}
    assert effects == {m: pytest.approx(want[X.shape[1] + m], abs=1e-7) for m in range(members)}


def test_a_hundred_thousand_members(spark, scratch):
    rows = spark.range(0, 300_000, 1, 8).select(
        F.when(F.col("id") < 100_000, 7).otherwise(F.col("id") % 100_000).alias("member"), (F.xxhash64("id") % 100 / 10.0).alias("x")
    )
    effect = F.col("member") % 10
    train = rows.select("member", array_to_vector(F.array("x")).alias("features"), (effect + 0.5 * F.col("x") + 1).alias("label"))
    fit = fit_member_effects(train, 1, scratch, "member")
    assert fit.weights[0] == pytest.approx(0.5, abs=1e-9)
    spread = fit.effects.select((F.col("weight") - F.col("member") % 10).alias("d")).agg(F.min("d"), F.max("d"), F.count("*")).first()
    assert spread[1] - spread[0] < 1e-8 and spread[2] == 100_000


def test_farm_effects_job(spark, small_dir):
    effects = farm_effects.farm_effects(spark, small_dir)
    total = effects.agg(F.sum(F.col("n_train") * F.col("effect")), F.sum("n_train"), F.count("*"), F.countDistinct("farm_id")).first()
    assert abs(total[0]) < 1e-6 and total[1] > 1000 and total[2] == total[3]


def test_saved_unit_scores_with_farm_effects(spark, small_dir, scratch):
    run = farm_effects.train_with_farms(spark, small_dir, scratch)
    raw = spark.read.parquet(f"{small_dir}/crop_observations.parquet")
    held = farm_effects.score_with_farms(spark, raw, scratch).where(farm_effects.held_out())
    error = held.where("not isnan(Yield_tons_per_hectare)").select(F.sqrt(F.avg((F.col("Yield_tons_per_hectare") - F.col("prediction")) ** 2))).first()[0]
    assert held.count() == run.first().n_test and error == pytest.approx(run.first().rmse, rel=0.05)
