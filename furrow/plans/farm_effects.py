"""What each farm yields above or below what crop, region, soil and weather explain."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.hashing import is_test_row
from furrow.operators.member_effects import fit_member_effects
from furrow.operators.regression import linear_model, score, split_metrics
from furrow.plans.jobs import layered_run
from furrow.plans.preparation import load_model, save_model
from furrow.plans.stages import layout_from_preparation
from furrow.session import new_run_root
from furrow.sources.tables import read_table, write_table
from furrow.spec import CROP_YIELD


def held_out() -> Column:
    return is_test_row(CROP_YIELD.key, CROP_YIELD.split_salt, CROP_YIELD.train_fraction)


def _with_effects(scored: DataFrame, effects: DataFrame) -> DataFrame:
    """Predictions plus the effect of the row's farm; an unknown farm counts as average."""
    joined = scored.join(effects.select("farm_id", F.col("weight").alias("_effect")), "farm_id", "left")
    return joined.withColumn("prediction", F.col("prediction") + F.coalesce("_effect", F.lit(0.0))).select(scored.columns)


def train_with_farms(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Fit the yield model with an effect for every farm; returns its hold-out metrics.

    ``root/unit`` holds the preparation and model, ``root/farms`` the farms' effects and
    ``root/metrics`` the metrics; :func:`score_with_farms` puts them together.
    """
    run = layered_run(spark, data_dir, "gold")
    preparation = run.preparation()
    encoded = PipelineModel(preparation.stages[3:]).transform(run.silver_table())
    write_table(encoded.select(CROP_YIELD.key, "farm_id", "features", F.col(CROP_YIELD.target).alias("label")), f"{root}/gold")
    gold = read_table(spark, f"{root}/gold")
    fit = fit_member_effects(gold.where(~held_out()), layout_from_preparation(preparation).width, f"{root}/sums", "farm_id")
    write_table(fit.effects.withColumnRenamed("member", "farm_id"), f"{root}/farms")
    model = linear_model(spark, fit.weights, fit.intercept)
    save_model(PipelineModel([*preparation.stages, *model.stages]), f"{root}/unit")
    write_table(split_metrics(_with_effects(score(model, gold), read_table(spark, f"{root}/farms")), held_out()), f"{root}/metrics")
    return read_table(spark, f"{root}/metrics")


def score_with_farms(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Raw rows scored with the unit and the farms' effects saved below ``root``."""
    return _with_effects(load_model(f"{root}/unit").transform(raw), read_table(spark, f"{root}/farms"))


def farm_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (farm_id, n_train, effect); weighted with ``n_train``, the effects sum to 0."""
    root = new_run_root(spark, "farm-effects")
    train_with_farms(spark, data_dir, root)
    farms = read_table(spark, f"{root}/farms")
    mean = farms.agg(F.sum(F.col("n") * F.col("weight")) / F.sum("n")).first()[0] or 0.0
    return farms.select("farm_id", F.col("n").alias("n_train"), (F.col("weight") - mean).alias("effect"))
