"""The layered jobs: raw -> bronze -> silver -> gold -> model -> predictions.

Each function takes and returns DataFrames (plus the model-sized state it
fitted); :mod:`furrow.plans.stages` persists the layers.  Everything stays a
Spark plan: one aggregate for all means, one for all category counts, one
pass for the least-squares statistics, narrow projections otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.functions.columns import numeric_columns, present
from furrow.functions.derive import add_constants, add_uniform, apply_derivations
from furrow.operators.clean import ColumnMean, fit_means, impute_mean
from furrow.operators.encode import FeatureLayout, fit_encoder
from furrow.operators.regression import (
    LinearFit,
    fit_linear,
    keyed_split,
    regression_metrics,
    score,
)
from furrow.sources.tables import read_partitioned, write_table
from furrow.spec import PipelineSpec


def bronze_layer(raw: DataFrame, spec: PipelineSpec) -> DataFrame:
    """Every raw row unchanged, then the constant and keyed placeholders.

    Placeholders replace input columns of the same names and always come
    last, in spec order.
    """
    out = add_constants(raw, spec.constants, overwrite=True)
    return add_uniform(out, spec.uniforms, spec.key, overwrite=True)


def imputed_columns(bronze: DataFrame, spec: PipelineSpec, impute_target: bool = True) -> list[str]:
    skip = list(spec.not_imputed) + ([] if impute_target else [spec.target])
    return numeric_columns(bronze, exclude=skip)


def fit_silver_means(bronze: DataFrame, spec: PipelineSpec, impute_target: bool = True) -> dict[str, ColumnMean]:
    """All imputation means in one pass."""
    return fit_means(bronze, imputed_columns(bronze, spec, impute_target))


def silver_layer(
    bronze: DataFrame, spec: PipelineSpec, means: dict[str, ColumnMean], strict: bool = False
) -> tuple[DataFrame, list[str]]:
    """Mean-fill, then derive on the filled values.  Returns the frame and the
    derivations skipped for missing inputs; ``strict`` raises instead."""
    return apply_derivations(impute_mean(bronze, means), spec, strict=strict)


def write_silver(silver: DataFrame, path: str, spec: PipelineSpec) -> None:
    missing = [c for c in spec.partition_by if c not in silver.columns]
    if missing:
        raise ValueError(f"silver needs its partition columns: {missing}")
    write_table(silver, path, partition_by=spec.partition_by)


def read_silver(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_partitioned(spark, path, schema)


@dataclass
class GoldFit:
    encoder: PipelineModel
    layout: FeatureLayout


def gold_layer(silver: DataFrame, spec: PipelineSpec, fitted: GoldFit | None = None) -> tuple[DataFrame, GoldFit]:
    """Encode categoricals, assemble ``features`` and keep the label.

    Output columns: key, the present categoricals and numerics, ``features``
    and ``label``.  The vector carries its slot names in ``ml_attr``.
    """
    if spec.target not in silver.columns:
        raise ValueError(f"gold needs the target column {spec.target}")
    cats = present(silver, spec.categoricals)
    nums = present(silver, spec.numerics)
    if fitted is None:
        encoder, layout = fit_encoder(silver, cats, nums, spec.features)
        fitted = GoldFit(encoder, layout)
    encoded = fitted.encoder.transform(silver)
    keys = [spec.key] if spec.key in silver.columns else []
    gold = encoded.select(*keys, *cats, *nums, spec.features, F.col(spec.target).cast("double").alias(spec.label))
    return gold, fitted


@dataclass
class TrainResult:
    fit: LinearFit
    metrics: DataFrame


def train_layer(gold: DataFrame, layout: FeatureLayout, spec: PipelineSpec) -> TrainResult:
    """Keyed 80/20 split, least squares on the training side, hold-out metrics."""
    train, test = keyed_split(gold, spec.key, spec.split_salt, spec.train_fraction)
    fit = fit_linear(train, layout, spec.features, spec.label)
    scored = score(fit.model, test)
    metrics = regression_metrics(scored, spec.label, "prediction", n_name="n_test").select(
        F.lit(fit.n_train).cast("bigint").alias("n_train"), "n_test", "rmse", "r2"
    )
    return TrainResult(fit, metrics)


def predict_layer(model: PipelineModel, gold: DataFrame) -> DataFrame:
    """Every gold row, training rows included, plus ``prediction``."""
    return score(model, gold)


def training_table(silver: DataFrame, spec: PipelineSpec) -> DataFrame:
    """Key, present categoricals and numerics, and the target as ``label``."""
    keys = [spec.key] if spec.key in silver.columns else []
    return silver.select(
        *keys,
        *present(silver, spec.categoricals),
        *present(silver, spec.numerics),
        F.col(spec.target).alias(spec.label),
    )


def prediction_view(predictions: DataFrame, spec: PipelineSpec) -> DataFrame:
    """Display projection: key, feature vector, label (when present) and prediction."""
    keys = [spec.key] if spec.key in predictions.columns else []
    label = [spec.label] if spec.label in predictions.columns else []
    return predictions.select(*keys, spec.features, *label, "prediction")
