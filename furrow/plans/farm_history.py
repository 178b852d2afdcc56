"""Yields that a farm had reported before, as a further input of the yield model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.columns import numeric_columns
from furrow.operators.history import values_known_before
from furrow.plans.jobs import REQUESTS, observations, table
from furrow.plans.preparation import score_raw
from furrow.plans.stages import LayeredRun
from furrow.session import new_run_root, spread
from furrow.sources.tables import read_table, write_table
from furrow.spec import CROP_YIELD

#: The crop-yield recipe with the farm's mean earlier yield as the last input.
WITH_FARM_MEAN = replace(CROP_YIELD, numerics=(*CROP_YIELD.numerics, "farm_mean"))


def known_yields(moments: DataFrame, reports: DataFrame) -> DataFrame:
    """For every distinct (farm_id, at) of ``moments``, ``n_known`` and ``farm_mean``: how many
    yields of the farm were harvested and recorded before ``at``, and their mean."""
    known_at = F.greatest("harvested_at", "recorded_at")
    values = reports.select(F.col("farm_id").alias("member"), known_at.alias("known_at"), F.col(CROP_YIELD.target).alias("value"))
    known = values_known_before(moments.select(F.col("farm_id").alias("member"), "at"), values)
    return known.select(F.col("member").alias("farm_id"), "at", "n_known", F.col("mean_known").alias("farm_mean"))


def moments(rows: DataFrame, at: str) -> DataFrame:
    return rows.select("farm_id", F.col(at).alias("at"))


def with_known_yields(rows: DataFrame, at: str, known: DataFrame) -> DataFrame:
    """``rows`` with ``n_history`` and ``farm_mean`` (null without any) from :func:`known_yields`."""
    joined = rows.join(known.withColumnRenamed("at", at), ["farm_id", at], "left")
    return joined.select(*rows.columns, F.coalesce("n_known", F.lit(0)).cast("long").alias("n_history"), "farm_mean")


def with_farm_history(rows: DataFrame, at: str, reports: DataFrame) -> DataFrame:
    """``rows`` with the number and mean of the yields that their farm had reported before ``at``."""
    return with_known_yields(rows, at, known_yields(moments(rows, at), reports))


def train_with_farm_history(spark: SparkSession, reports: DataFrame, known: DataFrame, root: str) -> LayeredRun:
    """The layered run with ``farm_mean`` as an input; its unit and metrics are saved.

    Only columns that the preparation uses are taken along: notes and the like would be
    shuffled and written with every layer.
    """
    used = {*WITH_FARM_MEAN.categoricals, *numeric_columns(reports), "harvested_at"}
    rows = with_known_yields(spread(reports.select(*(c for c in reports.columns if c in used))), "harvested_at", known)
    run = LayeredRun(spark, rows.drop("harvested_at", "n_history"), root, WITH_FARM_MEAN, spread_raw=False)
    reports = run.run(("bronze", "silver", "gold", "train"))
    if reports[-1].n_rows is None:
        raise RuntimeError(f"stage {reports[-1].stage} failed: {reports[-1].skipped}")
    return run


def score_with_farm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored with what their farm had reported before the request."""
    reports, root = observations(spark, data_dir), new_run_root(spark, "farm-history")
    requests = table(spark, data_dir, REQUESTS)
    # Training and scoring both read what was known, so it is worked out once.
    write_table(known_yields(moments(reports, "harvested_at").union(moments(requests, "requested_at")), reports), f"{root}/history")
    known = read_table(spark, f"{root}/history")
    run = train_with_farm_history(spark, reports, known, root)
    requests = with_known_yields(requests, "requested_at", known)
    # Scoring fills a missing farm_mean; the result shows what was known.
    scored = score_raw(run.unit(), requests.withColumn("known_mean", F.col("farm_mean")), key="request_id")
    write_table(scored.select("request_id", "requested_at", "received_at", "n_history", F.col("known_mean").alias("farm_mean"), "prediction"), f"{root}/scored")
    return read_table(spark, f"{root}/scored")
