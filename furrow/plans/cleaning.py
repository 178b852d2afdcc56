"""Cleaning raw observations before they become the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from furrow.operators.versions import common_spelling, latest_versions, trimmed
from furrow.plans.jobs import observations
from furrow.session import new_run_root, spread
from furrow.sources.tables import read_table, write_table
from furrow.spec import CROP_YIELD

#: Measures that can't be negative, and the temperature above which a reading is Fahrenheit.
NOT_NEGATIVE = ("Rainfall_mm", "Rainfall", "Yield_tons_per_hectare")
HOTTEST_CELSIUS = 50.0


def plausible_measures(df: DataFrame) -> DataFrame:
    """NaN and impossible measures become null; Fahrenheit readings become Celsius."""
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    out = df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in floating})
    out = out.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in NOT_NEGATIVE if c in out.columns})
    t = F.col("Temperature_Celsius")
    return out.withColumn("Temperature_Celsius", F.when(t > HOTTEST_CELSIUS, (t - 32) * 5 / 9).otherwise(t))


def clean(spark: SparkSession, raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The cleaned table and the quarantined rows, written below ``root``.

    Corrections replace earlier rows and copies count once.  Rows of one observation that
    contradict each other go to ``quarantine`` as they are.
    """
    settled, contradicting = latest_versions(spread(raw), CROP_YIELD.key, "recorded_at")
    write_table(contradicting, f"{root}/quarantine")
    write_table(settled.withColumns({c: trimmed(c) for c in CROP_YIELD.categoricals}), f"{root}/settled")
    write_table(plausible_measures(common_spelling(read_table(spark, f"{root}/settled"), CROP_YIELD.categoricals)), f"{root}/cleaned")
    return read_table(spark, f"{root}/cleaned"), read_table(spark, f"{root}/quarantine")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations, one row each, with settled corrections and plausible values."""
    return clean(spark, observations(spark, data_dir), new_run_root(spark, "cleaned"))[0]
