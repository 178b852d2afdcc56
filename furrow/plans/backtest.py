"""How well the yield model would have predicted each year with what was known before it.

Every year has its own training rows and its own fill values.  Both come from statistics
that are summed once for each year in which rows became known, and then accumulated, so
the number of passes over the rows doesn't grow with the years.

A missing measure is filled with the mean of the known ones, which differs from year to
year.  Each measure therefore enters the statistics as two slots, its value (0 if missing)
and a mark for missing; the filled measure is value + mean * mark.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.encode import fit_encoder
from furrow.operators.moments import combine, grouped_statistics, mapped, squared_error
from furrow.operators.regression import least_norm_fit
from furrow.plans.jobs import observations
from furrow.plans.layers import bronze_layer, silver_layer
from furrow.session import new_run_root, spread
from furrow.sources.tables import read_table, write_table
from furrow.spec import CROP_YIELD, PipelineSpec


def _utc_year(at: Column) -> Column:
    return F.year(F.convert_timezone(F.current_timezone(), F.lit("UTC"), at.cast("timestamp_ntz")))


def backtest(spark: SparkSession, raw: DataFrame, root: str, spec: PipelineSpec = CROP_YIELD) -> DataFrame:
    """Rows (year, n_train, n_test, rmse, r2) for every year with labelled rows on both sides.

    A row is known to the years after the one in which it was harvested and recorded.
    """
    derived, _ = silver_layer(bronze_layer(spread(raw), spec), spec, {})
    measures = [c for c in spec.numerics if c in derived.columns]
    missing = {c: F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in measures}
    y = F.col(spec.target)
    staged = derived.select(
        *spec.categoricals,
        *(F.when(missing[c], 0.0).otherwise(F.col(c).cast("double")).alias(c) for c in measures),
        *(missing[c].cast("double").alias(f"{c}_missing") for c in measures),
        F.when(~F.isnan(y), y).cast("double").alias("label"),
        _utc_year(F.col("harvested_at")).alias("year"),
        (_utc_year(F.greatest("harvested_at", "recorded_at")) + 1).alias("known_from"),
    )
    write_table(staged, f"{root}/staged")
    staged = read_table(spark, f"{root}/staged")
    encoder, layout = fit_encoder(staged, spec.categoricals, [*measures, *(f"{c}_missing" for c in measures)])

    sums = staged.groupBy("known_from").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in layout.numerics)).collect()
    years = [r.year for r in staged.select("year").distinct().orderBy("year").collect() if r.year is not None]
    if not years:
        return spark.createDataFrame([], "year int, n_train bigint, n_test bigint, rmse double, r2 double")
    first = min(years)
    labelled = encoder.transform(staged.where("label is not null"))
    spans = max(years) - first + 1
    # Rows known before the first harvest year of the table count from that year on.
    known = grouped_statistics(labelled, layout.width, F.greatest(F.col("known_from") - first, F.lit(0)), spans)
    harvested = grouped_statistics(labelled, layout.width, F.col("year") - first, spans)

    levels, m = layout.width - 2 * len(measures), len(measures)
    rows = []
    for year in years:
        train, test = combine(known[: year - first + 1], layout.width), harvested[year - first]
        if not train.n or not test.n:
            continue
        before = [r for r in sums if r.known_from is not None and r.known_from <= year]
        fill = np.eye(layout.width, levels + m)
        for i, c in enumerate(measures):
            present = sum(r.n - r[f"{c}_missing"] for r in before)
            if present:
                fill[levels + m + i, levels + i] = sum(r[c] for r in before) / present
            else:
                fill[:, levels + i] = 0.0  # no known value: the measure is left out
        fitted, seen = least_norm_fit(mapped(train, fill)), mapped(test, fill)
        error, spread_of_labels = squared_error(seen, *fitted), test.sum_yy - test.sum_y**2 / test.n
        constant = spread_of_labels <= 1e-12 * test.sum_yy
        rows.append((year, train.n, test.n, math.sqrt(error / test.n), None if constant else 1 - error / spread_of_labels))
    return spark.createDataFrame(rows, "year int, n_train bigint, n_test bigint, rmse double, r2 double")


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of each year's predictions from what was known when it began."""
    return backtest(spark, observations(spark, data_dir), new_run_root(spark, "backtest"))
