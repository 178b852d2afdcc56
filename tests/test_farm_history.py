"""Yields known at a time, against a search through all reports."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.operators.history import values_known_before
from furrow.plans import farm_history

DAY = dt.timedelta(days=1)


def test_values_known_before_equal_a_plain_search(spark):
    rng, start = random.Random(2), dt.datetime(2024, 1, 1)
    times = [start + DAY * rng.randrange(6) + dt.timedelta(hours=rng.randrange(3)) for _ in range(300)]
    values = [(rng.choice([1, 1, 1, 2, None]), t, rng.choice([None, float("nan"), 1.5, 2.0, 4.0])) for t in times]
    moments = [(rng.choice([1, 2, 3, None]), t + rng.choice([0, 1]) * DAY) for t in times[:80]]
    found = values_known_before(spark.createDataFrame(moments, "member long, at timestamp"), spark.createDataFrame(values, "member long, known_at timestamp, value double"))
    found = {(r.member, r.at): (r.n_known, r.mean_known) for r in found.collect()}
    assert set(found) == {m for m in moments if m[0] is not None}
    for member, at in found:
        known = [v for m, t, v in values if m == member and t < at and v is not None and v == v]
        assert found[member, at] == (len(known), pytest.approx(np.mean(known)) if known else None)


def test_requests_see_only_earlier_yields(spark, small_dir):
    reports = spark.read.parquet(f"{small_dir}/crop_observations.parquet")
    requests = spark.read.parquet(f"{small_dir}/scoring_requests.parquet")
    columns = ["request_id", "n_history", "farm_mean"]
    found = farm_history.score_with_farm_history(spark, small_dir)
    assert found.count() == requests.count() and found.where("prediction is null or isnan(prediction)").count() == 0
    known = [r for r in reports.select("farm_id", F.greatest("harvested_at", "recorded_at").alias("t"), F.col("Yield_tons_per_hectare").alias("y")).collect() if r.y is not None and r.y == r.y]
    asked = {r.request_id: (r.farm_id, r.requested_at) for r in requests.collect()}
    for r in found.collect():
        farm, at = asked[r.request_id]
        mine = [k.y for k in known if k.farm_id == farm and farm is not None and k.t < at]
        assert r.n_history == len(mine) and r.farm_mean == (pytest.approx(np.mean(mine)) if mine else None)
    # Yields recorded later, here ones that were made up, change nothing.
    last = requests.agg(F.max("requested_at")).first()[0]
    later = reports.withColumns({"recorded_at": F.lit(last), "Yield_tons_per_hectare": F.lit(1e6)})
    again = farm_history.with_farm_history(requests, "requested_at", reports.unionByName(later))

    def rows(df):
        return sorted((r.request_id, r.n_history, round(r.farm_mean or 0, 9)) for r in df.select(columns).collect())

    assert rows(again) == rows(found)


def test_history_is_worked_out_once_and_notes_stay_out_of_the_layers(spark, small_dir, monkeypatch):
    calls, runs = [], []
    plain, train = farm_history.values_known_before, farm_history.train_with_farm_history
    monkeypatch.setattr(farm_history, "values_known_before", lambda *a: calls.append(a) or plain(*a))
    monkeypatch.setattr(farm_history, "train_with_farm_history", lambda *a: runs.append(train(*a)) or runs[-1])
    farm_history.score_with_farm_history(spark, small_dir)
    bronze = runs[0].bronze_table()
    assert len(calls) == 1 and "farm_mean" in bronze.columns and "notes" not in bronze.columns
    assert bronze.count() == spark.read.parquet(f"{small_dir}/crop_observations.parquet").count()
