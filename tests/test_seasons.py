"""Yields per season from a stream, against a batch computation over all reports."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from furrow.plans import modelling
from furrow.streaming.seasons import latest_reports, season_yields, stream_season_yields


def expected(rows):
    versions = collections.defaultdict(set)
    for r in rows:
        y = r.Yield_tons_per_hectare
        versions[r.obs_id].add((r.recorded_at, tuple("nan" if v != v else v for v in r), r.harvested_at.year, r.Crop, r.Region, None if y is None or y != y else y))
    groups = collections.defaultdict(list)
    for found in versions.values():
        latest = [v for v in found if v[0] == max(f[0] for f in found)]
        if len(latest) == 1 and latest[0][-1] is not None:
            groups[latest[0][2:5]].append(latest[0][-1])
    return {g: (len(v), pytest.approx(sum(v) / len(v), abs=1e-9)) for g, v in groups.items()}


def figures(df):
    return {(r.year, r.Crop, r.Region): (r.n, r.mean_yield) for r in df.collect()}


def test_any_order_and_a_restart_give_the_batch_result(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/crop_observations.parquet").limit(400)
    row = raw.where("Crop = 'Wheat' and Yield_tons_per_hectare > 0").limit(1)
    day = dt.timedelta(days=1)
    first = row.first()
    # Made-up reports: one observation moves to a group of its own and back, another contradicts itself.
    moved = row.withColumns({"Crop": F.lit("Quinoa"), "recorded_at": F.lit(first.recorded_at + day)})
    back = row.withColumns({"Crop": F.lit("Rice"), "recorded_at": F.lit(first.recorded_at + 2 * day)})
    twin = raw.where(f"obs_id <> {first.obs_id} and Yield_tons_per_hectare > 0").limit(1)
    clash = twin.withColumn("Yield_tons_per_hectare", F.lit(99.0))
    parts = [raw.where("obs_id % 2 = 0").unionByName(moved), raw.where("obs_id % 2 = 1").unionByName(clash), back.unionByName(raw.limit(50))]
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = expected(everything.collect())
    for name, order in (("forward", parts), ("backward", parts[::-1])):
        source, seasons = f"{scratch}/{name}/in", f"{scratch}/{name}/seasons"
        for i, part in enumerate(order):
            part.coalesce(1).write.parquet(f"{source}/{i}")
            if i == 1:
                continue  # the third part lands together with the second, after a restart
            stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
            stream_season_yields(stream, "obs_id", "Yield_tons_per_hectare", seasons, f"{scratch}/{name}/checkpoint").awaitTermination()
        assert figures(season_yields(spark, seasons)) == want
        assert not any(crop == "Quinoa" for _, crop, _ in want)


def test_job_over_the_observations(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/crop_observations.parquet")
    assert figures(modelling.stream_yield_by_season(spark, small_dir)) == expected(raw.collect())


def test_latest_reports_can_be_taken_in_parts(spark):
    # Made-up reports: 1 is corrected, 2 contradicts itself, 3 did so before its correction, 4 is copied.
    rows = [(1, 10, 5, 1.0), (1, 20, 6, 2.0), (2, 10, -7, 1.0), (2, 10, 8, 2.0), (2, 10, -7, 1.0), (3, 10, 1, 1.0), (3, 10, 2, 3.0), (3, 30, 3, None), (4, 10, 9, 4.0), (4, 10, 9, 4.0)]
    reports = spark.createDataFrame([(k, at, False, f, y) for k, at, f, y in rows], "key long, at long, clashes boolean, fingerprint long, yield double")
    want = {1: (20, False, 2.0), 3: (30, False, None), 4: (10, False, 4.0)}
    parts = [latest_reports(reports.where(F.col("fingerprint") % 2 == odd)) for odd in (0, 1)]
    parts.append(latest_reports(reports.where("fingerprint = -7")))
    for found in (latest_reports(reports), latest_reports(parts[0].unionByName(parts[1]).unionByName(parts[2])), latest_reports(latest_reports(reports).unionByName(parts[2]))):
        found = {r.key: (r.at, r.clashes, r["yield"]) for r in found.collect()}
        assert found.pop(2)[:2] == (10, True)
        assert found == want
