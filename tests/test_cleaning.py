"""Cleaned observations against plain rules over Python rows."""

import collections
import math

from pyspark.sql import functions as F

from furrow.operators.versions import common_spelling, latest_versions
from furrow.plans import cleaning


def plain(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def expected(rows, columns):
    """Cleaned rows by obs_id, and how many rows are quarantined."""
    versions = collections.defaultdict(set)
    for row in rows:
        versions[row.obs_id].add(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row))
    kept, quarantined, at = {}, 0, columns.index("recorded_at")
    for key, found in versions.items():
        latest = [v for v in found if v[at] == max(f[at] for f in found)]
        if len(latest) > 1:
            quarantined += len(latest)
        else:
            kept[key] = {c: None if v == "NaN" else v for c, v in zip(columns, latest[0])}
    for c in ("Crop", "Region", "SoilType"):
        for row in kept.values():
            row[c] = (row[c] or "").strip() or None
        counts = collections.Counter(row[c] for row in kept.values() if row[c])
        for row in kept.values():
            if row[c]:
                row[c] = min((v for v in counts if v.lower() == row[c].lower()), key=lambda v: (-counts[v], v))
    for row in kept.values():
        for c in cleaning.NOT_NEGATIVE:
            row[c] = None if row[c] is not None and row[c] < 0 else row[c]
        t = row["Temperature_Celsius"]
        row["Temperature_Celsius"] = (t - 32) * 5 / 9 if t is not None and t > 50 else t
    return {key: tuple(row.values()) for key, row in kept.items()}, quarantined


def test_cleaning_equals_plain_rules(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/crop_observations.parquet")
    first = raw.where("Crop = 'Wheat' and Yield_tons_per_hectare > 0").limit(3)
    # Made-up contradictions: the same observation and time with another yield.
    twisted = raw.unionByName(first.withColumn("Yield_tons_per_hectare", F.lit(0.5))).unionByName(first.withColumns({"obs_id": F.lit(-1).cast("long"), "Crop": F.lit("MAIZE")}).limit(1))
    want, quarantined = expected(twisted.collect(), raw.columns)
    found, set_apart = cleaning.clean(spark, twisted, scratch)
    assert found.columns == raw.columns and found.dtypes == raw.dtypes
    rows = found.collect()
    assert len(rows) == len(want) and {r.obs_id: tuple(r) for r in rows} == want
    assert set_apart.count() == quarantined >= 6
    # Order and exact copies change nothing.
    again, _ = cleaning.clean(spark, twisted.unionByName(twisted).orderBy(F.desc("farm_id")), f"{scratch}/again")
    assert {r.obs_id: tuple(r) for r in again.collect()} == want


def test_latest_versions_of_odd_rows(spark):
    nan = float("nan")
    rows = [(1, 5, nan), (1, 5, nan), (1, 3, 9.0), (2, None, 1.0), (2, 1, 2.0), (3, None, 1.0), (3, None, 2.0), (None, 1, 7.0)]
    df = spark.createDataFrame(rows, "k long, at long, v double").withColumn("at", F.timestamp_seconds("at"))
    kept, contradicting = latest_versions(df, "k", "at")
    assert sorted((r.k or 0, str(r.v)) for r in kept.collect()) == [(0, "7.0"), (1, "nan"), (2, "2.0")]
    assert sorted(r.v for r in contradicting.collect()) == [1.0, 2.0]


def test_common_spelling(spark):
    rows = [("rice", "a"), ("RICE", "A"), ("Rice", None), ("Rice", "a"), ("Réce", "b"), (None, "B")]
    found = common_spelling(spark.createDataFrame(rows, "x string, y string"), ["x", "y"])
    assert sorted(found.collect(), key=repr) == sorted([("Rice", "a"), ("Rice", "a"), ("Rice", None), ("Rice", "a"), ("Réce", "B"), (None, "B")], key=repr)
