"""Properties over generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.functions.hashing import is_test_row, unit_hash
from furrow.operators.clean import fit_means, impute_mean
from furrow.operators.encode import fit_encoder

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=1, max_size=60), st.integers(1, 7))
def test_split_is_disjoint_complete_and_partition_free(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    a = {(r.k, r.t) for r in df.select("k", is_test_row("k", "split42", 0.8).alias("t")).collect()}
    b = {(r.k, r.t) for r in df.repartition(parts).select("k", is_test_row("k", "split42", 0.8).alias("t")).collect()}
    assert a == b
    assert len({k for k, _ in a}) == len(set(keys))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.just(float("nan"))), min_size=1, max_size=40))
def test_imputation_keeps_present_values_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    once = impute_mean(df, fit_means(df, ["x"]))
    twice = impute_mean(once, fit_means(once, ["x"]))
    got = {r.i: r.x for r in once.collect()}
    for i, v in enumerate(values):
        if v is not None and v == v:
            assert got[i] == v
    assert got == {r.i: r.x for r in twice.collect()} or all(v is None or v != v for v in values)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", " a", "A"])), min_size=1, max_size=40))
def test_one_hot_block_sums_to_zero_or_one(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    encoder, layout = fit_encoder(df, ["c"], [])
    if not layout.levels["c"]:
        assert layout.width == 0
        return
    sums = [sum(r.c_vec.toArray()) for r in encoder.transform(df).collect()]
    assert all(s in (0.0, 1.0) for s in sums)
    assert sums.count(0.0) == sum(1 for v in values if v is None)


def test_unit_hash_range(spark):
    row = spark.range(20000).select(F.min(unit_hash("id", "n")).alias("lo"), F.max(unit_hash("id", "n")).alias("hi")).first()
    assert 0.0 <= row.lo < 0.001 and 0.999 < row.hi < 1.0
