"""Small inputs whose results can be checked by hand."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from furrow.functions.columns import rename_present
from furrow.functions.derive import row_mean
from furrow.functions.hashing import unit_hash
from pyspark.ml.linalg import Vectors

from furrow.operators.clean import fit_means, impute_mean
from furrow.operators.regression import gram_statistics, penalised_fit
from furrow.operators.encode import fit_encoder
from furrow.operators.regression import regression_metrics
from furrow.sources.tables import read_partitioned, write_table


def test_mean_fill_double(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "x double")
    out = impute_mean(df, fit_means(df, ["x"])).collect()
    assert [r.x for r in out] == [1.0, 2.0, 1.5]


def test_mean_fill_integers_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1, -1), (2, -2), (None, None)], "i int, b bigint")
    out = impute_mean(df, fit_means(df, ["i", "b"])).collect()
    assert [(r.i, r.b) for r in out] == [(1, -1), (2, -2), (1, -1)]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    means = fit_means(df, ["x"])
    assert means["x"].n == 1 and means["x"].n_missing == 2
    assert [r.x for r in impute_mean(df, means).collect()] == [1.0, 1.0, 1.0]


def test_decimal_mean_fill(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("2.01"),), (None,)], "x decimal(3,2)")
    out = impute_mean(df, fit_means(df, ["x"])).collect()
    assert out[2].x == Decimal("1.51")


def test_all_null_column_left_as_is(spark):
    df = spark.createDataFrame([(None, 1.0), (None, None)], "x double, y double")
    means = fit_means(df, ["x", "y"])
    assert means["x"].all_missing and means["x"].fill_value is None
    out = impute_mean(df, means).collect()
    assert [r.x for r in out] == [None, None] and [r.y for r in out] == [1.0, 1.0]


def test_rename_refuses_duplicate(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "Temperature_Celsius double, Temperature_C double")
    with pytest.raises(ValueError):
        rename_present(df, {"Temperature_Celsius": "Temperature_C"})


def test_rename_is_exact_case(spark):
    df = spark.createDataFrame([(1.0,)], "temperature_celsius double")
    assert rename_present(df, {"Temperature_Celsius": "Temperature_C"}).columns == ["temperature_celsius"]


def test_row_mean_does_not_overflow(spark):
    df = spark.createDataFrame([(2_000_000_000, 2_000_000_000, 2_000_000_000)], "a int, b int, c int")
    assert df.select(row_mean(["a", "b", "c"]).alias("m")).first().m == 2e9


def test_partition_values_stay_exact_strings(spark, scratch):
    df = spark.createDataFrame([(1, "01"), (2, "1"), (3, "2"), (4, ""), (5, None), (6, "x/y")], "id int, r string")
    write_table(df, scratch, partition_by=["r"])
    back = read_partitioned(spark, scratch, df.schema)
    assert back.columns == ["id", "r"]
    got = {r.id: r.r for r in back.collect()}
    assert got == {1: "01", 2: "1", 3: "2", 4: None, 5: None, 6: "x/y"}


def test_index_by_frequency_then_code_point(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "c string")
    encoder, layout = fit_encoder(df, ["c"], [])
    assert layout.levels["c"] == ["b", "a", "c"]
    probe = spark.createDataFrame([("b",), ("a",), ("c",), (None,), ("zz",)], "c string")
    out = encoder.transform(probe).collect()
    assert [r.c_idx for r in out] == [0.0, 1.0, 2.0, 3.0, 3.0]
    blocks = [r.c_vec.toArray().tolist() for r in out]
    assert blocks == [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]


def test_assembler_rejects_null_numeric(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "c string, x double")
    encoder, _ = fit_encoder(df, ["c"], ["x"])
    with pytest.raises(Exception):
        encoder.transform(df).collect()


def test_metrics_by_hand(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert r.n == 4
    assert math.isclose(r.rmse, math.sqrt(1.5), rel_tol=1e-12)
    assert math.isclose(r.r2, 4 / 7, rel_tol=1e-12)


def test_metrics_constant_label_and_no_rows(spark):
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    r = regression_metrics(const).first()
    assert r.n == 2 and r.r2 is None and math.isclose(r.rmse, 1.0)
    empty = const.where(F.lit(False))
    r = regression_metrics(empty).first()
    assert r.n == 0 and r.rmse is None and r.r2 is None


def test_metrics_skip_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (float("nan"), 2.0), (None, 2.0), (3.0, None)], "label double, prediction double")
    assert regression_metrics(df).first().n == 1


def test_unit_hash_known_value(spark):
    # md5('7000000116542:n') starts with 99f6d294
    row = spark.range(1).select(unit_hash(F.lit(7000000116542).cast("bigint"), "n").alias("u")).first()
    assert row.u == int("99f6d294", 16) / 2**32


def test_mean_fill_equals_na_fill_without_nan(spark):
    df = spark.createDataFrame([(float(i),) if i % 3 else (None,) for i in range(50)], "x double")
    means = fit_means(df, ["x"])
    ours = [r.x for r in impute_mean(df, means).collect()]
    stock = [r.x for r in df.na.fill({"x": means["x"].mean}).collect()]
    assert ours == stock


def test_metric_columns_group_by(spark):
    from furrow.operators.regression import r2, rmse

    df = spark.createDataFrame(
        [("a", 1.0, 2.0), ("a", 2.0, 2.0), ("a", 3.0, 2.0), ("a", 6.0, 4.0), ("b", 5.0, 4.0), ("b", 5.0, 6.0)],
        "g string, label double, prediction double",
    )
    got = {r.g: r for r in df.groupBy("g").agg(rmse().alias("rmse"), r2().alias("r2")).collect()}
    assert math.isclose(got["a"].rmse, math.sqrt(1.5)) and math.isclose(got["a"].r2, 4 / 7)
    assert math.isclose(got["b"].rmse, 1.0) and got["b"].r2 is None


def test_exact_and_double_means_agree(spark):
    df = spark.createDataFrame([(0.1 * i,) for i in range(1000)], "x double")
    a, b = fit_means(df, ["x"])["x"].mean, fit_means(df, ["x"], exact=False)["x"].mean
    assert math.isclose(a, b, rel_tol=1e-12)


def test_means_of_values_whose_sum_exceeds_the_exact_type(spark):
    df = spark.createDataFrame([(9e19,), (9e19,)], "x double")
    assert fit_means(df, ["x"])["x"].mean == 9e19


def test_constant_slots_have_no_weight_in_penalised_fits(spark):
    rows = [(Vectors.dense([500.1, float(i % 7)]), float(i % 7) * 2 + 0.1 * (i % 3)) for i in range(300)]
    stats = gram_statistics(spark.createDataFrame(rows, ["features", "label"]), 2)
    for alpha in (0.0, 0.5, 1.0):
        weights, _ = penalised_fit(stats, 0.01, alpha)
        assert weights[0] == 0 and weights[1] > 1
