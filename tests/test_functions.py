"""Derived columns and the derivation steps of the recipe."""

import pytest
from pyspark.sql import functions as F

from furrow.functions.derive import apply_derivations, convert_unit, skipped_steps
from furrow.spec import CROP_YIELD


def test_unit_conversion_divides(spark):
    # 3 / 10 and 3 * 0.1 differ in the last bit; the conversion divides
    r = spark.createDataFrame([(3.0,)], "mm double").select(convert_unit("mm", 10.0).alias("cm")).first()
    assert r.cm == 3.0 / 10 and r.cm != 3.0 * 0.1


def test_derivations_skip_missing_inputs_and_keep_order(spark):
    df = spark.createDataFrame(
        [(1, 100.0, 20.0, 1.0, 2.0, 3.0)], "obs_id long, Rainfall_mm double, Temperature_Celsius double, Nitrogen double, Phosphorus double, Potassium double"
    )
    out, skipped = apply_derivations(df, CROP_YIELD)
    assert skipped == ["Rainfall_Deviation"]
    assert out.columns == ["obs_id", "Rainfall_mm", "Temperature_C", "Nitrogen", "Phosphorus", "Potassium", "Rainfall_cm", "Soil_Fertility_Index"]
    r = out.first()
    assert r.Rainfall_cm == 10.0 and r.Soil_Fertility_Index == 2.0 and r.Temperature_C == 20.0
    with pytest.raises(ValueError):
        apply_derivations(df, CROP_YIELD, strict=True)


def test_skipped_steps_name_missing_columns(spark):
    df = spark.createDataFrame([(1.0, "x")], "Rainfall double, Crop string")
    rows = {step: (applied, missing) for step, applied, missing in skipped_steps(df, CROP_YIELD)}
    assert rows["Rainfall_Deviation"] == (False, "AverageRainfall")
    assert rows["Soil_Fertility_Index"] == (False, "Nitrogen,Phosphorus,Potassium")
    assert rows["Crop"] == (True, "") and rows["Region"] == (False, "Region")


def test_null_and_nan_pass_through_conversion(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "mm double")
    got = [r.cm for r in df.select(convert_unit("mm", 10.0).alias("cm")).collect()]
    assert got[0] is None and got[1] != got[1]
    assert df.select(F.isnan(convert_unit("mm", 10.0))).collect()[1][0]
