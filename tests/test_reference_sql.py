"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from furrow.functions.derive import with_celsius
from furrow.plans import jobs, modelling
from furrow.plans import reference_sql as sql

CASES = {
    "column_means": (jobs.column_means, sql.COLUMN_MEANS),
    "impute_mean": (jobs.impute_mean, sql.IMPUTE_MEAN),
    "add_average_rainfall": (jobs.add_average_rainfall, sql.ADD_AVERAGE_RAINFALL),
    "add_nutrient_placeholders": (jobs.add_nutrient_placeholders, sql.ADD_NUTRIENT_PLACEHOLDERS),
    "add_constant_nutrients": (jobs.add_constant_nutrients, sql.ADD_CONSTANT_NUTRIENTS),
    "rainfall_mm_to_cm": (jobs.rainfall_mm_to_cm, sql.RAINFALL_MM_TO_CM),
    "rainfall_deviation": (jobs.rainfall_deviation, sql.RAINFALL_DEVIATION),
    "soil_fertility_index": (jobs.soil_fertility_index, sql.SOIL_FERTILITY_INDEX),
    "table_shape": (jobs.table_shape, sql.TABLE_SHAPE),
    "describe_schema": (jobs.describe_schema, sql.DESCRIBE_SCHEMA),
    "missing_value_profile": (jobs.missing_value_profile, sql.MISSING_VALUE_PROFILE),
    "imputation_report": (jobs.imputation_report, sql.IMPUTATION_REPORT),
    "silver_partition_counts": (jobs.silver_partition_counts, sql.SILVER_PARTITION_COUNTS),
    "category_dictionary": (jobs.category_dictionary, sql.CATEGORY_DICTIONARY),
    "unseen_categories_in_requests": (modelling.unseen_categories_in_requests, sql.UNSEEN_CATEGORIES_IN_REQUESTS),
    "holdout_split": (jobs.holdout_split, sql.HOLDOUT_SPLIT),
    "schema_check": (jobs.schema_check, sql.SCHEMA_CHECK),
    "skipped_steps_report": (jobs.skipped_steps_report, sql.SKIPPED_STEPS_REPORT),
    "present_columns": (jobs.present_columns, sql.PRESENT_COLUMNS),
    "numeric_columns": (jobs.numeric_columns_report, sql.NUMERIC_COLUMNS),
    "request_drift": (modelling.request_drift, sql.REQUEST_DRIFT),
    "training_table": (jobs.training_table, sql.TRAINING_TABLE),
    "index_categories": (jobs.index_categories, sql.INDEX_CATEGORIES),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def rows(values):
    return sorted((tuple(norm(v) for v in r) for r in values), key=repr)


def connect(folder):
    con = duckdb.connect()
    for t in ("crop_observations", "observation_lines", "scoring_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck(small_dir):
    return connect(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name):
    data = f"{data_root}/{folder}"
    job, text = CASES[name]
    df = job(spark, data)
    res = connect(data).execute(text)
    assert df.columns == [d[0] for d in res.description]
    assert rows(df.collect()) == rows(res.fetchall())


def test_fahrenheit_matches_reference_sql(spark, small_dir, duck):
    # stand-in input: Celsius readings taken as Fahrenheit
    raw = spark.read.parquet(f"{small_dir}/crop_observations.parquet")
    df = with_celsius(raw.select("obs_id", F.col("Temperature_Celsius").alias("Temperature")), "Temperature", "Temperature_C")
    assert rows(df.collect()) == rows(duck.execute(sql.FAHRENHEIT_TO_CELSIUS).fetchall())


def test_request_lateness_counts(spark, small_dir, duck):
    got = {r.day: r for r in modelling.request_lateness(spark, small_dir).collect()}
    want = duck.execute(
        "SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*), "
        "count(*) FILTER (WHERE epoch(received_at) - epoch(requested_at) > 3600) FROM scoring_requests GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for day, n, late in want:
        assert (got[day].n_requests, got[day].n_late) == (n, late)
        assert got[day].p50_seconds <= got[day].p99_seconds <= got[day].max_seconds
