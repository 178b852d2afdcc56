"""Plan shapes: pushed filters, no Python in the hot path, one pass per fit."""

from pyspark.sql import functions as F

from furrow.operators.clean import fit_means
from furrow.plans import jobs, modelling


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pruned_read_touches_one_partition(spark, small_dir):
    df = jobs.pruned_silver_read(spark, small_dir)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(Crop" in text and "(Crop#" in text and "= Rice)" in text
    assert "= North)" in text
    assert all(r.Crop == "Rice" and r.Region == "North" for r in df.collect())


def test_no_python_udf_when_scoring(spark, small_dir):
    run = jobs.layered_run(spark, small_dir, "train")
    for df in (run.gold_table(), modelling.score_rows(spark, small_dir), modelling.prediction_contributions(spark, small_dir)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def _jobs_for_means(spark, n_columns, group):
    df = spark.range(1000).select(*[(F.col("id") * i).cast("double").alias(f"c{i}") for i in range(n_columns)])
    spark.sparkContext.setJobGroup(group, "means")
    try:
        fit_means(df, df.columns)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_means_jobs_do_not_grow_with_columns(spark):
    few = _jobs_for_means(spark, 2, "furrow-means-2")
    many = _jobs_for_means(spark, 12, "furrow-means-12")
    assert few == many <= 2


def test_column_pruning_reaches_the_scan(spark, small_dir):
    text = plan_text(jobs.rainfall_mm_to_cm(spark, small_dir))
    assert "ReadSchema: struct<obs_id:bigint,Rainfall_mm:double>" in text
