"""The persisted stage runner: reports, stops and restarts."""

import pytest
from pyspark.sql import functions as F

from furrow.plans import jobs, modelling
from furrow.plans.stages import LayeredRun
from furrow.session import is_complete
from furrow.spec import CROP_YIELD


def raw(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/crop_observations.parquet")


def predictions_multiset(df):
    cols = [c for c in df.columns if c != "features"]
    return sorted(
        (tuple(("nan" if v != v else round(v, 9)) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()), key=repr
    )


def test_run_reports_every_stage(spark, small_dir, scratch):
    run = LayeredRun(spark, raw(spark, small_dir), scratch, CROP_YIELD)
    reports = {r.stage: r for r in run.run()}
    n = raw(spark, small_dir).count()
    assert [s for s in reports] == ["bronze", "silver", "gold", "train", "predict"]
    assert reports["bronze"].n_rows == n and reports["bronze"].n_columns == 21
    assert reports["silver"].n_columns == 24 and reports["silver"].skipped == ""
    assert reports["gold"].n_rows == n and reports["gold"].n_columns == 10
    assert reports["predict"].n_rows == n
    assert run.complete_stages() == ["bronze", "silver", "gold", "train", "predict"]


def test_failure_stops_later_stages(spark, small_dir, scratch):
    broken = raw(spark, small_dir).drop("Yield_tons_per_hectare")
    run = LayeredRun(spark, broken, scratch, CROP_YIELD)
    reports = run.run()
    assert [r.stage for r in reports] == ["bronze"]
    assert reports[-1].skipped.startswith("FAILED: SchemaError")
    assert run.complete_stages() == []


def test_restart_equals_uninterrupted_run(spark, small_dir, scratch):
    data = raw(spark, small_dir)
    whole = LayeredRun(spark, data, f"{scratch}/whole", CROP_YIELD)
    whole.run()
    stopped = LayeredRun(spark, data, f"{scratch}/stopped", CROP_YIELD)
    stopped.run(("bronze", "silver", "gold"))
    # a stop while writing predictions leaves files without a commit marker
    (
        stopped.gold_table().limit(10).write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .parquet(stopped.paths.predictions)
    )
    assert not is_complete(spark, stopped.paths.predictions)
    assert stopped.complete_stages() == ["bronze", "silver", "gold"]
    stopped.restart("train")
    first = predictions_multiset(stopped.predictions_table())
    assert first == predictions_multiset(whole.predictions_table())
    stopped.restart("predict")
    assert predictions_multiset(stopped.predictions_table()) == first


def test_restart_refuses_missing_earlier_layers(spark, small_dir, scratch):
    run = LayeredRun(spark, raw(spark, small_dir), scratch, CROP_YIELD)
    run.run(("bronze",))
    try:
        run.restart("gold")
    except RuntimeError as exc:
        assert "silver" in str(exc)
    else:
        raise AssertionError("restart without silver should fail")


def test_silver_partitions_and_empty_region(spark, small_dir, scratch):
    run = LayeredRun(spark, raw(spark, small_dir), scratch, CROP_YIELD)
    run.run(("bronze", "silver"))
    silver = run.silver_table()
    assert silver.columns[2:4] == ["Crop", "Region"]
    assert dict(silver.dtypes)["Region"] == "string"
    assert silver.where(F.col("Region") == "").count() == 0
    assert silver.count() == raw(spark, small_dir).count()


def test_few_files_per_silver_partition(spark, small_dir, scratch):
    from furrow.session import data_files

    run = LayeredRun(spark, raw(spark, small_dir), scratch, CROP_YIELD)
    run.run(("bronze", "silver"))
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(run.paths.silver)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    counts = []
    for crop in fs.listStatus(root):
        if crop.isDirectory():
            for region in fs.listStatus(crop.getPath()):
                if region.isDirectory():
                    counts.append(len(data_files(spark, region.getPath().toString())))
    assert counts and max(counts) <= 2


def test_single_file_write_replaces_earlier_content(spark, small_dir):
    from furrow.plans import jobs, modelling

    back = jobs.write_single_file(spark, small_dir)
    assert back.count() == raw(spark, small_dir).count()
    assert back.columns == jobs.bronze_layer(spark, small_dir).columns


def test_a_rerun_stage_voids_the_later_ones(spark, small_dir, scratch):
    table = raw(spark, small_dir)
    assert len(LayeredRun(spark, table, scratch, CROP_YIELD).run()) == 5
    doubled = LayeredRun(spark, table.unionByName(table), scratch, CROP_YIELD)
    doubled.run(("bronze", "silver"))
    assert doubled.complete_stages() == ["bronze", "silver"]
    with pytest.raises(RuntimeError):
        doubled.restart("train")
    doubled.restart("gold")
    assert doubled.predictions_table().count() == 2 * table.count()


def test_layers_follow_a_folder_table_that_gains_a_file(spark, small_dir, scratch):
    table = raw(spark, small_dir)
    path = f"{scratch}/crop_observations.parquet"
    table.write.parquet(f"{path}/day=1")
    assert jobs.bronze_layer(spark, scratch).count() == table.count()
    table.write.parquet(f"{path}/day=2")
    assert jobs.bronze_layer(spark, scratch).count() == 2 * table.count()


def test_results_stay_readable_after_a_rerun(spark, small_dir):
    n = raw(spark, small_dir).count()
    for job in (jobs.bronze_layer, jobs.silver_layer, jobs.gold_layer, modelling.predict_gold):
        first = job(spark, small_dir)
        second = job(spark, small_dir)
        assert first.count() == second.count() == n
        assert set(first.inputFiles()).isdisjoint(second.inputFiles())


def test_a_failed_rerun_leaves_the_earlier_version(spark, small_dir, scratch):
    table = raw(spark, small_dir)
    LayeredRun(spark, table, scratch, CROP_YIELD).run(("bronze", "silver"))
    broken = LayeredRun(spark, table.drop("Crop"), scratch, CROP_YIELD)
    assert broken.run(("bronze",))[0].skipped.startswith("FAILED")
    assert broken.complete_stages() == ["bronze", "silver"]
    assert broken.bronze_table().count() == table.count()


def test_only_replaced_versions_are_dropped(spark, small_dir, scratch):
    run = LayeredRun(spark, raw(spark, small_dir), scratch, CROP_YIELD)
    run.run(("bronze",))
    first = run.paths.bronze
    run.run(("bronze",))
    run.drop_replaced()
    assert not is_complete(spark, first) and run.bronze_table().count() == run.raw.count()
