"""Streams over files: results equal the batch jobs; restarts neither lose nor repeat."""

from pyspark.sql import functions as F

from furrow.plans.layers import bronze_layer


def multiset(df):
    return sorted((
        tuple(("nan" if v != v else round(v, 9)) if isinstance(v, float) else v for v in r)
        for r in df.select(*sorted(df.columns)).collect()
    ), key=repr)


def test_landed_csv_stream_equals_batch(spark, small_dir, scratch):
    from furrow.plans.modelling import csv_landing_load, landed_stream_valid

    lines = spark.read.parquet(f"{small_dir}/observation_lines.parquet")
    landing = f"{scratch}/landing"
    (
        lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line").write.partitionBy("file_name").text(landing)
    )
    streamed = landed_stream_valid(spark, landing)
    batch = csv_landing_load(spark, small_dir)
    assert multiset(streamed) == multiset(batch)
    assert streamed.where(F.col("notes").contains("\n")).count() == batch.where(F.col("notes").contains("\n")).count()


def test_landed_csv_stream_over_many_splits(spark, small_dir, scratch):
    from furrow.plans.modelling import csv_landing_load, landed_stream_valid

    lines = spark.read.parquet(f"{small_dir}/observation_lines.parquet")
    landing = f"{scratch}/landing"
    (
        lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line").write.partitionBy("file_name").text(landing)
    )
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        streamed = landed_stream_valid(spark, landing)
        rows = multiset(streamed)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == multiset(csv_landing_load(spark, small_dir))
