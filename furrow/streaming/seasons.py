"""Mean yields per season that stay right while reports stream in.

A correction replaces an earlier report, even one that counted in another group, so every
batch keeps the latest report of each observation that it names.  The next batches look up
there what their observations last contributed, take it back and add the new contribution.
Sums are decimals, so what was added comes off exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from furrow.session import latest_version
from furrow.sources.tables import read_table, write_table

GROUP = ["year", "Crop", "Region"]


def _reports(observations: DataFrame, key: str, target: str) -> DataFrame:
    """What the running figures need of each report; a missing yield is null.

    ``clashes`` marks an observation with different reports of the same time.
    """
    names = sorted(observations.columns)
    return observations.select(
        F.col(key).alias("key"),
        F.unix_micros("recorded_at").alias("at"),
        F.lit(False).alias("clashes"),
        F.xxhash64(*names).alias("fingerprint"),
        F.year(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("harvested_at").cast("timestamp_ntz"))).alias("year"),
        "Crop",
        "Region",
        F.when(~F.isnan(target), F.col(target)).cast("double").alias("yield"),
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest report of each observation, marked if others of that time differ from it."""
    fields = [c for c in reports.columns if c != "key"]
    latest = reports.repartition("key").groupBy("key").agg(
        F.max(F.struct(*fields)).alias("latest"),
        # Among equal times, the complement is greatest for the least fingerprint.
        F.max(F.struct("at", F.bitwise_not("fingerprint").alias("least"))).alias("other"),
    )
    clashes = F.col("latest.clashes") | (F.col("latest.fingerprint") != F.bitwise_not("other.least"))
    return latest.select("key", *(clashes.alias(c) if c == "clashes" else f"latest.{c}" for c in fields))


def _contributions(reports: DataFrame, sign: int) -> DataFrame:
    """What latest reports add to the figures of their groups, or take from them."""
    counting = reports.where(~F.col("clashes") & F.col("yield").isNotNull())
    total = F.col("yield").cast("decimal(38,12)") * F.lit(sign).cast("decimal(1,0)")
    return counting.select(*GROUP, F.lit(sign).cast("long").alias("n"), total.cast("decimal(38,12)").alias("total"))


def stream_season_yields(
    observations: DataFrame, key: str, target: str, seasons_path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep a table of yields per year, crop and region current after every batch.

    ``observations`` is a streaming frame.  Every batch writes a new version of the table,
    numbered like the batch, from the version before it: a batch that is repeated after a
    stop writes the same version again.  :func:`season_yields` reads the latest one.  The
    reports that later batches may take back are kept below ``checkpoint``.
    """
    arriving, kept = _reports(observations, key, target), f"{checkpoint.rstrip('/')}/reports"
    schema = StructType([*arriving.schema, StructField("version", IntegerType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_id + 1
        write_table(latest_reports(batch), f"{kept}/version={version}")
        reports = read_table(spark, kept, schema)
        new = reports.where(F.col("version") == version).drop("version")
        parts = _contributions(new, 1)
        if batch_id:
            named = new.select(F.col("key").alias("named"))
            before = reports.where(F.col("version") < version).drop("version")
            before = latest_reports(before.join(named, F.col("key").eqNullSafe(F.col("named")), "left_semi"))
            parts = _contributions(before, -1).unionByName(_contributions(latest_reports(before.unionByName(new)), 1))
        earlier = latest_version(spark, seasons_path, before=version)
        if earlier:
            parts = parts.unionByName(read_table(spark, f"{seasons_path}/{earlier}"))
        seasons = parts.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,12)").alias("total"))
        write_table(seasons.where("n > 0"), f"{seasons_path}/{version}")

    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def season_yields(spark: SparkSession, seasons_path: str) -> DataFrame:
    """The current figures: ``year, Crop, Region, n, mean_yield``."""
    version = latest_version(spark, seasons_path)
    if not version:
        return spark.createDataFrame([], "year int, Crop string, Region string, n bigint, mean_yield double")
    return read_table(spark, f"{seasons_path}/{version}").select(*GROUP, "n", (F.col("total").cast("double") / F.col("n")).alias("mean_yield"))
