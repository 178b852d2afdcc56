"""Reading and writing layer tables as Parquet.

Writes are parallel by default.  ``num_files=1`` gives exactly one data file
(one task writes it: an explicit request, not a default).  Partitioned
writes rebalance rows by the partition columns first, which AQE turns into
few files per partition while splitting a hot partition over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Headered CSV.  Without a schema the types are inferred by an extra pass."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    num_files: int | None = None,
    mode: str = "overwrite",
    max_records_per_file: int | None = None,
) -> None:
    out = df
    if num_files is not None:
        out = out.repartition(num_files)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with its known schema.

    Partition values keep their exact text and type (``'01'`` stays a string
    distinct from ``'1'``); columns come back in the schema's order rather
    than with the partition columns last.  An empty string was written as
    the default partition and reads back as null.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def inferred_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Load headered CSV files with inferred types, as a quick exploratory
    read does, and report the inferred schema as rows."""
    from furrow.operators.profile import describe_schema

    df = read_csv(spark, path, multiLine="true")
    return describe_schema(df)
