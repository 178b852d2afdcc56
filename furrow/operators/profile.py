"""Inspection: shapes, schemas, previews, missing-value profiles, schema checks.

Row counts and profiles are single aggregates; schema reports read only the
table's footer.  Previews use a top-k (``orderBy(...).limit(n)``), which Spark
runs as a per-task top-n followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from furrow.functions.columns import is_floating, is_numeric

SHAPE_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("n_rows", LongType(), False),
        StructField("n_columns", IntegerType(), False),
    ]
)


def shape(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, its row count and its number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"),
        F.col("n_rows").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = [shape(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


SCHEMA_ROWS = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("name", StringType(), False),
        StructField("spark_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def describe_schema(df: DataFrame) -> DataFrame:
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, SCHEMA_ROWS)


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` the result is stable."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


PROFILE_SCHEMA = "column_name string, n_rows bigint, n_null bigint, n_nan bigint, n_blank bigint"

# Unicode white space, as the Unicode White_Space property defines it.
BLANK_PATTERN = r"(?U)^\s*$"


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaN (floating columns) and blank strings, in one pass."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"null{i}"))
        if is_floating(f.dataType):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"nan{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nan{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count(F.when(c.rlike(BLANK_PATTERN), 1)).alias(f"blank{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"blank{i}"))
    wide = df.agg(*aggs)
    entries = ", ".join(
        f"'{_sql_text(f.name)}', n_rows, null{i}, nan{i}, blank{i}" for i, f in enumerate(df.schema.fields)
    )
    long = wide.selectExpr(
        f"stack({len(df.columns)}, {entries}) as (column_name, n_rows, n_null, n_nan, n_blank)"
    )
    return long.select(
        F.col("column_name").cast("string"),
        *[F.col(c).cast("bigint") for c in ("n_rows", "n_null", "n_nan", "n_blank")],
    )


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


CHECK_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("required", BooleanType(), False),
        StructField("present", BooleanType(), False),
        StructField("spark_type", StringType(), True),
        StructField("ok", BooleanType(), False),
    ]
)


def schema_check(df: DataFrame, expected: Sequence[tuple[str, str]], required: Sequence[str]) -> DataFrame:
    """One row per expected ``(name, kind)``, kind being ``string`` or ``numeric``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, kind in expected:
        dtype = types.get(name)
        is_present = dtype is not None
        if kind == "numeric":
            kind_ok = is_present and is_numeric(dtype)
        else:
            kind_ok = is_present and isinstance(dtype, StringType)
        req = name in required
        ok = kind_ok if is_present else not req
        rows.append((name, req, is_present, dtype.simpleString() if is_present else None, ok))
    return df.sparkSession.createDataFrame(rows, CHECK_SCHEMA)


class SchemaError(ValueError):
    """A required input column is missing or has an unusable type."""


def require_schema(df: DataFrame, expected: Sequence[tuple[str, str]], required: Sequence[str]) -> None:
    """Raise before anything is written when a required column fails the check."""
    types = {f.name: f.dataType for f in df.schema.fields}
    bad = []
    for name, kind in expected:
        if name not in required:
            continue
        dtype = types.get(name)
        if dtype is None:
            bad.append(f"{name} is missing")
        elif kind == "numeric" and not is_numeric(dtype):
            bad.append(f"{name} is {dtype.simpleString()}, not numeric")
        elif kind == "string" and not isinstance(dtype, StringType):
            bad.append(f"{name} is {dtype.simpleString()}, not string")
    if bad:
        raise SchemaError("; ".join(bad))
