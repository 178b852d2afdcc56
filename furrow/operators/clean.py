"""Column means and mean imputation.

All means come from **one** aggregate over the table, whatever the number of
columns (partial aggregation in every task, one small final merge), and only
that single row reaches the driver.  NaN counts as missing.  Floating columns
are summed as DECIMAL(38,18), which is exact and therefore independent of
the order in which partial sums meet; the rare value that does not fit falls
back to a double average computed in the same pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from furrow.functions.columns import is_decimal, is_floating

EXACT = "decimal(38,18)"


def usable(col: str, dtype: DataType) -> Column:
    """A value that is neither null nor NaN."""
    c = F.col(col)
    if is_floating(dtype):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def missing_value(col: str, dtype: DataType) -> Column:
    c = F.col(col)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


@dataclass(frozen=True)
class ColumnMean:
    name: str
    dtype: str
    n: int
    mean: float | None
    n_missing: int

    @property
    def all_missing(self) -> bool:
        return self.n == 0

    @property
    def fill_value(self) -> float | None:
        """The mean, truncated toward zero for integer columns."""
        if self.mean is None:
            return None
        if self.dtype in ("tinyint", "smallint", "int", "bigint"):
            return float(math.trunc(self.mean))
        return self.mean


def fit_means(df: DataFrame, columns: Sequence[str], exact: bool = True) -> dict[str, ColumnMean]:
    """Mean, count of usable values and count of missing values per column, in one pass.

    ``exact`` sums floating columns as DECIMAL(38,18), so the means do not
    depend on the order in which partial sums meet.  ``exact=False``, and values
    too large for that type, use Spark's double average.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        dtype = types[c]
        ok = usable(c, dtype)
        aggs.append(F.count(F.when(ok, 1)).alias(f"n{i}"))
        aggs.append(F.count(F.when(missing_value(c, dtype), 1)).alias(f"m{i}"))
        if is_floating(dtype) and exact:
            as_decimal = F.col(c).try_cast(EXACT)
            aggs.append(F.try_sum(F.when(ok, as_decimal)).alias(f"s{i}"))  # null beyond 38 digits
            aggs.append(F.count(F.when(ok & as_decimal.isNull(), 1)).alias(f"o{i}"))
            aggs.append(F.avg(F.when(ok, F.col(c))).alias(f"a{i}"))
        else:
            aggs.append(F.avg(F.when(ok, F.col(c))).alias(f"a{i}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        n = int(row[f"n{i}"])
        dtype = types[c]
        mean = None
        if n:
            if is_floating(dtype) and exact and row[f"o{i}"] == 0 and row[f"s{i}"] is not None:
                mean = float(row[f"s{i}"]) / n
            else:
                mean = float(row[f"a{i}"])
        out[c] = ColumnMean(c, dtype.simpleString(), n, mean, int(row[f"m{i}"]))
    return out


MEANS_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("n", LongType(), False),
        StructField("mean", DoubleType(), True),
    ]
)


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``n`` usable values, ``mean``."""
    spark = df.sparkSession
    fitted = fit_means(df, columns)
    return _small_frame(spark, [(m.name, m.n, m.mean) for m in fitted.values()], MEANS_SCHEMA)


def fill_expr(col: str, dtype: DataType, fill: ColumnMean) -> Column:
    """``col`` with missing values replaced by the column's fill value."""
    if fill.fill_value is None:
        return F.col(col)
    value = F.lit(fill.fill_value)
    if is_decimal(dtype):
        value = F.lit(str(fill.fill_value)).cast(dtype)
    else:
        value = value.cast(dtype)
    return F.when(missing_value(col, dtype), value).otherwise(F.col(col))


def impute_mean(df: DataFrame, means: Mapping[str, ColumnMean]) -> DataFrame:
    """Replace null and NaN by the fitted means, in one projection; present
    values never change and columns without a usable value stay as they are."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        if name in means:
            cols.append(fill_expr(name, types[name], means[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


REPORT_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("fill_value", DoubleType(), True),
        StructField("n_filled", LongType(), False),
        StructField("all_missing", BooleanType(), False),
    ]
)


def imputation_report(spark: SparkSession, means: Mapping[str, ColumnMean]) -> DataFrame:
    rows = [
        (m.name, m.fill_value, 0 if m.all_missing else m.n_missing, m.all_missing)
        for m in means.values()
    ]
    return _small_frame(spark, rows, REPORT_SCHEMA)


def _small_frame(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A frame of model-sized rows (one per column or slot), built on the driver."""
    return spark.createDataFrame(rows, schema)
