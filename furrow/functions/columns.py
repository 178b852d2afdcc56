"""Schema predicates: which columns exist and which are numeric.

Names match exactly, case included, unlike Spark's case-insensitive resolver,
so a column spelled differently is treated as absent.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, FloatType, DoubleType, NumericType


def present(df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """The candidates that exist in ``df``, in candidate order."""
    names = set(df.columns)
    return [c for c in candidates if c in names]


def missing(df: DataFrame, needed: Iterable[str]) -> list[str]:
    names = set(df.columns)
    return [c for c in needed if c not in names]


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (FloatType, DoubleType))


def is_decimal(dtype: DataType) -> bool:
    return isinstance(dtype, DecimalType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Every numeric column (integer, floating or decimal) in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def rename_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns that exist, in place; refuse to create a duplicate name."""
    names = set(df.columns)
    todo = {src: dst for src, dst in mapping.items() if src in names}
    for src, dst in todo.items():
        if dst in names and dst != src:
            raise ValueError(f"cannot rename {src} to {dst}: {dst} already exists")
    return df.withColumnsRenamed(todo) if todo else df
