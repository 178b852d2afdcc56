"""Derived columns as Column expressions, kept inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import present
from furrow.functions.hashing import unit_hash
from furrow.spec import Derivation, PipelineSpec, Uniform


def _append(df: DataFrame, columns: dict[str, Column], overwrite: bool) -> DataFrame:
    """Add columns at the end; with ``overwrite`` an existing column of the
    same name is dropped first, otherwise it is kept as it is."""
    names = set(df.columns)
    if overwrite:
        df = df.drop(*[n for n in columns if n in names])
        return df.select("*", *[c.alias(n) for n, c in columns.items()])
    fresh = {n: c for n, c in columns.items() if n not in names}
    return df.select("*", *[c.alias(n) for n, c in fresh.items()])


def add_constants(df: DataFrame, values: Iterable[tuple[str, float]], overwrite: bool = True) -> DataFrame:
    return _append(df, {n: F.lit(float(v)) for n, v in values}, overwrite)


def add_uniform(df: DataFrame, uniforms: Iterable[Uniform], key: str, overwrite: bool = True) -> DataFrame:
    """Placeholders ``scale * u(key, salt)``; equal keys get equal values."""
    return _append(df, {u.name: F.lit(u.scale) * unit_hash(key, u.salt) for u in uniforms}, overwrite)


def add_random_uniform(df: DataFrame, uniforms: Iterable[Uniform], overwrite: bool = True) -> DataFrame:
    """Unseeded ``rand()`` placeholders, values differ on every run."""
    return _append(df, {u.name: F.rand() * F.lit(u.scale) for u in uniforms}, overwrite)


def convert_unit(value: Column | str, divisor: float, offset: float = 0.0) -> Column:
    """``(value - offset) / divisor`` as a floating division."""
    col = F.col(value) if isinstance(value, str) else value
    if offset:
        col = col - F.lit(float(offset))
    return col.cast("double") / F.lit(float(divisor))


def fahrenheit_to_celsius(value: Column | str) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return (col.cast("double") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def with_celsius(df: DataFrame, fahrenheit: str, celsius: str) -> DataFrame:
    """Append ``celsius`` converted from the Fahrenheit column; null and NaN pass through."""
    return df.withColumn(celsius, fahrenheit_to_celsius(fahrenheit))


def deviation(value: Column | str, baseline: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    b = F.col(baseline) if isinstance(baseline, str) else baseline
    return v.cast("double") - b.cast("double")


def row_mean(columns: Sequence[str]) -> Column:
    """Mean of the columns in double arithmetic; null if any input is null."""
    total = F.col(columns[0]).cast("double")
    for c in columns[1:]:
        total = total + F.col(c).cast("double")
    return total / F.lit(float(len(columns)))


def derivation_expr(step: Derivation) -> Column:
    if step.kind == "divide":
        return convert_unit(step.inputs[0], step.factor)
    if step.kind == "subtract":
        return deviation(step.inputs[0], step.inputs[1])
    if step.kind == "mean":
        return row_mean(step.inputs)
    if step.kind == "text":
        return F.col(step.inputs[0]).cast("string")
    raise ValueError(f"not an expression step: {step.kind}")


def apply_derivations(df: DataFrame, spec: PipelineSpec, strict: bool = False) -> tuple[DataFrame, list[str]]:
    """Apply the spec's derivations in order.

    Returns the frame and the names of steps skipped because an input was
    missing (with ``strict`` a missing input raises instead).  Renames happen
    in place; new columns are appended.  Catalyst collapses the steps into one
    projection.
    """
    skipped = []
    for step in spec.derivations:
        if present(df, step.inputs) != list(step.inputs):
            if strict:
                absent = [c for c in step.inputs if c not in df.columns]
                raise ValueError(f"{step.name} needs {absent}")
            skipped.append(step.name)
            continue
        if step.kind == "rename":
            if step.name in df.columns:
                raise ValueError(f"cannot rename {step.inputs[0]} to {step.name}: {step.name} already exists")
            df = df.withColumnRenamed(step.inputs[0], step.name)
        else:
            df = df.withColumn(step.name, derivation_expr(step))
    return df, skipped


def skipped_steps(df: DataFrame, spec: PipelineSpec) -> list[tuple[str, bool, str]]:
    """For each derivation and each categorical feature input: whether it
    applies and which needed columns are missing (exact names, listed order)."""
    names = set(df.columns)
    rows = []
    for step in spec.derivations:
        absent = [c for c in step.inputs if c not in names]
        rows.append((step.name, not absent, ",".join(absent)))
    for c in spec.categoricals:
        rows.append((c, c in names, "" if c in names else c))
    return rows


__all__ = [
    "add_constants",
    "add_uniform",
    "add_random_uniform",
    "convert_unit",
    "fahrenheit_to_celsius",
    "deviation",
    "row_mean",
    "apply_derivations",
    "skipped_steps",
    "present",
]
