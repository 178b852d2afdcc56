"""The fitted preparation as Spark ML stages, saved with the model as one unit.

Scoring a raw row needs the bronze placeholders, the training means, the
silver derivations, the category numbering and the regressor.  Each of the
first three is a small ``Transformer`` built from column expressions, with
its fitted state in JSON params, so the whole chain is one ``PipelineModel``
that saves, loads and runs without refitting anything.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.derive import add_constants, add_uniform, apply_derivations
from furrow.operators.clean import ColumnMean, impute_mean
from furrow.spec import Derivation, PipelineSpec, Uniform


class PlaceholderColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the constant and keyed-uniform placeholder columns of bronze."""

    key = Param(Params._dummy(), "key", "column whose value keys the uniforms", TypeConverters.toString)
    constants = Param(Params._dummy(), "constants", "JSON list of [name, value]", TypeConverters.toString)
    uniforms = Param(Params._dummy(), "uniforms", "JSON list of [name, scale, salt]", TypeConverters.toString)

    @keyword_only
    def __init__(self, key=None, constants=None, uniforms=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def from_spec(cls, spec: PipelineSpec) -> PlaceholderColumns:
        return cls(
            key=spec.key,
            constants=json.dumps([[n, v] for n, v in spec.constants]),
            uniforms=json.dumps([[u.name, u.scale, u.salt] for u in spec.uniforms]),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        consts = [(n, float(v)) for n, v in json.loads(self.getOrDefault(self.constants))]
        unis = [Uniform(n, float(s), salt) for n, s, salt in json.loads(self.getOrDefault(self.uniforms))]
        out = add_constants(df, consts, overwrite=True)
        return add_uniform(out, unis, self.getOrDefault(self.key), overwrite=True)


class MeanFill(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces null and NaN by fitted means (truncated for integer columns)."""

    fills = Param(Params._dummy(), "fills", "JSON map column -> [dtype, n, mean, n_missing]", TypeConverters.toString)

    @keyword_only
    def __init__(self, fills=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def from_means(cls, means: dict[str, ColumnMean]) -> MeanFill:
        return cls(fills=json.dumps({c: [m.dtype, m.n, m.mean, m.n_missing] for c, m in means.items()}))

    def means(self) -> dict[str, ColumnMean]:
        data = json.loads(self.getOrDefault(self.fills))
        return {c: ColumnMean(c, d, n, mean, miss) for c, (d, n, mean, miss) in data.items()}

    def _transform(self, df: DataFrame) -> DataFrame:
        names = set(df.columns)
        means = {c: m for c, m in self.means().items() if c in names}
        missing = [c for c in self.means() if c not in names]
        out = impute_mean(df, means)
        # a column the input lacks is filled entirely with its training mean
        for c in missing:
            m = self.means()[c]
            if m.fill_value is not None:
                out = out.withColumn(c, F.lit(m.fill_value).cast(m.dtype))
        return out


class Derivations(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the silver derivations (unit conversion, renames, deviations, means)."""

    steps = Param(Params._dummy(), "steps", "JSON list of [name, kind, inputs, factor]", TypeConverters.toString)

    @keyword_only
    def __init__(self, steps=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def from_spec(cls, spec: PipelineSpec) -> Derivations:
        return cls(steps=json.dumps([[d.name, d.kind, list(d.inputs), d.factor] for d in spec.derivations]))

    def _transform(self, df: DataFrame) -> DataFrame:
        steps = tuple(Derivation(n, k, tuple(i), float(f)) for n, k, i, f in json.loads(self.getOrDefault(self.steps)))
        shim = PipelineSpec(
            key="", target="", not_imputed=(), categoricals=(), numerics=(), constants=(), uniforms=(),
            derivations=steps, partition_by=(),
        )
        out, _ = apply_derivations(df, shim)
        return out


def scoring_unit(spec: PipelineSpec, means: dict[str, ColumnMean], encoder: PipelineModel, model: PipelineModel) -> PipelineModel:
    """Raw rows in, prediction out: one unit from the fitted parts in memory."""
    head = [PlaceholderColumns.from_spec(spec), MeanFill.from_means(means), Derivations.from_spec(spec)]
    return PipelineModel([*head, *encoder.stages, *model.stages])


def score_raw(unit: PipelineModel, df: DataFrame, key: str | None = None) -> DataFrame:
    """Score raw rows; ``key`` names the column that keys the placeholders
    when it is not the training key (for example a request id)."""
    if key is not None:
        first = unit.stages[0]
        if isinstance(first, PlaceholderColumns):
            return unit.transform(df, {first.key: key})
    return unit.transform(df)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted unit or model, replacing an earlier save at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved unit or model; nothing is refitted."""
    return PipelineModel.load(path)
