"""The preparation recipe as data.

No operator in the package knows a column name: every job receives a
:class:`PipelineSpec`.  :data:`CROP_YIELD` is the agronomic recipe the
layered crop-yield jobs run with.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Derivation:
    """One derived column of the silver layer.

    ``kind`` is one of ``divide`` (``inputs[0] / factor``), ``rename``
    (``inputs[0]`` renamed to ``name`` in place), ``subtract``
    (``inputs[0] - inputs[1]``), ``mean`` (arithmetic mean of ``inputs``) or
    ``text`` (``inputs[0]`` as a string, so that a flag can be a category).
    A derivation applies only when all of its inputs exist, matched exactly.
    """

    name: str
    kind: str
    inputs: tuple[str, ...]
    factor: float = 1.0


@dataclass(frozen=True)
class Uniform:
    """A reproducible placeholder ``scale * u(key, salt)`` in ``[0, scale)``."""

    name: str
    scale: float
    salt: str


@dataclass(frozen=True)
class PipelineSpec:
    key: str
    target: str
    not_imputed: tuple[str, ...]
    categoricals: tuple[str, ...]
    numerics: tuple[str, ...]
    constants: tuple[tuple[str, float], ...]
    uniforms: tuple[Uniform, ...]
    derivations: tuple[Derivation, ...]
    partition_by: tuple[str, ...]
    split_salt: str = "split42"
    train_fraction: float = 0.8
    label: str = "label"
    features: str = "features"
    required: tuple[str, ...] = field(default=())
    expected: tuple[tuple[str, str], ...] = field(default=())

    @property
    def vector_columns(self) -> tuple[str, ...]:
        return tuple(f"{c}_vec" for c in self.categoricals)

    @property
    def index_columns(self) -> tuple[str, ...]:
        return tuple(f"{c}_idx" for c in self.categoricals)

    @property
    def placeholder_names(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.constants) + tuple(u.name for u in self.uniforms)


# The crop-yield recipe: a 500 mm rainfall baseline, nutrient placeholders
# for nitrogen [0,50), phosphorus [0,30) and potassium [0,40) keyed by the
# observation id with salts n, p, k, rainfall converted from mm to cm, the
# temperature column renamed, the deviation of the second gauge from the
# baseline and the soil fertility index as the mean of the three nutrients.
CROP_YIELD = PipelineSpec(
    key="obs_id",
    target="Yield_tons_per_hectare",
    not_imputed=("obs_id", "farm_id"),
    categoricals=("Crop", "Region", "SoilType"),
    numerics=("Rainfall_cm", "Temperature_C", "Rainfall_Deviation", "Soil_Fertility_Index"),
    constants=(("AverageRainfall", 500.0),),
    uniforms=(
        Uniform("Nitrogen", 50.0, "n"),
        Uniform("Phosphorus", 30.0, "p"),
        Uniform("Potassium", 40.0, "k"),
    ),
    derivations=(
        Derivation("Rainfall_cm", "divide", ("Rainfall_mm",), 10.0),
        Derivation("Temperature_C", "rename", ("Temperature_Celsius",)),
        Derivation("Rainfall_Deviation", "subtract", ("Rainfall", "AverageRainfall")),
        Derivation("Soil_Fertility_Index", "mean", ("Nitrogen", "Phosphorus", "Potassium")),
    ),
    partition_by=("Crop", "Region"),
    required=("Crop", "Region", "Yield_tons_per_hectare"),
    # the raw columns the jobs use, with the kind of type each needs
    expected=(
        ("Crop", "string"),
        ("Region", "string"),
        ("SoilType", "string"),
        ("Rainfall_mm", "numeric"),
        ("Rainfall", "numeric"),
        ("Temperature_Celsius", "numeric"),
        ("Yield_tons_per_hectare", "numeric"),
    ),
)

# The disabled variant of the bronze step: fixed nutrient values.
CONSTANT_NUTRIENTS = (("Nitrogen", 40.0), ("Phosphorus", 25.0), ("Potassium", 35.0))
