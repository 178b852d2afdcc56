"""Category numbering, one-hot blocks, assembly and the slot layout.

The numbering of every categorical column is fitted by **one** aggregate:
the columns are stacked into ``(column_name, level)`` pairs and counted with
partial aggregation, so a hot level is pre-aggregated in every task and only
one row per distinct level is shuffled.  Those rows are the model state (as
in ``StringIndexer.fit``); they become a ``StringIndexerModel`` with one extra
index ``k`` for null and unseen values, a ``OneHotEncoderModel`` of width
``k`` (the extra bucket is dropped, so null and unseen values are all zeros)
and a ``VectorAssembler`` that appends the unscaled numerics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per ``(column_name, level)``; null is its own level."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns]
    )
    return (
        df.select(F.explode(pairs).alias("p"))
        .select("p.column_name", "p.level")
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


@dataclass
class FeatureLayout:
    """Which slot of the feature vector holds what."""

    categoricals: list[str]
    levels: dict[str, list[str]]
    numerics: list[str]
    counts: dict[str, dict[str | None, int]] = field(default_factory=dict)

    def slots(self) -> list[tuple[int, str, str | None, str]]:
        out = []
        for c in self.categoricals:
            for lv in self.levels[c]:
                out.append((len(out), c, lv, "one_hot"))
        for c in self.numerics:
            out.append((len(out), c, None, "numeric"))
        return out

    @property
    def width(self) -> int:
        return sum(len(self.levels[c]) for c in self.categoricals) + len(self.numerics)

    def blocks(self) -> dict[str, list[int]]:
        out, start = {}, 0
        for c in self.categoricals:
            k = len(self.levels[c])
            out[c] = list(range(start, start + k))
            start += k
        return out

    def slot_names(self) -> list[str]:
        """``column=level`` for one-hot slots, the column name for numerics."""
        return [f"{src}={lv}" if kind == "one_hot" else src for _, src, lv, kind in self.slots()]

    def to_json(self) -> dict:
        return {"categoricals": self.categoricals, "levels": self.levels, "numerics": self.numerics}

    @classmethod
    def from_json(cls, data: dict) -> FeatureLayout:
        return cls(list(data["categoricals"]), {k: list(v) for k, v in data["levels"].items()}, list(data["numerics"]))


def fit_levels(df: DataFrame, columns: Sequence[str]) -> tuple[dict[str, list[str]], dict[str, dict]]:
    """Levels per column by descending row count, ties by ascending code point.

    Null and empty text are not levels; both map to the unknown bucket.
    """
    rows = category_counts(df, columns).collect()
    counts: dict[str, dict] = {c: {} for c in columns}
    for r in rows:
        counts[r["column_name"]][r["level"]] = int(r["n_rows"])
    levels = {}
    for c in columns:
        # empty text counts as missing: it lands in the unknown bucket
        present = [(lv, n) for lv, n in counts[c].items() if lv is not None and lv != ""]
        present.sort(key=lambda t: (-t[1], t[0]))
        levels[c] = [lv for lv, _ in present]
    return levels, counts


DICTIONARY_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("level", StringType(), True),
        StructField("idx", IntegerType(), False),
        StructField("n_rows", LongType(), False),
    ]
)


def dictionary_frame(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    """The fitted numbering as rows, with the unknown bucket (level null, idx k)."""
    rows = []
    for c in layout.categoricals:
        for i, lv in enumerate(layout.levels[c]):
            rows.append((c, lv, i, layout.counts[c][lv]))
        unknown = layout.counts[c].get(None, 0) + layout.counts[c].get("", 0)
        rows.append((c, None, len(layout.levels[c]), unknown))
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


SLOT_SCHEMA = StructType(
    [
        StructField("slot", IntegerType(), False),
        StructField("source_column", StringType(), False),
        StructField("level", StringType(), True),
        StructField("kind", StringType(), False),
    ]
)


def slot_frame(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    return spark.createDataFrame(layout.slots(), SLOT_SCHEMA)


def build_encoder(
    df: DataFrame, layout: FeatureLayout, features: str = "features", numerics: Sequence[str] | None = None
) -> PipelineModel:
    """Indexer, one-hot encoder and assembler for a fitted layout.

    Fitting the one-hot encoder reads only the indexer's column metadata.
    """
    # a column without any level has a block of width zero and no stages
    cats = [c for c in layout.categoricals if layout.levels[c]]
    idx = [f"{c}_idx" for c in cats]
    vec = [f"{c}_vec" for c in cats]
    stages = []
    inputs = list(numerics if numerics is not None else layout.numerics)
    if cats:
        # one single-column model per categorical: the multi-column factory
        # pads ragged label arrays with nulls
        indexers = [
            StringIndexerModel.from_labels(layout.levels[c], inputCol=c, outputCol=i, handleInvalid="keep")
            for c, i in zip(cats, idx)
        ]
        indexed = PipelineModel(indexers).transform(df.limit(0))
        one_hot = OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True).fit(indexed)
        stages += indexers + [one_hot]
    assembler = VectorAssembler(inputCols=vec + inputs, outputCol=features, handleInvalid="error")
    stages.append(assembler)
    return PipelineModel(stages)


def fit_encoder(
    df: DataFrame, categoricals: Sequence[str], numerics: Sequence[str], features: str = "features"
) -> tuple[PipelineModel, FeatureLayout]:
    levels, counts = fit_levels(df, categoricals)
    layout = FeatureLayout(list(categoricals), levels, list(numerics), counts)
    return build_encoder(df, layout, features), layout


def vector_slot_names(df: DataFrame, column: str) -> list[str]:
    """Slot names stored in a vector column's ``ml_attr`` metadata."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    names: dict[int, str] = {}
    for group in meta.get("attrs", {}).values():
        for a in group:
            names[int(a["idx"])] = a.get("name", "")
    return [names.get(i, "") for i in range(int(meta.get("num_attrs", len(names))))]


def _literal_array(values: Sequence, dtype: str) -> Column:
    return F.array(*[F.lit(v).cast(dtype) for v in values])


def decode_vectors(df: DataFrame, layout: FeatureLayout, keys: Sequence[str], features: str = "features") -> DataFrame:
    """One row per row and non-zero slot: keys, ``slot``, ``source_column``, ``level``, ``value``.

    The layout travels as literal arrays inside the projection, so no join is
    needed and the work stays a narrow, codegen-friendly explode.
    """
    slots = layout.slots()
    sources = _literal_array([s[1] for s in slots], "string")
    levels = _literal_array([s[2] for s in slots], "string")
    exploded = df.select(*keys, F.posexplode(vector_to_array(F.col(features))).alias("slot", "value"))
    nonzero = exploded.where(F.col("value") != 0)
    return nonzero.select(
        *keys,
        F.col("slot").cast("int").alias("slot"),
        F.element_at(sources, F.col("slot") + 1).alias("source_column"),
        F.element_at(levels, F.col("slot") + 1).alias("level"),
        F.col("value"),
    )
