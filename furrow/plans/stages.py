"""Run the layered jobs in one session, persisting every layer.

Layout of a run folder, where every run of a stage writes a new version::

    bronze/<version>        Parquet, unpartitioned
    silver/<version>        Parquet, partitioned by the spec's partition columns
    means/<version>         the fitted imputation means as JSON
    gold/<version>          Parquet with the feature vector
    preparation/<version>   placeholders, means, derivations and category levels as
                            one JSON document; the stages are rebuilt from it
    model/<version>         PipelineModel with the linear regression
    metrics/<version>       the model's row counts, RMSE and R^2 on hold-out rows
    predictions/<version>   Parquet
    chain/<number>          which version of each stage counts, and what it was built from

The scoring unit (preparation followed by the model) is assembled from the
two saved models when it is loaded.

A new version counts from the moment the next ``chain`` document is complete, so a
stage that fails leaves the previous one in place, and a DataFrame read before a rerun
stays readable.  :meth:`LayeredRun.drop_replaced` deletes the versions that it replaced.

Each stage reads only the persisted output of earlier stages, so a stopped
run restarts from any stage.  Row counts come from ``df.observe`` during the
write, not from extra passes.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from furrow.functions.columns import missing
from furrow.operators.encode import FeatureLayout, build_encoder
from furrow.operators.profile import require_schema
from furrow.plans.layers import (
    bronze_layer,
    fit_silver_means,
    gold_layer,
    predict_layer,
    read_silver,
    silver_layer,
    train_layer,
    write_silver,
)
from furrow.plans.preparation import Derivations, MeanFill, PlaceholderColumns, load_model, save_model
from furrow.session import delete_folder, is_complete, latest_version, read_text, spread, write_text
from furrow.sources.tables import read_table, write_table
from furrow.spec import PipelineSpec

STAGES = ("bronze", "silver", "gold", "train", "predict")

REPORT_SCHEMA = StructType(
    [
        StructField("stage", StringType(), False),
        StructField("n_rows", LongType(), True),
        StructField("n_columns", IntegerType(), True),
        StructField("skipped", StringType(), False),
    ]
)


#: The tables and documents that each stage writes.
OUTPUTS = {
    "bronze": ("bronze",),
    "silver": ("silver", "means"),
    "gold": ("gold", "preparation"),
    "train": ("model", "metrics"),
    "predict": ("predictions",),
}
_STAGE_OF = {name: stage for stage, names in OUTPUTS.items() for name in names}


@dataclass
class RunFolder:
    """Paths of a run's outputs, in the version of their stage that ``versions`` names."""

    root: str
    versions: dict[str, str] = field(default_factory=dict)

    def __getattr__(self, name: str) -> str:
        if name in _STAGE_OF:
            return f"{self.root.rstrip('/')}/{name}/{self.versions.get(_STAGE_OF[name], 'unfinished')}"
        raise AttributeError(name)

    def done(self, spark: SparkSession, stage: str) -> bool:
        """Whether ``stage`` committed its output."""
        if stage == "train":
            return is_complete(spark, f"{self.model}/metadata")
        if stage == "gold":
            return is_complete(spark, self.gold) and is_complete(spark, self.preparation)
        if stage == "silver":
            return is_complete(spark, self.silver) and is_complete(spark, self.means)
        return is_complete(spark, {"bronze": self.bronze, "predict": self.predictions}[stage])


@dataclass
class StageReport:
    stage: str
    n_rows: int | None
    n_columns: int | None
    skipped: str = ""


def preparation_from_json(spark: SparkSession, text: str) -> PipelineModel:
    """Rebuild the preparation stages from their saved state; no data is read."""
    doc = json.loads(text)
    layout = FeatureLayout.from_json(doc["layout"])
    cats = [c for c in layout.categoricals if layout.levels[c]]
    empty = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in cats]))
    encoder = build_encoder(empty, layout, doc["features"])
    head = [
        PlaceholderColumns(key=doc["key"], constants=doc["constants"], uniforms=doc["uniforms"]),
        MeanFill(fills=doc["fills"]),
        Derivations(steps=doc["derivations"]),
    ]
    return PipelineModel(head + list(encoder.stages))


def layout_from_preparation(prep: PipelineModel) -> FeatureLayout:
    cats, levels = [], {}
    numerics: list[str] = []
    for s in prep.stages:
        if isinstance(s, StringIndexerModel):
            if s.isSet(s.inputCols):
                found = list(s.getInputCols())
                levels.update({c: list(lv) for c, lv in zip(found, s.labelsArray)})
            else:
                found = [s.getInputCol()]
                levels[found[0]] = list(s.labelsArray[0])
            cats.extend(found)
        if isinstance(s, VectorAssembler):
            vecs = {f"{c}_vec" for c in cats}
            numerics = [c for c in s.getInputCols() if c not in vecs]
    return FeatureLayout(cats, levels, numerics)


def _observed_write(df: DataFrame, name: str, writer) -> int:
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer(observed)
    return int(obs.get["n"])


@dataclass
class LayeredRun:
    """One run of the layered jobs over a raw table, persisted under ``root``.

    ``spread_raw=False`` is for a raw frame that comes from a join or aggregate: counting its
    partitions would run it once more.
    """

    spark: SparkSession
    raw: DataFrame
    root: str
    spec: PipelineSpec
    reports: list[StageReport] = field(default_factory=list)
    spread_raw: bool = True

    def __post_init__(self):
        self.paths = RunFolder(self.root)
        self.paths.versions = {stage: version for stage, (version, _) in self.chain().items()}
        self.replaced: list[str] = []
        self._written: set[str] = set()

    # ------------------------------------------------------------- stages
    def bronze(self) -> StageReport:
        require_schema(self.raw, self.spec.expected, self.spec.required)
        df = bronze_layer(spread(self.raw) if self.spread_raw else self.raw, self.spec)
        n = _observed_write(df, "bronze", lambda d: write_table(d, self.paths.bronze))
        return StageReport("bronze", n, len(df.columns))

    def bronze_table(self) -> DataFrame:
        return read_table(self.spark, self.paths.bronze)

    def silver_frame(self) -> tuple[DataFrame, list[str], dict]:
        bronze = self.bronze_table()
        means = fit_silver_means(bronze, self.spec)
        silver, skipped = silver_layer(bronze, self.spec, means)
        return silver, skipped, means

    def silver(self) -> StageReport:
        silver, skipped, means = self.silver_frame()
        write_text(self.spark, self.paths.means, MeanFill.from_means(means).getOrDefault("fills"))
        n = _observed_write(silver, "silver", lambda d: write_silver(d, self.paths.silver, self.spec))
        return StageReport("silver", n, len(silver.columns), ",".join(skipped))

    def silver_schema(self) -> StructType:
        bronze = self.bronze_table()
        silver, _ = silver_layer(bronze, self.spec, {})
        return silver.schema

    def silver_table(self) -> DataFrame:
        return read_silver(self.spark, self.paths.silver, self.silver_schema())

    def gold(self) -> StageReport:
        silver = self.silver_table()
        gold, fitted = gold_layer(silver, self.spec)
        n = _observed_write(gold, "gold", lambda d: write_table(d, self.paths.gold))
        placeholders = PlaceholderColumns.from_spec(self.spec)
        document = {
            "key": placeholders.getOrDefault("key"),
            "constants": placeholders.getOrDefault("constants"),
            "uniforms": placeholders.getOrDefault("uniforms"),
            "fills": read_text(self.spark, self.paths.means),
            "derivations": Derivations.from_spec(self.spec).getOrDefault("steps"),
            "layout": fitted.layout.to_json(),
            "features": self.spec.features,
        }
        write_text(self.spark, self.paths.preparation, json.dumps(document))
        skipped = missing(silver, list(self.spec.categoricals) + list(self.spec.numerics))
        return StageReport("gold", n, len(gold.columns), ",".join(skipped))

    def gold_table(self) -> DataFrame:
        return read_table(self.spark, self.paths.gold)

    def preparation(self) -> PipelineModel:
        """Placeholders, means, derivations and encoder, rebuilt from their saved state."""
        return preparation_from_json(self.spark, read_text(self.spark, self.paths.preparation))

    def train(self) -> tuple[StageReport, DataFrame]:
        layout = layout_from_preparation(self.preparation())
        result = train_layer(self.gold_table(), layout, self.spec)
        write_table(result.metrics, self.paths.metrics)
        save_model(result.fit.model, self.paths.model)
        return StageReport("train", result.fit.n_train, layout.width), self.metrics_table()

    def metrics_table(self) -> DataFrame:
        """``n_train, n_test, rmse, r2`` of the saved model."""
        return read_table(self.spark, self.paths.metrics)

    def model(self) -> PipelineModel:
        return load_model(self.paths.model)

    def unit(self) -> PipelineModel:
        """Raw rows in, prediction out: the saved preparation and model together."""
        return PipelineModel(list(self.preparation().stages) + list(self.model().stages))

    def predict(self) -> StageReport:
        preds = predict_layer(self.model(), self.gold_table())
        n = _observed_write(preds, "predictions", lambda d: write_table(d, self.paths.predictions))
        return StageReport("predict", n, len(preds.columns))

    def predictions_table(self) -> DataFrame:
        return read_table(self.spark, self.paths.predictions)

    # ------------------------------------------------------------ running
    def chain(self) -> dict[str, list[str]]:
        """For each finished stage, its version and the version it was built from."""
        folder = f"{self.root.rstrip('/')}/chain"
        latest = latest_version(self.spark, folder)
        return json.loads(read_text(self.spark, f"{folder}/{latest}")) if latest else {}

    def _run_stage(self, stage: str) -> StageReport:
        """Run a stage into a new version and let it count once it is complete.

        Later stages then no longer match: their outputs stem from another version.
        """
        before, version = self.paths.versions.get(stage), uuid.uuid4().hex
        self.paths.versions[stage] = version
        try:
            report = self.train()[0] if stage == "train" else getattr(self, stage)()
            chain, earlier = self.chain(), STAGES[: STAGES.index(stage)]
            chain[stage] = [version, chain[earlier[-1]][0] if earlier and earlier[-1] in chain else ""]
            folder = f"{self.root.rstrip('/')}/chain"
            write_text(self.spark, f"{folder}/{latest_version(self.spark, folder) + 1}", json.dumps(chain))
        except Exception:
            self.paths.versions.pop(stage)
            if before:
                self.paths.versions[stage] = before
            raise
        if before in self._written:
            self.replaced += [f"{self.root.rstrip('/')}/{name}/{before}" for name in OUTPUTS[stage]]
        self._written.add(version)
        return report

    def drop_replaced(self) -> None:
        """Delete the versions that this run wrote and replaced; frames read from them end."""
        while self.replaced:
            delete_folder(self.spark, self.replaced.pop())

    def run(self, stages=STAGES) -> list[StageReport]:
        """Run the named stages in order; stop at the first failure."""
        reports = []
        for stage in stages:
            try:
                report = self._run_stage(stage)
            except Exception as exc:
                reports.append(StageReport(stage, None, None, f"FAILED: {type(exc).__name__}: {exc}"))
                break
            reports.append(report)
        self.reports.extend(reports)
        return reports

    def complete_stages(self) -> list[str]:
        """Stages whose output committed and stems from the stage before as it is now."""
        done, chain, parent = [], self.chain(), ""
        for stage in STAGES:
            if stage not in chain or chain[stage][1] != parent or not self.paths.done(self.spark, stage):
                break
            done.append(stage)
            parent = chain[stage][0]
        return done

    def restart(self, start: str) -> list[StageReport]:
        """Rerun ``start`` and every later stage, reusing complete earlier layers."""
        if start not in STAGES:
            raise ValueError(f"unknown stage {start}")
        needed = STAGES[: STAGES.index(start)]
        done = self.complete_stages()
        gaps = [s for s in needed if s not in done]
        if gaps:
            raise RuntimeError(f"cannot restart at {start}: earlier layers incomplete: {gaps}")
        return self.run(STAGES[STAGES.index(start):])

    def report_frame(self, reports: list[StageReport] | None = None) -> DataFrame:
        rows = [(r.stage, r.n_rows, r.n_columns, r.skipped) for r in (reports if reports is not None else self.reports)]
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)
