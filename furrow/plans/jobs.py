"""Named jobs over a data folder holding the raw tables.

Every function takes ``(spark, data_dir)``, reads the raw Parquet tables in
``data_dir`` (``crop_observations``, ``observation_lines``,
``scoring_requests``) and returns a DataFrame; jobs that persist layers
write them into a fresh run folder below the session's checkpoint
directory.  Layers built for one job are reused by later jobs of the same
session while the raw table is unchanged, so a sequence of reports does not
rebuild bronze, silver and gold each time.
"""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.columns import numeric_columns, present, rename_present
from furrow.functions.derive import (
    add_constants,
    add_uniform,
    convert_unit,
    deviation,
    row_mean,
    skipped_steps,
)
from furrow.functions.hashing import is_test_row
from furrow.operators.clean import column_means as _column_means
from furrow.operators.clean import fit_means, imputation_report as _imputation_report, impute_mean as _impute_mean
from furrow.operators.encode import (
    decode_vectors,
    dictionary_frame,
    fit_encoder,
    slot_frame,
    vector_slot_names,
)
from furrow.operators.profile import (
    describe_schema as _describe_schema,
    missing_value_profile as _missing_value_profile,
    preview,
    schema_check as _schema_check,
    table_shapes,
)
from furrow.plans.layers import bronze_layer as _bronze_layer
from furrow.plans.layers import training_table as _training_table
from furrow.plans.layers import fit_silver_means, imputed_columns
from furrow.plans.stages import STAGES, LayeredRun, layout_from_preparation
from furrow.session import data_files, new_run_root
from furrow.sources.tables import read_partitioned, read_table, write_table
from furrow.spec import CONSTANT_NUTRIENTS, CROP_YIELD, PipelineSpec

OBSERVATIONS = "crop_observations"
LINES = "observation_lines"
REQUESTS = "scoring_requests"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, OBSERVATIONS)


# ------------------------------------------------------------ layer cache

_RUNS: dict[tuple, LayeredRun] = {}
_LOCK = threading.Lock()


def _raw_signature(spark: SparkSession, path: str) -> int:
    """Changes when any file below ``path`` is added, removed or rewritten."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(jpath, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hash(tuple(sorted(found)))


def layered_run(spark: SparkSession, data_dir: str, upto: str, spec: PipelineSpec = CROP_YIELD, rewrite: bool = False) -> LayeredRun:
    """A run whose layers are complete up to ``upto``.

    Layers are reused within the session while no input file changes.  With
    ``rewrite``, the stage ``upto`` itself runs again and replaces its earlier output.
    """
    path = f"{data_dir.rstrip('/')}/{OBSERVATIONS}.parquet"
    key = (spark.sparkContext.applicationId, path, _raw_signature(spark, path), spec)
    with _LOCK:
        run = _RUNS.get(key)
        if run is None:
            run = LayeredRun(spark, spark.read.parquet(path), new_run_root(spark, "layers"), spec)
            _RUNS[key] = run
        done = run.complete_stages()
        todo = [s for s in STAGES[: STAGES.index(upto) + 1] if s not in done or (rewrite and s == upto)]
        if todo:
            reports = run.run(todo)
            failed = [r for r in reports if r.skipped.startswith("FAILED")]
            if failed:
                raise RuntimeError(f"stage {failed[0].stage} failed: {failed[0].skipped}")
    return run


def forget_layers() -> None:
    """Drop the per-session layer cache (the next job rebuilds its layers)."""
    with _LOCK:
        _RUNS.clear()


# ------------------------------------------------------- column operators


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and usable count of every numeric measure column, in one pass."""
    raw = observations(spark, data_dir)
    return _column_means(raw, numeric_columns(raw, exclude=CROP_YIELD.not_imputed))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric measure columns with null and NaN replaced by their means."""
    raw = observations(spark, data_dir)
    cols = numeric_columns(raw, exclude=CROP_YIELD.not_imputed)
    return _impute_mean(raw, fit_means(raw, cols)).select(CROP_YIELD.key, *cols)


def add_average_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    return add_constants(raw, CROP_YIELD.constants).select("obs_id", "AverageRainfall")


def add_nutrient_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    names = [u.name for u in CROP_YIELD.uniforms]
    return add_uniform(raw, CROP_YIELD.uniforms, CROP_YIELD.key).select("obs_id", *names)


def add_constant_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    return add_constants(raw, CONSTANT_NUTRIENTS).select("obs_id", *[n for n, _ in CONSTANT_NUTRIENTS])


def rainfall_mm_to_cm(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = observations(spark, data_dir)
    return raw.select("obs_id", "Rainfall_mm", convert_unit("Rainfall_mm", 10.0).alias("Rainfall_cm"))


def rainfall_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = add_constants(observations(spark, data_dir), CROP_YIELD.constants)
    return raw.select("obs_id", "Rainfall", deviation("Rainfall", "AverageRainfall").alias("Rainfall_Deviation"))


def soil_fertility_index(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = _bronze_layer(observations(spark, data_dir), CROP_YIELD)
    names = [u.name for u in CROP_YIELD.uniforms]
    return bronze.select("obs_id", row_mean(names).alias("Soil_Fertility_Index"))


def rename_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_present(observations(spark, data_dir), {"Temperature_Celsius": "Temperature_C"})


# ------------------------------------------------------------ inspection


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_shapes({name: table(spark, data_dir, name) for name in (OBSERVATIONS, LINES, REQUESTS)})


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return _describe_schema(observations(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(observations(spark, data_dir), 10, order_by=["obs_id", "recorded_at"])


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _missing_value_profile(observations(spark, data_dir))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _schema_check(observations(spark, data_dir), CROP_YIELD.expected, CROP_YIELD.required)


def skipped_steps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = _bronze_layer(observations(spark, data_dir), CROP_YIELD)
    rows = skipped_steps(bronze, CROP_YIELD)
    return spark.createDataFrame(rows, "step string, applied boolean, missing string")


def numeric_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = _bronze_layer(observations(spark, data_dir), CROP_YIELD)
    imputed = set(imputed_columns(bronze, CROP_YIELD))
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.name in imputed)
        for i, f in enumerate(bronze.schema.fields)
        if f.name in set(numeric_columns(bronze))
    ]
    return spark.createDataFrame(rows, "position int, name string, spark_type string, imputed boolean")


def present_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = layered_run(spark, data_dir, "silver").silver_table()
    cats = present(silver, CROP_YIELD.categoricals)
    nums = present(silver, CROP_YIELD.numerics)
    rows = [(i + 1, c, "categorical") for i, c in enumerate(cats)]
    rows += [(len(rows) + i + 1, c, "numeric") for i, c in enumerate(nums)]
    return spark.createDataFrame(rows, "position int, name string, kind string")


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = _bronze_layer(observations(spark, data_dir), CROP_YIELD)
    return _imputation_report(spark, fit_silver_means(bronze, CROP_YIELD))


# ---------------------------------------------------------------- layers


def bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows plus the placeholders, persisted (overwriting) and read back."""
    return layered_run(spark, data_dir, "bronze", rewrite=True).bronze_table()


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed and derived rows, persisted partitioned by crop and region, read back."""
    return layered_run(spark, data_dir, "silver", rewrite=True).silver_table()


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return layered_run(spark, data_dir, "gold", rewrite=True).gold_table()


def write_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze written twice into one folder as a single file each time; the
    second write replaces the first.  Returns the rows read back."""
    bronze = layered_run(spark, data_dir, "bronze").bronze_table()
    path = f"{new_run_root(spark, 'single')}/bronze"
    write_table(bronze, path, num_files=1)
    write_table(bronze, path, num_files=1)
    files = data_files(spark, path)
    if len(files) != 1:
        raise RuntimeError(f"expected exactly one data file in {path}, found {len(files)}")
    return read_table(spark, path)


def write_silver_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return layered_run(spark, data_dir, "silver", rewrite=True).silver_table()


def silver_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = layered_run(spark, data_dir, "silver").silver_table()
    keys = list(CROP_YIELD.partition_by)
    return silver.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def pruned_silver_read(spark: SparkSession, data_dir: str, crop: str = "Rice", region: str = "North") -> DataFrame:
    """One crop and region slice; the scan opens only that partition."""
    run = layered_run(spark, data_dir, "silver")
    silver = read_partitioned(spark, run.paths.silver, run.silver_schema())
    return silver.where((F.col("Crop") == F.lit(crop)) & (F.col("Region") == F.lit(region)))


def write_gold_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    run = layered_run(spark, data_dir, "gold")
    gold = run.gold_table()
    path = f"{new_run_root(spark, 'gold-vectors')}/gold"
    write_table(gold.select("obs_id", "features", "label"), path)
    back = read_table(spark, path)
    if vector_slot_names(back, "features") != vector_slot_names(gold, "features"):
        raise RuntimeError("slot names of the feature vector did not survive the round trip")
    return back


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = layered_run(spark, data_dir, "silver").silver_table()
    return _training_table(silver, CROP_YIELD)


# -------------------------------------------------------------- encoding


def _silver_encoder(spark: SparkSession, data_dir: str):
    silver = layered_run(spark, data_dir, "silver").silver_table()
    s = CROP_YIELD
    encoder, layout = fit_encoder(silver, present(silver, s.categoricals), present(silver, s.numerics))
    return silver, encoder, layout


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, encoder, layout = _silver_encoder(spark, data_dir)
    indexed = PipelineModel(encoder.stages[: len(layout.categoricals)]).transform(silver)
    return indexed.select("obs_id", *[f"{c}_idx" for c in layout.categoricals])


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, layout = _silver_encoder(spark, data_dir)
    return dictionary_frame(spark, layout)


def one_hot_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, encoder, layout = _silver_encoder(spark, data_dir)
    blocks = PipelineModel(encoder.stages[: len(layout.categoricals) + 1]).transform(silver)
    return blocks.select("obs_id", *[f"{c}_vec" for c in layout.categoricals])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, encoder, _ = _silver_encoder(spark, data_dir)
    return encoder.transform(silver).select("obs_id", "features")


def fit_feature_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, layout = _silver_encoder(spark, data_dir)
    return slot_frame(spark, layout)


def decode_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    run = layered_run(spark, data_dir, "gold")
    layout = layout_from_preparation(run.preparation())
    return decode_vectors(run.gold_table(), layout, ["obs_id"])


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot divided by its sample standard deviation, not centred."""
    gold = layered_run(spark, data_dir, "gold").gold_table()
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True).fit(gold)
    return scaler.transform(gold).select("obs_id", "scaled")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = layered_run(spark, data_dir, "gold").gold_table()
    s = CROP_YIELD
    return gold.select("obs_id", is_test_row(s.key, s.split_salt, s.train_fraction).alias("is_test"))
