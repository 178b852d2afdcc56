"""Named jobs for training, scoring and evaluation over a data folder.

Like :mod:`furrow.plans.jobs`, each function takes ``(spark, data_dir)`` and
returns a DataFrame.  The linear model is the one the layered run trained
and saved; reports re-read it rather than refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.derive import add_random_uniform
from furrow.functions.hashing import is_test_row
from furrow.operators.clean import ColumnMean
from furrow.operators.encode import FeatureLayout, fit_encoder
from furrow.operators.regression import (
    COEFFICIENT_SCHEMA,
    coefficient_rows,
    fit_linear,
    gram_statistics,
    grouped_residuals,
    linear_predict,
    penalised_fit,
    regression_metrics,
    score,
    split_metrics,
)
from furrow.plans.jobs import REQUESTS, LINES, layered_run, observations, table
from furrow.plans.layers import bronze_layer, fit_silver_means, gold_layer, silver_layer
from furrow.plans.layers import prediction_view as _prediction_view
from furrow.plans.preparation import load_model, save_model, score_raw, scoring_unit
from furrow.plans.stages import layout_from_preparation
from furrow.session import checkpoint_dir, is_complete, new_run_root, spread
from furrow.sources.landing import parse_landed_lines, quarantined_records, record_counts, valid_records
from furrow.sources.tables import read_table, write_table
from furrow.spec import CROP_YIELD, PipelineSpec


def _test_flag(spec: PipelineSpec = CROP_YIELD) -> Column:
    return is_test_row(spec.key, spec.split_salt, spec.train_fraction)


def saved_linear_fit(run) -> tuple[list[float], float, FeatureLayout]:
    """Per-slot coefficients and intercept of the saved model."""
    fitted = run.model().stages[-1]
    return fitted.coefficients.toArray().tolist(), float(fitted.intercept), layout_from_preparation(run.preparation())


# ---------------------------------------------------------- the linear job


def train_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 80/20 split, least squares on training rows, hold-out RMSE and R^2."""
    run = layered_run(spark, data_dir, "train")
    return split_metrics(score(run.model(), run.gold_table()), _test_flag())


def predict_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return layered_run(spark, data_dir, "predict", rewrite=True).predictions_table()


def prediction_view(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = layered_run(spark, data_dir, "predict").predictions_table()
    return _prediction_view(preds, CROP_YIELD)


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = layered_run(spark, data_dir, "predict").predictions_table()
    return regression_metrics(preds)


def run_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver, gold, train and predict in one session, each persisted."""
    from furrow.plans.stages import LayeredRun

    run = LayeredRun(spark, observations(spark, data_dir), new_run_root(spark, "stages"), CROP_YIELD)
    return run.report_frame(run.run())


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    coef, intercept, layout = saved_linear_fit(layered_run(spark, data_dir, "train"))
    return spark.createDataFrame(coefficient_rows(layout, coef, intercept), COEFFICIENT_SCHEMA)


def full_rank_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved fit, whose coefficients are centred: those of a block in which every
    training row has a level sum to 0 with weights ``p(1-p)``, ``p`` being the level's share.

    Of equally good fits the least one was taken, and it can't be shortened by a shift
    between a block and the intercept, which is what centring removes.
    """
    return fit_ols(spark, data_dir)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    run = layered_run(spark, data_dir, "train")
    test = run.gold_table().where(_test_flag())
    return score(run.model(), test).select("obs_id", "label", "prediction")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(score_rows(spark, data_dir), n_name="n_test").select("n_test", "rmse")


def holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(score_rows(spark, data_dir), n_name="n_test").select("n_test", "r2")


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gold row: one row per non-zero slot (value times coefficient) and
    one intercept row; the contributions of a row sum to its prediction."""
    run = layered_run(spark, data_dir, "train")
    coef, intercept, layout = saved_linear_fit(run)
    names = F.array(*[F.lit(n) for n in layout.slot_names()])
    weights = F.array(*[F.lit(float(c)) for c in coef])
    gold = run.gold_table()
    slots = (
        gold.select("obs_id", F.posexplode(vector_to_array("features")).alias("slot", "value"))
        .where(F.col("value") != 0)
        .select(
            "obs_id",
            F.col("slot").cast("int").alias("slot"),
            F.element_at(names, F.col("slot") + 1).alias("name"),
            "value",
            (F.col("value") * F.element_at(weights, F.col("slot") + 1)).alias("contribution"),
        )
    )
    intercepts = gold.select(
        "obs_id",
        F.lit(-1).alias("slot"),
        F.lit("intercept").alias("name"),
        F.lit(1.0).alias("value"),
        F.lit(intercept).alias("contribution"),
    )
    return slots.unionByName(intercepts)


def _metric_columns(ok: Column, y: Column, p: Column, prefix: str) -> list[Column]:
    err = F.when(ok, y - p)
    return [
        F.count(err).alias(f"{prefix}_n"),
        F.sum(err * err).alias(f"{prefix}_sse"),
        F.var_pop(F.when(ok, y)).alias(f"{prefix}_var"),
    ]


def metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R^2 on the training and on the test rows, each about its own mean."""
    run = layered_run(spark, data_dir, "train")
    scored = score(run.model(), run.gold_table()).withColumn("is_test", _test_flag())
    y, p = F.col("label"), F.col("prediction")
    usable = y.isNotNull() & ~F.isnan(y) & p.isNotNull() & ~F.isnan(p)
    wide = scored.agg(
        *_metric_columns(usable & ~F.col("is_test"), y, p, "train"),
        *_metric_columns(usable & F.col("is_test"), y, p, "test"),
    )
    long = wide.selectExpr(
        "stack(2, 'train', train_n, train_sse, train_var, 'test', test_n, test_sse, test_var) as (split, n, sse, var_y)"
    )
    n = F.col("n")
    return long.select(
        "split",
        n.cast("bigint").alias("n"),
        F.when(n > 0, F.sqrt(F.col("sse") / n)).alias("rmse"),
        F.when((n > 0) & (F.col("var_y") > 0), 1.0 - F.col("sse") / (F.col("var_y") * n)).alias("r2"),
    )


def holdout_means_by_crop_region(spark: SparkSession, data_dir: str) -> DataFrame:
    run = layered_run(spark, data_dir, "train")
    test = score(run.model(), run.gold_table().where(_test_flag()))
    return test.groupBy("Crop", "Region").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("label").alias("mean_label"),
        F.avg("prediction").alias("mean_prediction"),
    )


def residuals_by_crop_region(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = layered_run(spark, data_dir, "predict").predictions_table()
    return grouped_residuals(preds, ["Crop", "Region"])


def seeded_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's seeded Bernoulli split; membership may vary with partitioning.

    The gold rows are tagged with a row id and checkpointed, so both sides
    are drawn from the same rows; rows placed on both sides are counted by
    one aggregate over the ids of the two sides.
    """
    checkpoint_dir(spark)
    gold = layered_run(spark, data_dir, "gold").gold_table()
    tagged = gold.select(F.monotonically_increasing_id().alias("row_id"), "label").checkpoint()
    train, test = tagged.randomSplit([0.8, 0.2], seed=42)
    sides = train.select("row_id", F.lit(1).alias("train"), F.lit(0).alias("test")).unionByName(
        test.select("row_id", F.lit(0).alias("train"), F.lit(1).alias("test"))
    )
    per_row = sides.groupBy("row_id").agg(F.sum("train").alias("t"), F.sum("test").alias("h"))
    return per_row.agg(
        F.sum("t").cast("bigint").alias("n_train"),
        F.sum("h").cast("bigint").alias("n_test"),
        F.count(F.when((F.col("t") > 0) & (F.col("h") > 0), 1)).cast("bigint").alias("n_both"),
    )


# ---------------------------------------------------------- penalised fits


def _penalised(spark: SparkSession, data_dir: str, lam: float, alpha: float) -> DataFrame:
    run = layered_run(spark, data_dir, "gold")
    layout = layout_from_preparation(run.preparation())
    gold = run.gold_table()
    train = gold.where(~_test_flag())
    stats = gram_statistics(train, layout.width)
    w, b = penalised_fit(stats, lam, alpha)
    test = gold.where(_test_flag()).withColumn("prediction", linear_predict("features", w.tolist(), b))
    return regression_metrics(test, n_name="n_test")


def fit_ridge(spark: SparkSession, data_dir: str, lam: float = 0.1) -> DataFrame:
    return _penalised(spark, data_dir, lam, 0.0)


def fit_lasso(spark: SparkSession, data_dir: str, lam: float = 0.1) -> DataFrame:
    return _penalised(spark, data_dir, lam, 1.0)


def fit_elastic_net(spark: SparkSession, data_dir: str, lam: float = 0.1, alpha: float = 0.5) -> DataFrame:
    return _penalised(spark, data_dir, lam, alpha)


# -------------------------------------------------------- other learners


def _holdout(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    flag = _test_flag()
    return gold.where(~flag), gold.where(flag)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = layered_run(spark, data_dir, "gold").gold_table()
    train, _ = _holdout(gold)
    model = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=50, maxDepth=8, seed=42).fit(train)
    return split_metrics(model.transform(gold), _test_flag())


def fit_gradient_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = layered_run(spark, data_dir, "gold").gold_table()
    train, _ = _holdout(gold)
    model = GBTRegressor(featuresCol="features", labelCol="label", maxIter=50, maxDepth=5, seed=42).fit(train)
    return split_metrics(model.transform(gold), _test_flag())


def classify_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify "yield above the training median" from the gold features with
    logistic regression and a decision tree; one row per classifier with
    hold-out accuracy and ROC AUC."""
    train, test = _holdout(layered_run(spark, data_dir, "gold").gold_table())
    median = train.agg(F.percentile_approx("label", 0.5, 10000).alias("m")).first()["m"]
    label = (F.col("label") > F.lit(float(median))).cast("double")
    train_c, test_c = train.withColumn("high_yield", label), test.withColumn("high_yield", label)
    learners = {
        "logistic_regression": (LogisticRegression(featuresCol="features", labelCol="high_yield"), LogisticRegressionModel),
        "decision_tree": (
            DecisionTreeClassifier(featuresCol="features", labelCol="high_yield", maxDepth=6, seed=42),
            DecisionTreeClassificationModel,
        ),
    }
    root = new_run_root(spark, "classifiers")
    out = None
    for name, (learner, model_class) in learners.items():
        fitted = learner.fit(train_c)
        # the model is kept; scoring with the loaded copy, which carries no
        # training summary, keeps the training frame out of the scoring tasks
        fitted.write().overwrite().save(f"{root}/{name}")
        scored = model_class.load(f"{root}/{name}").transform(test_c)
        auc = roc_auc(scored.select(vector_to_array("probability")[1].alias("score"), "high_yield"), "score", "high_yield")
        row = scored.agg(
            F.lit(name).alias("model"),
            F.lit(float(median)).alias("threshold"),
            F.count(F.lit(1)).cast("bigint").alias("n_test"),
            F.avg((F.col("prediction") == F.col("high_yield")).cast("double")).alias("accuracy"),
            F.lit(auc).cast("double").alias("auc"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def roc_auc(df: DataFrame, score: str, label: str, bins: int = 100000) -> float | None:
    """Area under the ROC curve from a histogram of scores in [0, 1].

    Rows are counted per score bin in one aggregate (at most ``bins + 1``
    rows reach the driver); scores tied within a bin count as ties, which
    the trapezoid rule credits by half.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins)).cast("int")
    hist = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(b.alias("bin"))
        .agg(F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg"))
        .collect()
    )
    total_pos = sum(r["pos"] for r in hist)
    total_neg = sum(r["neg"] for r in hist)
    if not total_pos or not total_neg:
        return None
    area, tp, fp = 0.0, 0.0, 0.0
    for r in sorted(hist, key=lambda r: -r["bin"]):
        area += r["neg"] * (tp + r["pos"] / 2.0)
        tp += r["pos"]
        fp += r["neg"]
    return area / (total_pos * total_neg)


def unseeded_train_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quick exploratory training run: unseeded ``rand()`` nutrients, means
    fitted on all rows (label included), Spark's seeded random split and a
    plain fit on the full, singular one-hot design.  Its figures change from
    run to run; the layered jobs are the reproducible form of the same work."""
    checkpoint_dir(spark)
    spec = CROP_YIELD
    raw = observations(spark, data_dir)
    bronze = add_random_uniform(raw, spec.uniforms).checkpoint()
    from furrow.functions.derive import add_constants

    bronze = add_constants(bronze, spec.constants)
    means = fit_silver_means(bronze, spec)
    silver, _ = silver_layer(bronze, spec, means)
    silver = silver.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in spec.partition_by})
    gold, _ = gold_layer(silver, spec)
    gold = gold.checkpoint()
    train, test = gold.randomSplit([0.8, 0.2], seed=42)
    model = LinearRegression(featuresCol="features", labelCol="label").fit(train)
    both = train.withColumn("is_test", F.lit(False)).unionByName(test.withColumn("is_test", F.lit(True)))
    return split_metrics(model.transform(both), F.col("is_test"))


def train_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of :func:`fit_without_leakage` over the observations."""
    return fit_without_leakage(spark, observations(spark, data_dir), new_run_root(spark, "no-leakage"))


@dataclass
class Prepared:
    """Labelled rows (key, ``is_test``, ``features``, ``label``) and what prepared them."""

    rows: DataFrame
    means: dict[str, ColumnMean]
    encoder: PipelineModel
    layout: FeatureLayout


def prepare_without_leakage(spark: SparkSession, raw: DataFrame, root: str, spec: PipelineSpec = CROP_YIELD) -> Prepared:
    """Split first; means and category numbering from training rows only, labelled or not;
    the label is never imputed and unlabelled rows are left out of the result."""
    staged = bronze_layer(spread(raw), spec).withColumn("is_test", _test_flag(spec))
    inputs = {c for d in spec.derivations for c in d.inputs}
    used = {spec.key, spec.target, "is_test", *spec.categoricals, *spec.numerics, *inputs}
    # every fit below makes a pass: read a written bronze, not its lineage
    write_table(staged.select(*(c for c in staged.columns if c in used)), f"{root}/bronze")
    bronze = read_table(spark, f"{root}/bronze")
    means = fit_silver_means(bronze.where(~F.col("is_test")), spec, impute_target=False)
    prepared, _ = silver_layer(bronze, spec, means)
    cats = [c for c in spec.categoricals if c in prepared.columns]
    nums = [c for c in spec.numerics if c in prepared.columns and not _always_null(means, spec, c)]
    encoder, layout = fit_encoder(prepared.where(~F.col("is_test")), cats, nums)
    y = F.col(spec.target)
    labelled = prepared.where(y.isNotNull() & ~F.isnan(y))
    rows = encoder.transform(labelled).select(spec.key, "is_test", "features", y.cast("double").alias("label"))
    return Prepared(rows, means, encoder, layout)


def _always_null(means: dict[str, ColumnMean], spec: PipelineSpec, column: str) -> bool:
    """Whether an input has no known training value to be filled with."""
    sources = next((d.inputs for d in spec.derivations if d.name == column), (column,))
    return any(c in means and means[c].fill_value is None for c in sources)


def fit_without_leakage(spark: SparkSession, raw: DataFrame, root: str, spec: PipelineSpec = CROP_YIELD) -> DataFrame:
    """Hold-out metrics of a fit on :func:`prepare_without_leakage`.

    The preparation and model are saved as ``root/unit``, which scores raw rows, and the
    metrics beside it.
    """
    ready = prepare_without_leakage(spark, raw, root, spec)
    fit = fit_linear(ready.rows.where(~F.col("is_test")), ready.layout)
    save_model(scoring_unit(spec, ready.means, ready.encoder, fit.model), f"{root}/unit")
    write_table(split_metrics(score(fit.model, ready.rows), F.col("is_test")), f"{root}/metrics")
    return read_table(spark, f"{root}/metrics")


# --------------------------------------------------------------- scoring


def _scoring_unit(spark: SparkSession, data_dir: str) -> PipelineModel:
    return layered_run(spark, data_dir, "train").unit()


def score_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored with the trained unit."""
    return scored_requests(spark, data_dir, _scoring_unit(spark, data_dir))


def score_with_leak_free_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored with the unit of the leak-free training, as it was saved."""
    root = new_run_root(spark, "no-leakage")
    fit_without_leakage(spark, observations(spark, data_dir), root)
    return scored_requests(spark, data_dir, load_model(f"{root}/unit"))


def scored_requests(spark: SparkSession, data_dir: str, unit: PipelineModel) -> DataFrame:
    """Raw requests prepared with the unit's means and numbering, then scored;
    the scored rows are written and read back."""
    requests = spread(table(spark, data_dir, REQUESTS))
    scored = score_raw(unit, requests, key="request_id").select(
        "request_id", "requested_at", "received_at", "prediction"
    )
    path = f"{new_run_root(spark, 'scored-requests')}/scored"
    write_table(scored, path)
    return read_table(spark, path)


def unseen_categories_in_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    run = layered_run(spark, data_dir, "gold")
    layout = layout_from_preparation(run.preparation())
    requests = table(spark, data_dir, REQUESTS)
    cats = [c for c in layout.categoricals if c in requests.columns]
    pairs = requests.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cats])).alias("p")
    ).select("p.column_name", "p.value")
    seen = None
    for c in cats:
        cond = (F.col("column_name") == c) & F.col("value").isin(layout.levels[c])
        seen = cond if seen is None else seen | cond
    unseen = pairs.where(F.col("value").isNotNull() & ~seen)
    return unseen.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"))


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preparation and model, save them as one unit, load it, and compare its
    scores with those of the unit that never left memory."""
    run = layered_run(spark, data_dir, "gold")
    means = fit_silver_means(run.bronze_table(), CROP_YIELD)
    _, fitted = gold_layer(run.silver_table(), CROP_YIELD)
    fit = fit_linear(run.gold_table().where(~_test_flag()), fitted.layout)
    in_memory = scoring_unit(CROP_YIELD, means, fitted.encoder, fit.model)
    path = f"{new_run_root(spark, 'unit')}/unit"
    save_model(in_memory, path)
    return score_differences(in_memory, load_model(path), observations(spark, data_dir))


def score_differences(in_memory: PipelineModel, loaded: PipelineModel, raw: DataFrame) -> DataFrame:
    """One row: ``n_rows`` of ``raw``, ``n_differ`` that the units score differently, and the
    ``width`` of the loaded unit's features.

    Both units score the same rows in one narrow plan: the raw columns ride
    along in a struct through the in-memory unit and feed the loaded one, so
    no join or shuffle is needed.
    """
    carried = raw.withColumn("_raw", F.struct(*[F.col(f"`{c}`") for c in raw.columns]))
    first = in_memory.transform(carried).select("_raw", F.col("prediction").alias("p_memory"))
    both = loaded.transform(first.select("_raw.*", "p_memory"))
    p_memory, p_loaded = F.col("p_memory"), F.col("prediction")
    tol = F.lit(1e-9) * F.greatest(F.abs(p_memory), F.abs(p_loaded), F.lit(1.0))
    differ = ~(F.abs(p_memory - p_loaded) <= tol)
    width = layout_from_preparation(PipelineModel(loaded.stages)).width
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(F.when(differ, 1)).cast("bigint").alias("n_differ"),
    ).select("n_rows", "n_differ", F.lit(width).cast("int").alias("width"))


# ------------------------------------------------------------ landed CSV


_PARSED: dict[tuple, str] = {}


def _parsed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed line once and persist the result with its reasons.

    The persisted parse is reused by later jobs of the session while the
    landed-lines table is unchanged.
    """
    from furrow.plans.jobs import _raw_signature

    source = f"{data_dir.rstrip('/')}/{LINES}.parquet"
    key = (spark.sparkContext.applicationId, source, _raw_signature(spark, source))
    root = _PARSED.get(key)
    if root is None or not is_complete(spark, f"{root}/quarantine"):
        parsed = parse_landed_lines(spread(table(spark, data_dir, LINES)))
        root = new_run_root(spark, "landing")
        write_table(parsed, f"{root}/parsed")
        write_table(quarantined_records(read_table(spark, f"{root}/parsed")), f"{root}/quarantine")
        _PARSED[key] = root
    return read_table(spark, f"{root}/parsed")


def csv_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_records(_parsed_landing(spark, data_dir))


def csv_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many landed records were valid and how many went to quarantine."""
    return record_counts(_parsed_landing(spark, data_dir)).select(
        F.col("n_valid").cast("bigint"), F.col("n_quarantined").cast("bigint")
    )


def csv_landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_records(_parsed_landing(spark, data_dir))


def landed_csv_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed records scored with the preparation and model fitted on the observations."""
    unit = _scoring_unit(spark, data_dir)
    valid = valid_records(_parsed_landing(spark, data_dir)).drop("Yield_tons_per_hectare")
    return score_raw(unit, valid).select("file_name", "line_no", "obs_id", "prediction")


# ------------------------------------------------------- arbitrary inputs


def train_from_raw(spark: SparkSession, raw: DataFrame, spec: PipelineSpec = CROP_YIELD) -> DataFrame:
    """Run bronze, silver, gold and train over any raw frame in a fresh run
    folder and report ``n_train, n_test, rmse, r2`` of the hold-out split."""
    from furrow.plans.stages import LayeredRun

    run = LayeredRun(spark, raw, new_run_root(spark, "raw-train"), spec)
    reports = run.run(("bronze", "silver", "gold", "train"))
    failed = [r for r in reports if r.skipped.startswith("FAILED")]
    if failed:
        raise RuntimeError(f"stage {failed[0].stage} failed: {failed[0].skipped}")
    return split_metrics(score(run.model(), run.gold_table()), _test_flag(spec))


def landed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid landed records as raw observations.

    Records without an ``obs_id``, which the layers need as their key, are written to a
    quarantine with their reason.
    """
    valid = valid_records(_parsed_landing(spark, data_dir))
    nameless = valid.where(F.col(CROP_YIELD.key).isNull()).withColumn("reason", F.lit(f"missing {CROP_YIELD.key}"))
    write_table(nameless, f"{new_run_root(spark, 'landing')}/quarantine")
    return valid.where(F.col(CROP_YIELD.key).isNotNull()).drop("file_name", "line_no")


def train_from_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layered run with the valid landed CSV records as its raw table."""
    return train_from_raw(spark, landed_observations(spark, data_dir))


def restart_from(spark: SparkSession, raw: DataFrame, root: str, start: str, spec: PipelineSpec = CROP_YIELD) -> DataFrame:
    """Resume a stopped run persisted under ``root`` at ``start``; returns the predictions."""
    from furrow.plans.stages import LayeredRun

    run = LayeredRun(spark, raw, root, spec)
    reports = run.restart(start)
    failed = [r for r in reports if r.skipped.startswith("FAILED")]
    if failed:
        raise RuntimeError(f"stage {failed[0].stage} failed: {failed[0].skipped}")
    return run.predictions_table()


# -------------------------------------------------------------- streaming


def stream_landing_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw observations read as a stream and appended to a bronze table."""
    from furrow.streaming.jobs import stream_to_bronze

    source = single_file_glob(f"{data_dir.rstrip('/')}/{OBSERVATIONS_FILE}")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{OBSERVATIONS_FILE}").schema
    root = new_run_root(spark, "stream-bronze")
    query = stream_to_bronze(spark, source, schema, f"{root}/bronze", f"{root}/checkpoint", CROP_YIELD)
    query.awaitTermination()
    return read_table(spark, f"{root}/bronze")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests read as a stream and scored with the fixed unit."""
    from furrow.streaming.jobs import stream_scores

    unit = _scoring_unit(spark, data_dir)
    source = single_file_glob(f"{data_dir.rstrip('/')}/{REQUESTS}.parquet")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{REQUESTS}.parquet").schema
    root = new_run_root(spark, "stream-scores")
    query = stream_scores(
        spark, source, schema, unit, "request_id", ["request_id", "requested_at", "received_at"],
        f"{root}/scored", f"{root}/checkpoint",
    )
    query.awaitTermination()
    return read_table(spark, f"{root}/scored")


def stream_yield_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations read as a stream; mean yields per year, crop and region."""
    from furrow.streaming.seasons import season_yields, stream_season_yields

    path, root = f"{data_dir.rstrip('/')}/{OBSERVATIONS_FILE}", new_run_root(spark, "stream-seasons")
    stream = spark.readStream.schema(spark.read.parquet(path).schema).parquet(single_file_glob(path))
    stream_season_yields(stream, CROP_YIELD.key, CROP_YIELD.target, f"{root}/seasons", f"{root}/checkpoint").awaitTermination()
    return season_yields(spark, f"{root}/seasons")


def landed_stream_valid(spark: SparkSession, landing: str) -> DataFrame:
    """Stream every landed CSV file under ``landing`` and return the valid records."""
    from furrow.sources.landing import OBSERVATION_CSV_SCHEMA
    from furrow.streaming.jobs import stream_landed_csv

    root = new_run_root(spark, "stream-landing")
    query = stream_landed_csv(spark, landing, root, f"{root}/checkpoint", max_files_per_trigger=4)
    query.awaitTermination()
    parsed = read_table(spark, f"{root}/parsed")
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *OBSERVATION_CSV_SCHEMA.fieldNames())


OBSERVATIONS_FILE = "crop_observations.parquet"


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a file can serve as a stream source
    (a streaming file source takes a folder or a glob, not a bare file)."""
    head, _, name = path.rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


# --------------------------------------------------------- monitoring

# the raw numeric inputs shared by observations and scoring requests
DRIFT_COLUMNS = ("Rainfall_mm", "Rainfall", "Temperature_Celsius", "Days_to_Harvest")


def _moments(df: DataFrame, columns, prefix: str) -> DataFrame:
    """Per column: usable count, mean and sample standard deviation, one pass, stacked."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        ok = F.when(v.isNotNull() & ~F.isnan(v), v)
        aggs += [F.count(ok).alias(f"n{i}"), F.avg(ok).alias(f"m{i}"), F.stddev_samp(ok).alias(f"s{i}")]
    entries = ", ".join(f"'{c}', n{i}, m{i}, s{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {entries}) as (column_name, n_{prefix}, mean_{prefix}, std_{prefix})"
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the scoring requests' numeric inputs sit from the training data:
    count, mean and standard deviation on both sides and the shift of the
    request mean in training standard deviations."""
    obs = observations(spark, data_dir)
    req = table(spark, data_dir, REQUESTS)
    cols = [c for c in DRIFT_COLUMNS if c in obs.columns and c in req.columns]
    joined = _moments(obs, cols, "train").join(_moments(req, cols, "requests"), "column_name")
    return joined.select(
        "column_name",
        F.col("n_train").cast("bigint"),
        "mean_train",
        "std_train",
        F.col("n_requests").cast("bigint"),
        "mean_requests",
        "std_requests",
        F.when(F.col("std_train") > 0, (F.col("mean_requests") - F.col("mean_train")) / F.col("std_train")).alias("shift"),
    )


def request_lateness(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of ``requested_at``: requests, those arriving more than an hour
    late, and the median, 99th percentile and maximum delay in seconds."""
    req = table(spark, data_dir, REQUESTS)
    delay = F.unix_micros("received_at") / 1e6 - F.unix_micros("requested_at") / 1e6
    return (
        req.select(F.to_date("requested_at").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_requests"),
            F.count(F.when(F.col("delay") > late_after_seconds, 1)).cast("bigint").alias("n_late"),
            F.percentile_approx("delay", 0.5, 10000).alias("p50_seconds"),
            F.percentile_approx("delay", 0.99, 10000).alias("p99_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )
