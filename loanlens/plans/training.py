"""Training, scoring and explaining the default model.

The learner is the histogram-based one of ``operators/boosting.py`` with the
lending model's settings. Training data come from the stored feature table; the split is the
seeded stratified split; weights come from the class weight. Each fitted
model is saved under the storage root keyed by its inputs, settings and
feature set, so every job that needs the same model fits it once.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import attribution as A
from loanlens.operators import metrics as M
from loanlens.operators.boosting import ROWS_PER_TASK, Trees, TreeSettings, fit_trees, probability
from loanlens.operators.importance import importance_of_arrays, top_features, weak_features
from loanlens.operators.split import POSITIVE_WEIGHT, SEED, class_weight, stratified_split
from loanlens.operators.stages import DefaultRiskModel
from loanlens.plans.features import (
    FeatureTable,
    applicant_rows,
    assembled,
    input_fingerprint,
    stored_features,
    write_manifest,
)
from loanlens.storage import new_run_dir, path_exists, read_marker, spread, storage_root, stored, task_slots, write_marker

KEY = "SK_ID_CURR"
# Independent model fits run at once by the ablation and the parameter search.
MAX_CONCURRENT_FITS = 6


DEFAULT_SETTINGS = TreeSettings()


@dataclass
class TrainingData:
    """Persisted train and test rows: (SK_ID_CURR, features array, label, weight)."""

    train: DataFrame
    test: DataFrame
    names: list[str]
    table: FeatureTable
    fingerprint: str


def training_data(spark: SparkSession, tables_dir: str, positive_weight: float = POSITIVE_WEIGHT) -> TrainingData:
    table = stored_features(spark, tables_dir)
    rows = assembled(table.rows)
    split = stratified_split(table.rows.select(KEY, "TARGET"))
    joined = rows.join(split.select(KEY, "is_test"), KEY).withColumn(
        "weight", class_weight(F.col("label"), positive_weight))
    joined = spread(joined).persist()
    train = joined.where(~F.col("is_test")).drop("is_test")
    test = joined.where(F.col("is_test")).drop("is_test")
    return TrainingData(train, test, table.names, table, input_fingerprint(spark, tables_dir))


def select_features(df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """The same rows with the feature array narrowed to ``keep``, in manifest order."""
    index = {n: i for i, n in enumerate(names)}
    picked = [n for n in names if n in set(keep)]
    return df.withColumn("features", F.array(*[F.col("features")[index[n]] for n in picked]))


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector("features")).withColumn("label_d", F.col("label").cast("double"))


def stored_model(spark: SparkSession, data: TrainingData, features: list[str],
                 settings: TreeSettings = DEFAULT_SETTINGS, fits_at_once: int = 1) -> tuple[Trees, str]:
    """The model for these inputs, settings and features: loaded when saved
    before, else fitted and saved. Returns the model and its folder."""
    fkey = hashlib.sha1("\x00".join(features).encode()).hexdigest()[:12]
    folder = f"{storage_root(spark)}/models/{data.fingerprint}-{settings.key()}-{fkey}"
    marker = f"{folder}/_COMPLETE"
    if path_exists(spark, marker):
        path = read_marker(spark, marker)["model"]
        return Trees.load(spark, path), path
    train = select_features(data.train, data.names, features)
    model = fit_trees(train, settings, fits_at_once=fits_at_once)
    path = f"{folder}-fit-{new_run_dir(spark).rsplit('/', 1)[-1]}"
    model.save(spark, path)
    if not write_marker(spark, marker, {"model": path, "features": features}):
        path = read_marker(spark, marker)["model"]
    return Trees.load(spark, path), path


def scored(model: Trees, rows: DataFrame) -> DataFrame:
    """(SK_ID_CURR, label, probability of default) for rows of (key, features, label)."""
    return rows.select(KEY, "label", probability(model).alias("probability"))


def base_model(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS):
    data = training_data(spark, tables_dir, settings.positive_weight)
    model, path = stored_model(spark, data, data.names, settings)
    return data, model, path


def train_boosted_trees(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit (or reuse) the default model; one row per tree: (tree, depth, leaves)."""
    _, model, _ = base_model(spark, tables_dir, settings)
    rows = [(i, depth, leaves) for i, (depth, leaves) in enumerate(model.shapes())]
    return spark.createDataFrame(rows, "tree bigint, depth bigint, leaves bigint")


def predict_probability(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Default probability of every test applicant from the default model."""
    data, model, _ = base_model(spark, tables_dir, settings)
    return scored(model, data.test)


def attributions_long(arrays: DataFrame, names: list[str], base: float) -> DataFrame:
    name_array = F.array(*[F.lit(n) for n in names])
    return (arrays.select(KEY, F.posexplode("attributions").alias("pos", "attribution"))
            .select(KEY, F.element_at(name_array, F.col("pos") + 1).alias("feature"), "attribution",
                    F.lit(base).alias("base_value")))


def tree_attributions(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Shapley attribution of every applicant and feature of the default model, in log-odds."""
    data, model, _ = base_model(spark, tables_dir, settings)
    tables = A.leaf_tables(model.nodes(), len(data.names), model.depth)
    rows = spread(assembled(data.table.rows))
    return attributions_long(A.attribution_arrays(rows, tables), data.names, tables.base)


def pruned_manifest(names: list[str], weak: list[str]) -> list[str]:
    drop = set(weak)
    return [n for n in names if n not in drop]


def test_auc(scores: DataFrame) -> float:
    """ROC AUC of rows (label, probability)."""
    return M.roc_auc(scores.select("label", F.col("probability").alias("score"))).first()["auc"]


def train_select_retrain(spark: SparkSession, tables_dir: str,
                         settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit, measure, prune features by Shapley importance on the training
    rows, refit on the rest, measure again and save the final model with its
    fitted features, manifest, test scores and reports."""
    data = training_data(spark, tables_dir, settings.positive_weight)
    first, _ = stored_model(spark, data, data.names, settings)
    auc_first = test_auc(scored(first, data.test))
    tables = A.leaf_tables(first.nodes(), len(data.names), first.depth)
    strength = importance_of_arrays(A.attribution_arrays(data.train, tables), data.names)
    weak = [r["feature"] for r in weak_features(strength).collect()]
    final_names = pruned_manifest(data.names, weak)
    final, _ = stored_model(spark, data, final_names, settings)
    test_final = select_features(data.test, data.names, final_names)
    scores = scored(final, test_final).persist()
    auc_final = test_auc(scores)
    run = new_run_dir(spark, "training")
    final.save(spark, f"{run}/model")
    write_manifest(spark, final_names, f"{run}/manifest")
    data.table.model.save(f"{run}/features")
    scores.write.parquet(f"{run}/test_scores")
    write_reports(final, test_final, scores, final_names, run)
    scores.unpersist()
    write_marker(spark, f"{storage_root(spark)}/training/latest-{data.fingerprint}-{settings.key()}",
                 {"run": run, "features": final_names, "full_manifest": data.names})
    row = (len(data.names), len(weak), len(final_names), float(auc_first), float(auc_final))
    return spark.createDataFrame([row], "features_first bigint, features_pruned bigint, features_final bigint, "
                                        "auc_first double, auc_final double")


def write_reports(model: Trees, test: DataFrame, scores: DataFrame, names: list[str], run: str) -> None:
    """Write what is needed to judge a model on its test rows under ``run``: auc, roc_points, confusion_matrix,
    classification_report, importance, and attribution_spread (value beside attribution, for the top features)."""
    as_scores = scores.select("label", F.col("probability").alias("score"))
    M.roc_auc(as_scores).write.parquet(f"{run}/auc")
    M.roc_points(as_scores).write.parquet(f"{run}/roc_points")
    M.confusion_matrix(as_scores).write.parquet(f"{run}/confusion_matrix")
    M.classification_report(as_scores).write.parquet(f"{run}/classification_report")
    explained = stored(A.attribution_arrays(test.withColumn("inputs", F.col("features")),
                                            A.leaf_tables(model.nodes(), len(names), model.depth), [KEY, "inputs"]), "explained")
    importance = stored(importance_of_arrays(explained, names), "importance")
    importance.write.parquet(f"{run}/importance")
    top = [names.index(r["feature"]) for r in top_features(importance).collect()]
    explained.select(KEY, F.inline(F.array(*[
        F.struct(F.lit(names[i]).alias("feature"), F.col("inputs")[i].alias("value"), F.col("attributions")[i].alias("attribution"))
        for i in top]))).write.parquet(f"{run}/attribution_spread")


def final_model_report(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(report, item, measure, value) from the reports saved with the final model: AUC, ROC points,
    confusion matrix, class report and feature importance on its test rows."""
    run = saved_scoring_model(spark, tables_dir, settings)["run"]

    def rows(report: str, folder: str, item: Column, measures: list[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return spark.read.parquet(f"{run}/{folder}").select(F.lit(report).alias("report"), item.alias("item"), F.inline(cells))

    reports = [
        rows("auc", "auc", F.lit("test"), ["auc"]),
        rows("roc", "roc_points", F.col("point").cast("string"), ["fpr", "tpr"]),
        rows("confusion", "confusion_matrix", F.concat_ws(",", "actual", "predicted"), ["rows"]),
        rows("classification", "classification_report", F.col("row_label"), ["precision", "recall", "f1", "support"]),
        rows("importance", "importance", F.col("feature"), ["importance", "rank"]),
    ]
    return reduce(DataFrame.unionAll, reports).where("value is not null")


def saved_scoring_model(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> dict:
    """The folder of the saved final model of these inputs, training it first if needed."""
    marker = f"{storage_root(spark)}/training/latest-{input_fingerprint(spark, tables_dir)}-{settings.key()}"
    if not path_exists(spark, marker):
        train_select_retrain(spark, tables_dir, settings)
    return read_marker(spark, marker)


def prune_features(spark: SparkSession, tables_dir: str, weak: list[str]) -> DataFrame:
    """The manifest without the listed weak features, renumbered from 0.

    Names are matched exactly; listed names absent from the manifest are
    ignored. The same features are dropped from the training and test rows,
    which are written beside the pruned manifest in a fresh run folder.
    """
    data = training_data(spark, tables_dir)
    keep = pruned_manifest(data.names, weak)
    run = new_run_dir(spark, "pruned")
    select_features(data.train, data.names, keep).write.parquet(f"{run}/train")
    select_features(data.test, data.names, keep).write.parquet(f"{run}/test")
    write_manifest(spark, keep, f"{run}/manifest")
    return spark.createDataFrame(list(enumerate(keep)), "position bigint, feature string")


def model_roundtrip(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Save the default model as a pipeline with its statistics and feature order, load that in a
    fresh session, and score every applicant's own columns with both."""
    data, trees, _ = base_model(spark, tables_dir, settings)
    path = f"{new_run_dir(spark, 'roundtrip')}/pipeline"
    model = PipelineModel([data.table.model, DefaultRiskModel(trees)])
    model.write().save(path)
    # Histories are rolled up once for both models.
    rows = f"{path}-applicants"
    applicant_rows(spark, tables_dir).write.parquet(rows)
    before = model.transform(spark.read.parquet(rows)).select(KEY, F.col("probability").alias("probability_saved"))
    after = PipelineModel.load(path).transform(spark.newSession().read.parquet(rows)).select(
        KEY, F.col("probability").alias("probability_loaded"))
    return before.join(after, KEY)


def logistic_baseline(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Test AUC of a class-weighted logistic regression beside that of the boosted trees."""
    data, trees, _ = base_model(spark, tables_dir, settings)
    from pyspark.ml.feature import StandardScaler

    train = _vectors(data.train)
    scaler = StandardScaler(inputCol="vec", outputCol="z", withMean=True, withStd=True).fit(train)
    lr = LogisticRegression(featuresCol="z", labelCol="label_d", weightCol="weight", maxIter=100, regParam=0.01,
                            elasticNetParam=0.0).fit(scaler.transform(train))
    test = scaler.transform(_vectors(data.test))
    auc_lr = test_auc(lr.transform(test).select("label", vector_to_array("probability")[1].alias("probability")))
    auc_trees = test_auc(scored(trees, data.test))
    return spark.createDataFrame([(float(auc_lr), float(auc_trees))], "auc_logistic double, auc_trees double")


# Feature groups added one by one in the source ablation.
ABLATION_STAGES = ["applicant", "bureau", "previous", "installments", "pos_cash", "card"]


def fits_at_once(spark: SparkSession, fits: int, rows: int) -> int:
    """How many of some independent fits on `rows` rows run at once; each gets an equal share of the cluster.

    A fit keeps its rows in its tasks' memory. Fits that can fill the cluster run one after the
    other, so that it never holds more than one copy of a large table."""
    return max(1, min(fits, task_slots(spark) // max(1, -(-rows // ROWS_PER_TASK)), MAX_CONCURRENT_FITS))


def side_by_side(tasks: list, fn, at_once: int) -> list:
    """Run independent fits from a few threads at once; Spark schedules their
    jobs side by side, so fits too small to fill the cluster overlap."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return list(pool.map(fn, tasks))


def source_ablation(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Test AUC as each history source is added to the applicant features."""
    from loanlens.operators.profiles import SOURCE_FEATURES

    data = training_data(spark, tables_dir, settings.positive_weight)
    history = {n for feats in SOURCE_FEATURES.values() for n in feats}
    current = [n for n in data.names if n not in history]
    stages = []
    for stage, source in enumerate(ABLATION_STAGES, start=1):
        if source != "applicant":
            current = current + SOURCE_FEATURES[source]
        stages.append((stage, source, [n for n in data.names if n in set(current)]))

    at_once = fits_at_once(spark, len(stages), data.train.count())

    def run(task):
        stage, source, keep = task
        model, _ = stored_model(spark, data, keep, settings, at_once)
        return stage, source, len(keep), float(test_auc(scored(model, select_features(data.test, data.names, keep))))

    out = side_by_side(stages, run, at_once)
    return spark.createDataFrame(out, "stage bigint, source string, features bigint, auc double")


# Search space of the parameter search: (low, high) per setting.
SEARCH_SPACE = {
    "n_trees": (20, 120),
    "max_depth": (2, 6),
    "learning_rate": (0.02, 0.3),
    "subsample": (0.5, 1.0),
    "colsample": (0.4, 1.0),
}
TRIALS = 20
VALIDATION_FRACTION = 0.25


def trial_settings(trial: int, seed: int = SEED) -> TreeSettings:
    """Seeded random settings of one trial."""
    import random

    rnd = random.Random(seed * 1000 + trial)
    lo, hi = SEARCH_SPACE["n_trees"]
    n_trees = rnd.randint(lo, hi)
    lo, hi = SEARCH_SPACE["max_depth"]
    depth = rnd.randint(lo, hi)
    lr = math.exp(rnd.uniform(math.log(SEARCH_SPACE["learning_rate"][0]), math.log(SEARCH_SPACE["learning_rate"][1])))
    sub = rnd.uniform(*SEARCH_SPACE["subsample"])
    col = rnd.uniform(*SEARCH_SPACE["colsample"])
    return replace(DEFAULT_SETTINGS, n_trees=n_trees, max_depth=depth, learning_rate=round(lr, 6),
                   subsample=round(sub, 6), colsample=round(col, 6))


def _best_settings(spark: SparkSession, inputs: str) -> str:
    return f"{storage_root(spark)}/tuning/best-{inputs}"


def tuned_settings(spark: SparkSession, tables_dir: str) -> TreeSettings:
    """The best settings that ``tune_parameters`` found for these inputs, for ``train_boosted_trees`` to
    start from; searched for first if need be."""
    path = _best_settings(spark, input_fingerprint(spark, tables_dir))
    if not path_exists(spark, path):
        tune_parameters(spark, tables_dir)
    return replace(DEFAULT_SETTINGS, **read_marker(spark, path))


def tune_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty seeded trials of tree settings, each fitted on part of the
    training rows and measured on the rest; the best is kept."""
    data = training_data(spark, tables_dir)
    split = stratified_split(data.train.select(KEY, F.col("label").alias("TARGET")), test_fraction=VALIDATION_FRACTION,
                             seed=SEED + 1)
    parts = data.train.join(split.select(KEY, "is_test"), KEY).persist()
    fit_rows = parts.where(~F.col("is_test")).drop("is_test")
    valid_rows = parts.where(F.col("is_test")).drop("is_test")

    at_once = fits_at_once(spark, TRIALS, fit_rows.count())

    def run(trial: int):
        s = trial_settings(trial)
        model = fit_trees(fit_rows, s, fits_at_once=at_once)
        params = {k: getattr(s, k) for k in SEARCH_SPACE}
        return trial, json.dumps(params, sort_keys=True), float(test_auc(scored(model, valid_rows)))

    results = side_by_side(list(range(TRIALS)), run, at_once)
    best = max(results, key=lambda r: (r[2], -r[0]))[0]
    write_marker(spark, _best_settings(spark, data.fingerprint), json.loads(results[best][1]))
    rows = [(t, p, a, t == best) for t, p, a in results]
    return spark.createDataFrame(rows, "trial bigint, params string, auc double, best boolean")
