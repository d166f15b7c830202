"""Applicants who arrive after training, and judging the model on applicants it never saw.

Whatever the features need is learned from known applicants and saved with the model. New
applicants are cleaned, encoded and scored with it, and nothing is fitted again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import cleaning as C
from loanlens.operators import profiles as P
from loanlens.operators.boosting import TreeSettings
from loanlens.operators.metrics import roc_auc
from loanlens.operators.requests import risk_label
from loanlens.operators.split import stratified_folds
from loanlens.operators.stages import ApplicantFeatures, ApplicantFeaturesModel, DefaultRisk
from loanlens.plans.applicants import accepted_applicants
from loanlens.plans.features import long_features, uncapped_profiles
from loanlens.plans.training import DEFAULT_SETTINGS, fits_at_once, side_by_side
from loanlens.storage import new_run_dir, stored

KEY = C.KEY


def _features_stage(totals: DataFrame, new: DataFrame) -> ApplicantFeatures:
    """The stage to fit, with overdue caps taken over all bureau applicants but the new ones."""
    others = totals.join(new.select(KEY), KEY, "left_anti").persist()
    caps = P.overdue_caps(others, known_rows=others.count())
    others.unpersist()
    return ApplicantFeatures(caps)


def prepare_new_applicants(spark: SparkSession, tables_dir: str, known: DataFrame, new: DataFrame) -> DataFrame:
    """(SK_ID_CURR, feature, value) of new applicants, cleaned and encoded with what known ones taught.

    Both tables have their missing markers as NULL; the folder holds the histories of both. The
    learned statistics are saved and loaded again before they are applied."""
    profiles, totals = uncapped_profiles(spark, tables_dir)
    path = new_run_dir(spark, "applicant-features")
    _features_stage(totals, new).fit(known).save(path)
    learned = ApplicantFeaturesModel.load(path)
    return long_features(learned.transform(P.attach_histories(new, profiles)), learned.names(), [KEY])


def train_pipeline(spark: SparkSession, tables_dir: str, known: DataFrame, new: DataFrame,
                   settings: TreeSettings = DEFAULT_SETTINGS) -> str:
    """Fit features and trees on all known applicants and save them as one pipeline; returns its folder."""
    profiles, totals = uncapped_profiles(spark, tables_dir)
    rows = stored(P.attach_histories(known, profiles), "known-applicants")
    path = new_run_dir(spark, "default-model")
    Pipeline(stages=[_features_stage(totals, new), DefaultRisk(settings)]).fit(rows).save(path)
    return path


def score_new_applicants(spark: SparkSession, tables_dir: str, new: DataFrame, pipeline: str) -> DataFrame:
    """(SK_ID_CURR, probability, risk_label) of new applicants, with a saved pipeline and nothing else.
    The scored applicants are stored, and read back from there. Labels are not used."""
    rows = P.attach_histories(new, uncapped_profiles(spark, tables_dir)[0])
    scored = PipelineModel.load(pipeline).transform(rows)
    return stored(scored.select(KEY, "probability", risk_label(F.col("probability")).alias("risk_label")), "scored-applicants")


def cross_validate(spark: SparkSession, tables_dir: str, folds: int = 5,
                   settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(SK_ID_CURR, fold, label, probability): every applicant scored by a model fitted on the other folds.

    Statistics, levels and caps are learned without the scored fold too, those of all folds in
    the same passes over the tables. Models are fitted side by side. The ROC AUC of each fold
    and their mean are written beside the scores."""
    applicants = accepted_applicants(spark, tables_dir)
    dealt = stored(stratified_folds(applicants, folds), "folds").select(KEY, "fold")
    profiles, totals = uncapped_profiles(spark, tables_dir)
    rows = stored(P.attach_histories(applicants, profiles).join(dealt, KEY), "validated-applicants")
    # Bureau applicants who are not in the applicant table belong to no fold and always count.
    others = [F.coalesce(F.col("fold") != k, F.lit(True)) for k in range(folds)]
    n = rows.count()
    stats = C.fit_cleanings(rows, others, columns=[c for c in applicants.columns if c not in (KEY, C.LABEL)], known_rows=n)
    totals = totals.join(dealt, KEY, "left").persist()
    caps = P.overdue_caps_without(totals, others, known_rows=totals.count())
    totals.unpersist()

    at_once = fits_at_once(spark, folds, n)

    def score(k: int) -> DataFrame:
        featured = ApplicantFeaturesModel.of(stats[k], caps[k]).transform(rows).select(KEY, C.LABEL, "fold", "features")
        model = DefaultRisk(settings, at_once).fit(featured.where(F.col("fold") != k))
        return model.transform(featured.where(F.col("fold") == k)).select(
            KEY, "fold", F.col(C.LABEL).alias("label"), "probability")

    parts = side_by_side(list(range(folds)), lambda k: stored(score(k), "fold-scores"), at_once)
    aucs = [roc_auc(p.select("label", F.col("probability").alias("score"))).first()["auc"] for p in parts]
    known = [a for a in aucs if a is not None]
    spark.createDataFrame([*[(str(k), a) for k, a in enumerate(aucs)], ("mean", sum(known) / len(known) if known else None)],
                          "fold string, auc double").write.parquet(new_run_dir(spark, "fold-aucs"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionAll(p)
    return scored
