"""The default model as stages of a ``pyspark.ml`` pipeline.

``ApplicantFeatures`` learns the cleaning and encoding of applicants and turns an applicant's
row, with the history features attached, into one feature array. ``DefaultRisk`` fits boosted
trees on such arrays and adds the probability of default. Fitted stages hold all they learned,
in Params and in their own folder, so a saved pipeline scores new applicants by itself. Neither
reads the label when it transforms.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import ratio_or_null
from loanlens.operators import cleaning as C
from loanlens.operators.boosting import Trees, TreeSettings, fit_trees, probability
from loanlens.operators.history_names import HISTORY_FEATURES
from loanlens.operators.split import class_weight

RATIO_FEATURES = ["CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO", "CREDIT_TERM", "DAYS_EMPLOYED_RATIO",
                  "AGE_INCOME_RATIO"]


def feature_expressions(stats: C.CleaningStats, overdue_caps: dict[str, float | None]) -> list[tuple[str, Column]]:
    """(name, expression) of every model feature over an applicant's row with uncapped history features.

    The five ratios use the cleaned amounts, age and tenure and are NULL on a zero denominator;
    history features are 0 where the applicant has no rows.
    """
    applicant = C.cleaning_expressions(stats)
    by_name = dict(applicant)
    credit, income, annuity, age, employed = (
        by_name.get(n, F.lit(None).cast("double"))
        for n in ("AMT_CREDIT", "AMT_INCOME_TOTAL", "AMT_ANNUITY", "age", "EMPLOYED_YEARS"))
    ratios = [(credit, income), (annuity, income), (credit, annuity), (employed, age), (age, income)]
    found = [*applicant, *[(n, ratio_or_null(*r)) for n, r in zip(RATIO_FEATURES, ratios)],
             *[(n, C.capped(F.col(n).cast("double"), overdue_caps.get(n))) for n in HISTORY_FEATURES]]
    if len({n for n, _ in found}) != len(found):
        raise ValueError("feature names are not unique")
    return found


class ApplicantFeatures(Estimator):
    """Learns medians, modes, caps and category levels from applicants without missing markers.

    ``overdue_caps`` are the caps of the two days-overdue features. They are learned from the
    bureau table, as they span all its applicants."""

    def __init__(self, overdue_caps: dict[str, float | None] | None = None, encoding: C.Encoding = C.Encoding()):
        super().__init__()
        self.overdue_caps, self.encoding = overdue_caps or {}, encoding

    def _fit(self, dataset: DataFrame) -> ApplicantFeaturesModel:
        applicants = dataset.drop(*HISTORY_FEATURES).persist()
        stats = C.fit_cleaning(applicants, known_rows=applicants.count(), encoding=self.encoding)
        applicants.unpersist()
        return ApplicantFeaturesModel.of(stats, self.overdue_caps)


class ApplicantFeaturesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features``, NULL where a ratio has a zero denominator."""

    learned = Param(Params._dummy(), "learned", "cleaning statistics and overdue caps as JSON", TypeConverters.toString)

    @staticmethod
    def of(stats: C.CleaningStats, overdue_caps: dict[str, float | None]) -> ApplicantFeaturesModel:
        model = ApplicantFeaturesModel()
        model._set(learned=json.dumps({"stats": json.loads(stats.to_json()), "overdue_caps": overdue_caps}))
        return model

    def expressions(self) -> list[tuple[str, Column]]:
        learned = json.loads(self.getOrDefault(self.learned))
        return feature_expressions(C.CleaningStats(**learned["stats"]), learned["overdue_caps"])

    def names(self) -> list[str]:
        """The features in array order."""
        return [name for name, _ in self.expressions()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", F.array(*[e for _, e in self.expressions()]))


def without_nulls(features: str = "features") -> Column:
    """The feature array with NULL as 0, as the trees take it."""
    return F.transform(features, lambda x: F.coalesce(x, F.lit(0.0)))


class DefaultRisk(Estimator):
    """Fits class-weighted boosted trees on rows (SK_ID_CURR, TARGET, features)."""

    def __init__(self, settings: TreeSettings = TreeSettings(), fits_at_once: int = 1):
        super().__init__()
        self.settings, self.fits_at_once = settings, fits_at_once

    def _fit(self, dataset: DataFrame) -> DefaultRiskModel:
        label = F.col(C.LABEL)
        rows = dataset.select(C.KEY, without_nulls().alias("features"), label.alias("label"),
                              class_weight(label, self.settings.positive_weight).alias("weight")).persist()
        trees = fit_trees(rows, self.settings, fits_at_once=self.fits_at_once)
        rows.unpersist()
        return DefaultRiskModel(trees)


class DefaultRiskModel(Model, MLWritable, MLReadable):
    """Adds ``probability``, of default."""

    def __init__(self, trees: Trees | None = None):
        super().__init__()
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("_filled", without_nulls()).withColumn(
            "probability", probability(self.trees, "_filled")).drop("_filled")

    def write(self) -> MLWriter:
        return _RiskWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _RiskReader()


class _RiskWriter(MLWriter):
    def __init__(self, model: DefaultRiskModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.trees.save(self.sparkSession, f"{path}/trees")


class _RiskReader(MLReader):
    def load(self, path: str) -> DefaultRiskModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = DefaultRiskModel(Trees.load(self.sparkSession, f"{path}/trees"))
        model._resetUid(metadata["uid"])
        return model
