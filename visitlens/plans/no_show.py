"""No-show probabilities learned from the training rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.plans.study import LABEL_COLUMNS, TRAINING_COLUMNS

#: All outcome labels are known only after the visit, so none of them is a feature.
FEATURES = [c for c in TRAINING_COLUMNS if c not in LABEL_COLUMNS]
#: The features have about 200 different values in all, so few share a place.
HASHED_FEATURES = 1 << 12


def fit_no_show_model(rows: DataFrame) -> PipelineModel:
    """A logistic regression over all given rows; every feature is a class or a band, so each
    value has a weight of its own, and a missing one has none."""
    hasher = FeatureHasher(inputCols=FEATURES, categoricalCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES)
    regression = LogisticRegression(labelCol="appt_no_show", regParam=0.001, maxIter=50)
    return PipelineModel([hasher, regression.fit(hasher.transform(rows))])


#: Codes of a patient by which the model's fairness is looked at.
PATIENT_GROUPS = ("ethnicity", "race", "language", "gender", "pat_age", "income", "insurance")


def with_scores(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Rows with the no-show probability ``score``; null without a model."""
    if model is None:
        return rows.withColumn("score", F.lit(None).cast("double"))
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*rows.columns, "score")


def scored_training_rows(rows: DataFrame, test_from: datetime) -> DataFrame:
    """The training rows with ``split`` and ``score``.

    The model learns from visits before ``test_from`` (split ``train``) and is to be judged on the
    later ones (``test``).  Without earlier visits there is nothing to learn and the score is null.
    ``rows`` is read several times, so pass a written table."""
    rows = rows.withColumn("split", F.when(F.col("appt_date") < F.lit(test_from), "train").otherwise("test"))
    train = rows.where("split = 'train'")
    return with_scores(rows, None if train.isEmpty() else fit_no_show_model(train))


def score_no_shows(rows: DataFrame, test_from: datetime) -> DataFrame:
    """(appt_id, pat_id, appt_date, appt_no_show, split, score) of ``scored_training_rows``."""
    return scored_training_rows(rows, test_from).select("appt_id", "pat_id", "appt_date", "appt_no_show", "split", "score")


def compare_groups(scored: DataFrame) -> DataFrame:
    """(attribute, value, n, no_show_rate, mean_score) of each patient group in the ``test`` rows.

    One pass counts every row once for each attribute; a null code is a group of its own."""
    groups = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("int").alias("value")) for c in PATIENT_GROUPS])
    rows = scored.where("split = 'test'").select("appt_no_show", "score", F.explode(groups).alias("group"))
    return rows.groupBy("group.attribute", "group.value").agg(
        F.count("*").alias("n"), F.avg("appt_no_show").alias("no_show_rate"), F.avg("score").alias("mean_score"))


def rank_upcoming(upcoming: DataFrame, training: DataFrame) -> DataFrame:
    """One row per visit to come with its ``score`` and ``call_rank``.

    The model learns from all training rows.  Of a visit's several rows the highest score counts.
    Each clinic ranks the visits of a day by score, the likeliest no-show first and ties by lower
    appt_id.  Visits without a clinic are ranked together."""
    scored = with_scores(upcoming, None if training.isEmpty() else fit_no_show_model(training))
    keys = ["appt_id", "pat_id", "appt_location_id", F.col("appt_ts").alias("appt_date"), "days_made_in_advance",
            "previous_appointments", "previous_no_shows"]
    visits = scored.groupBy(*keys).agg(F.max("score").alias("score"))
    of_day = Window.partitionBy("appt_location_id", F.to_date("appt_date")).orderBy(F.desc("score"), "appt_id")
    return visits.withColumn("call_rank", F.row_number().over(of_day))
