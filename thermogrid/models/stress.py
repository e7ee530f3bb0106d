"""Estimate the probability that daily demand is in its region's top decile, from weather and calendar alone.

Stress days are too rare to train on directly. The model instead fits log demand on all training
days and uses the scale of the residuals to estimate the probability of exceeding the threshold.
"""

import datetime as dt
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.models import regression

MIN_TRAINING_DAYS = 100
STRESS_PERCENT = 90
SHRINKAGE = 1.0

# Mean absolute deviation of a logistic distribution with unit scale.
_LOGISTIC_MEAN_DEVIATION = 2 * math.log(2)
_MIN_SCALE = 1e-3


def _build_model_terms() -> list[Column]:
    years_from_cutoff = F.datediff("date", "trained_before") / 365.25
    return [*regression.weather_and_calendar_terms().values(), years_from_cutoff]


def train(
    region_days: DataFrame, before: dt.date, min_days: int = MIN_TRAINING_DAYS
) -> DataFrame:
    """Return `threshold_mwh` and a demand model per region with at least `min_days` days before the cutoff date."""
    training = region_days.filter(F.col("date") < F.lit(before)).withColumn(
        "trained_before", F.lit(before)
    )
    # The collected list is bounded: it holds one value per training day.
    rank = F.ceil(F.count("*") * STRESS_PERCENT / 100).cast("int")
    thresholds = training.groupBy("region_id", "trained_before").agg(
        F.element_at(F.sort_array(F.collect_list("demand_mwh")), rank).alias(
            "threshold_mwh"
        )
    )
    fits = regression.fit_by_region(
        training, F.log("demand_mwh"), _build_model_terms(), SHRINKAGE
    )
    return thresholds.join(fits.filter(F.col("days") >= min_days), "region_id")


def score(region_days: DataFrame, model: DataFrame, start: dt.date) -> DataFrame:
    """Score every day from `start` onward. Actual demand is used only for the ground-truth label `is_stress`."""
    scale = F.greatest(
        F.col("mean_abs_error") / _LOGISTIC_MEAN_DEVIATION, F.lit(_MIN_SCALE)
    )
    logit = (regression.predict(_build_model_terms()) - F.log("threshold_mwh")) / scale
    return (
        region_days.filter(F.col("date") >= F.lit(start))
        .join(model, "region_id")
        .select(
            "region_id",
            "date",
            "threshold_mwh",
            (F.col("demand_mwh") > F.col("threshold_mwh")).alias("is_stress"),
            (1 / (1 + F.exp(-logit))).alias("stress_score"),
        )
    )


def area_under_roc(scores: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="stress_score", numBins=0
    )
    return evaluator.evaluate(
        scores.select("stress_score", F.col("is_stress").cast("double").alias("label"))
    )
