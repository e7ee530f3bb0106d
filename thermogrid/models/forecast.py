"""Next-day demand forecasting per region.

The model predicts the log ratio of a day's demand to the previous day's. Its features are the weather
and calendar terms for both days and the trailing two weeks, plus the previous day's deviation from
the trailing mean demand, so it tracks growth and level shifts without retraining.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.models import regression

MIN_TRAINING_DAYS = 100
RECENT_DAYS = 14
SHRINKAGE = 0.1

# Demand is not expected to more than double or halve overnight.
_MAX_LOG_CHANGE = 0.7


def _with_lag_features(region_days: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Add lag features and return the rows whose previous day is present, along with the feature columns.

    No feature uses same-day or future demand.
    """
    base_features = regression.weather_and_calendar_terms()
    region_window = Window.partitionBy("region_id").orderBy("day_no")
    trailing_window = region_window.rangeBetween(-RECENT_DAYS, -1)
    lag_features = {
        "log_excess": F.lag("log_demand").over(region_window)
        - F.avg("log_demand").over(trailing_window)
    }
    for name in base_features:
        lag_features[f"previous_{name}"] = F.lag(name).over(region_window)
        lag_features[f"recent_{name}"] = F.avg(name).over(trailing_window)
    previous_cols = {
        "previous_mwh": F.lag("demand_mwh").over(region_window),
        "previous_no": F.lag("day_no").over(region_window),
    }
    days = (
        region_days.withColumns(
            {
                **base_features,
                "day_no": F.unix_date("date"),
                "log_demand": F.log("demand_mwh"),
            }
        )
        .withColumns({**lag_features, **previous_cols})
        .filter(F.col("previous_no") == F.col("day_no") - 1)
    )
    return days, [F.col(name) for name in (*base_features, *lag_features)]


def train(
    region_days: DataFrame, before: dt.date, min_days: int = MIN_TRAINING_DAYS
) -> DataFrame:
    """Fit one row of `coefficients` per region with at least `min_days` days before the cutoff date.

    Coefficients are null for a region with no consecutive days; its forecast is the previous day's demand.
    """
    training = region_days.filter(F.col("date") < F.lit(before))
    days, features = _with_lag_features(training)
    fits = regression.fit_by_region(
        days, F.col("log_demand") - F.log("previous_mwh"), features, SHRINKAGE
    )
    day_counts = training.groupBy("region_id").agg(F.count("*").alias("training_days"))
    return day_counts.filter(F.col("training_days") >= min_days).join(
        fits.drop("days"), "region_id", "left"
    )


def forecast(region_days: DataFrame, model: DataFrame, start: dt.date) -> DataFrame:
    """Predict demand from `start` onward for days whose region has a model and whose previous day is present."""
    days, features = _with_lag_features(
        region_days.filter(F.col("date") >= F.date_sub(F.lit(start), RECENT_DAYS))
    )
    log_change = F.coalesce(regression.predict(features), F.lit(0.0))
    clipped_change = F.least(
        F.greatest(log_change, F.lit(-_MAX_LOG_CHANGE)), F.lit(_MAX_LOG_CHANGE)
    )
    return (
        days.filter(F.col("date") >= F.lit(start))
        .join(model, "region_id")
        .select(
            "region_id",
            "date",
            F.col("demand_mwh").alias("actual_mwh"),
            "previous_mwh",
            (F.col("previous_mwh") * F.exp(clipped_change)).alias("predicted_mwh"),
        )
    )


def errors(forecasts: DataFrame) -> DataFrame:
    """Compute the median absolute percentage error of the model and of a naive previous-day baseline."""

    def median_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            100 * F.abs(F.col(prediction_col) / F.col("actual_mwh") - 1), 0.5
        )

    return forecasts.agg(
        F.count("*").alias("days"),
        median_error("predicted_mwh").alias("model_error_pct"),
        median_error("previous_mwh").alias("previous_day_error_pct"),
    )
