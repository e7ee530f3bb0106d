"""Per-region median (least absolute deviations) regression, which is robust to spikes and outliers."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions import dates
from thermogrid.functions.temperature import cooling_degrees, heating_degrees

_FIT_SCHEMA = (
    "region_id string, days bigint, coefficients array<double>, mean_abs_error double"
)
_MAX_STEPS = 500


def least_absolute_deviations(
    x: np.ndarray, y: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Return coefficients that minimize the total absolute error to within a relative `tolerance`.

    Uses affine scaling on the dual problem (Meketon, 1986). Every iterate is dual feasible and gives
    a lower bound on the error, so stopping on the duality gap guarantees the tolerance is met.
    Raises `ArithmeticError` if not converged after `_MAX_STEPS` iterations. Collinear columns are allowed.
    """
    dual = np.zeros(len(y))
    abs_tolerance = 1e-12 * np.abs(y).sum()
    for _ in range(_MAX_STEPS):
        slack = 1 - np.abs(dual)
        coefficients = np.linalg.lstsq(x * slack[:, None], y * slack, rcond=None)[0]
        residuals = y - x @ coefficients
        error = np.abs(residuals).sum()
        if error - residuals @ dual <= tolerance * error + abs_tolerance:
            return coefficients
        direction = slack**2 * residuals
        inverse_max_step = np.maximum(
            direction / (1 - dual), -direction / (1 + dual)
        ).max()
        dual += 2 / 3 * direction / inverse_max_step
    raise ArithmeticError(
        f"The median regression is not within {tolerance} of its optimum after {_MAX_STEPS} steps."
    )


def fit_by_region(
    rows: DataFrame, target: Column, features: Sequence[Column], shrinkage: float = 0.0
) -> DataFrame:
    """Regress `target` on an intercept and `features` per `region_id`. Expects one row per region and `date`.

    `shrinkage` is an L1 penalty on the feature coefficients, which prevents overfitting to sparse features.
    """

    def fit(region: pd.DataFrame) -> pd.DataFrame:
        values = (
            region.sort_values("day_no")
            .drop(columns=["region_id", "day_no"])
            .to_numpy(float)
        )
        y, x = values[:, 0], values[:, 1:]
        penalty = shrinkage * np.eye(x.shape[1])[1:]
        coefficients = least_absolute_deviations(
            np.vstack([x, penalty]), np.append(y, np.zeros(len(penalty)))
        )
        error = np.abs(y - x @ coefficients).mean()
        return pd.DataFrame(
            [(region["region_id"].iloc[0], len(y), coefficients, error)]
        )

    numeric_cols = [
        column.cast("double").alias(f"x{i}")
        for i, column in enumerate([target, F.lit(1), *features])
    ]
    design = rows.select(
        "region_id", F.unix_date("date").alias("day_no"), *numeric_cols
    )
    return design.groupBy("region_id").applyInPandas(fit, _FIT_SCHEMA)


def predict(features: Sequence[Column]) -> Column:
    """Return the fitted value for rows already joined with their region's `coefficients`."""
    coefficients = F.col("coefficients")
    return sum(
        (coefficients[i] * feature for i, feature in enumerate(features, start=1)),
        coefficients[0],
    )


def weather_and_calendar_terms() -> dict[str, Column]:
    """Return piecewise linear temperature features with knots at 55, 65 and 75°F, and a weekend indicator."""
    # Round away the floating-point noise of a distributed mean so that training is reproducible.
    temp = F.round("temp_f", 6)
    return {
        "below_55": heating_degrees(temp, 55.0) / 10,
        "below_65": heating_degrees(temp, 65.0) / 10,
        "above_65": cooling_degrees(temp, 65.0) / 10,
        "above_75": cooling_degrees(temp, 75.0) / 10,
        "weekend": dates.is_weekend(F.col("date")).cast("double"),
    }


def fit_robust_sensitivity(region_days: DataFrame, min_days: int = 30) -> DataFrame:
    """Estimate each region's base demand and its heating and cooling slopes using median regression."""
    temp = F.round("temp_f", 10)
    fits = fit_by_region(
        region_days, F.col("demand_mwh"), [heating_degrees(temp), cooling_degrees(temp)]
    )
    coefficient_names = ("base_mwh", "heating_mwh_per_f", "cooling_mwh_per_f")
    return fits.where(F.col("days") >= min_days).select(
        "region_id",
        "days",
        *[
            F.col("coefficients")[i].alias(name)
            for i, name in enumerate(coefficient_names)
        ],
        F.col("mean_abs_error").alias("mean_abs_error_mwh"),
    )
