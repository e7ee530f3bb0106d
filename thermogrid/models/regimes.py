"""Detect persistent changes in regional demand that weather, weekends and a linear trend do not explain.

Log demand is regressed on those three factors. A greedy search then finds the breakpoint at which a new
level and new heating and cooling slopes reduce the error most. It is kept if the gain is statistically
significant and the effect size is large enough. The search repeats until no date qualifies.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.models import regression

_CHANGE_COLUMNS = {
    "region_id": "string",
    "change_date": "date",
    "kind": "string",
    "level_change_pct": "double",
    "heating_change_pct_per_10f": "double",
    "cooling_change_pct_per_10f": "double",
    "days_before": "int",
    "days_after": "int",
    "evidence": "double",
}
_NOISE = 1e-9
_NORMAL_MEDIAN_DEVIATION = 0.6745

# Ridge penalties on changes in the level and the two slopes. A slope penalty has the weight of one
# day, enough to keep the slope unchanged if one side of a break has no days in that temperature range.
_CHANGE_PENALTY = (1e-6, 1.0, 1.0)


@dataclass(frozen=True)
class DetectionThresholds:
    """Thresholds for reporting a regime change.

    A regime must last at least `min_days` observed days and shift demand by at least `min_change`.
    `min_evidence` is a chi-square statistic; on pure noise, the maximum over all dates rarely exceeds 20.
    """

    min_days: int = 60
    min_change: float = 0.03
    min_evidence: float = 35.0


def homogenize_region_days(days: DataFrame) -> DataFrame:
    """Aggregate city-days to region-days, adjusting temperature for changes in the set of reporting cities.

    A warmer or colder city joining or leaving would otherwise be mistaken for a change in demand.
    Each city contributes only its anomaly from its own monthly normal, which is added to the region's normal.
    """
    month = F.month("date")
    temp_anomaly = F.col("temp_mean_f") - F.avg("temp_mean_f").over(
        Window.partitionBy("city", month)
    )
    region_days = (
        days.withColumn("departure", temp_anomaly)
        .where(F.col("region_id").isNotNull())
        .groupBy("region_id", "date")
        .agg(
            F.avg("temp_mean_f").alias("temp_f"),
            F.avg("departure").alias("departure"),
            F.max("avg_demand_mwh").alias("demand_mwh"),
        )
    )
    monthly_normal = F.avg(F.col("temp_f") - F.col("departure")).over(
        Window.partitionBy("region_id", month)
    )
    return region_days.repartition("region_id").withColumn(
        "temp_f", monthly_normal + F.col("departure")
    )


def detect_regime_changes(
    region_days: DataFrame, thresholds: DetectionThresholds = DetectionThresholds()
) -> DataFrame:
    """Return one row per persistent change, excluding temporary changes and their reversals.

    `level_change_pct` is the mean change over the new regime's days. `kind` indicates whether
    the `level`, the `temperature_response` or `both` changed. A region without a change gets
    one row with a null date and a `kind` of `none`, or `too_few_days` if its history is too short.
    """

    def detect(region: pd.DataFrame) -> pd.DataFrame:
        has_enough_days = len(region) >= 2 * thresholds.min_days
        changes = (
            _detect_region_changes(region.sort_values("day_no"), thresholds)
            if has_enough_days
            else []
        )
        kind = "none" if has_enough_days else "too_few_days"
        no_change_row = (
            region["region_id"].iloc[0],
            None,
            kind,
            None,
            None,
            None,
            len(region),
            0,
            None,
        )
        return pd.DataFrame(changes or [no_change_row], columns=list(_CHANGE_COLUMNS))

    features = [
        feature.alias(name)
        for name, feature in regression.weather_and_calendar_terms().items()
    ]
    days = region_days.select(
        "region_id",
        "date",
        "demand_mwh",
        F.unix_date("date").alias("day_no"),
        *features,
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _CHANGE_COLUMNS.items())
    return days.groupBy("region_id").applyInPandas(detect, schema)


@dataclass(frozen=True)
class _Series:
    """A region's log demand and features. `steady` coefficients are fixed; `changing` ones may shift at a break."""

    y: np.ndarray
    steady: np.ndarray
    changing: np.ndarray

    def design(self, breaks: list[int]) -> np.ndarray:
        position = np.arange(len(self.y))[:, None]
        return np.hstack(
            [self.steady, *[self.changing * (position >= start) for start in breaks]]
        )

    def fit(self, breaks: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Fit the regression and return the coefficient changes at each break and the residuals."""
        design = self.design(breaks)
        penalty = np.diag(
            [*np.full(self.steady.shape[1], _NOISE), *_CHANGE_PENALTY * len(breaks)]
        )
        coefficients = np.linalg.solve(design.T @ design + penalty, design.T @ self.y)
        deltas = coefficients[self.steady.shape[1] :].reshape(
            len(breaks), self.changing.shape[1]
        )
        return deltas, self.y - design @ coefficients

    def best_break(self, breaks: list[int], min_days: int) -> tuple[int, float]:
        """Return the best position for an additional break and the resulting reduction in squared error.

        Each candidate needs only suffix sums, so all positions are evaluated in one vectorized pass.
        """
        left_vectors, singular_values, _ = np.linalg.svd(
            self.design(breaks), full_matrices=False
        )
        basis = left_vectors[:, singular_values > _NOISE * singular_values[0]]
        residuals = self.y - basis @ (basis.T @ self.y)

        def sum_suffix_products(right: np.ndarray) -> np.ndarray:
            return np.cumsum(
                (self.changing[:, :, None] * right[:, None, :])[::-1], axis=0
            )[::-1]

        projections = sum_suffix_products(basis)
        scores = sum_suffix_products(residuals[:, None])
        residual_gram = sum_suffix_products(
            self.changing
        ) - projections @ projections.transpose(0, 2, 1)
        gains = (
            scores * np.linalg.solve(residual_gram + np.diag(_CHANGE_PENALTY), scores)
        ).sum(axis=(1, 2))
        for boundary in (0, *breaks, len(gains)):
            gains[max(boundary - min_days + 1, 0) : boundary + min_days] = 0
        best_index = int(gains.argmax())
        return best_index, gains[best_index]


def _detect_region_changes(
    region: pd.DataFrame, thresholds: DetectionThresholds
) -> list[tuple]:
    series = _build_series(region)
    evidence = _find_breaks(series, thresholds)
    breaks = sorted(evidence)
    deltas, _ = series.fit(breaks)

    # Each regime's log demand relative to the first regime, evaluated on all of the region's days.
    regime_offsets = np.vstack(
        [np.zeros(len(region)), np.cumsum(deltas, axis=0) @ series.changing.T]
    )
    # Two regimes must differ under the weather observed in each; elsewhere their slopes are extrapolated.
    segments = np.split(regime_offsets, breaks, axis=1)
    distance = np.array(
        [
            np.sqrt(((offsets - offsets[i]) ** 2).mean(axis=1))
            for i, offsets in enumerate(segments)
        ]
    )
    is_similar = np.minimum(distance, distance.T) < thresholds.min_change

    boundaries = [0, *breaks, len(region)]
    changes = []
    for regime_no, (start, delta) in enumerate(zip(breaks, deltas), start=1):
        if is_similar[:regime_no, regime_no:].any():
            continue
        effect = series.changing[start : boundaries[regime_no + 1]] @ delta
        kind = _classify_change(abs(delta[0]), effect.std(), thresholds.min_change)
        pct_changes = 100 * np.expm1([effect.mean(), delta[1], delta[2]])
        lengths = (start - boundaries[regime_no - 1], boundaries[regime_no + 1] - start)
        changes.append(
            (
                *region.iloc[start][["region_id", "date"]],
                kind,
                *pct_changes,
                *lengths,
                evidence[start],
            )
        )
    return changes


def _build_series(region: pd.DataFrame) -> _Series:
    """Build the region's series, clipping short spikes relative to the rolling median of the residuals."""
    years = (region["day_no"] - region["day_no"].mean()) / 365.25
    features = region.drop(columns=["region_id", "date", "demand_mwh", "day_no"])
    intercept = np.ones(len(region))
    raw = _Series(
        y=np.log(region["demand_mwh"].to_numpy()),
        steady=np.column_stack([intercept, years, features]),
        changing=np.column_stack([intercept, region["below_65"], region["above_65"]]),
    )
    residuals = pd.Series(raw.fit([])[1])
    deviations = (
        residuals - residuals.rolling(21, center=True, min_periods=1).median()
    ).to_numpy()
    clip_limit = 4 * np.median(np.abs(deviations))
    return _Series(
        raw.y - deviations + deviations.clip(-clip_limit, clip_limit),
        raw.steady,
        raw.changing,
    )


def _find_breaks(series: _Series, thresholds: DetectionThresholds) -> dict[int, float]:
    """Return a mapping from each break position to its test statistic.

    Breaks are added greedily. Each is then re-estimated given the others, and dropped if no position qualifies.
    """
    variance = _long_run_variance(series.fit([])[1], (thresholds.min_days + 1) // 2)
    evidence: dict[int, float] = {}

    def add_break() -> bool:
        start, gain = series.best_break(list(evidence), thresholds.min_days)
        if gain / variance <= thresholds.min_evidence:
            return False
        evidence[start] = gain / variance
        return True

    while add_break():
        pass
    for position in list(evidence):
        del evidence[position]
        add_break()
    return evidence


def _long_run_variance(residuals: np.ndarray, window_days: int) -> float:
    """Estimate the long-run variance of the residuals, accounting for autocorrelation.

    Uses the median absolute difference between adjacent window sums, which is robust to a few true breaks.
    """
    sums = np.convolve(residuals, np.ones(window_days), "valid")
    robust_std = (
        np.median(np.abs(sums[window_days:] - sums[:-window_days]))
        / _NORMAL_MEDIAN_DEVIATION
    )
    return robust_std**2 / (2 * window_days) + _NOISE


def _classify_change(level: float, response: float, min_change: float) -> str:
    if level >= min_change and response >= min_change:
        return "both"
    return "level" if level >= response else "temperature_response"
