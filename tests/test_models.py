"""Tests for the models, using synthetic series with known results and held-out days from the sample tables."""

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.comparing import get_data_dir, run_sql
from thermogrid.models import forecast, load_shapes, regimes, regression, stress
from thermogrid.models.regression import (
    least_absolute_deviations,
    fit_robust_sensitivity,
)
from thermogrid.operators import sensitivity
from thermogrid.plans import reporting
from thermogrid.queries import models
from thermogrid.queries.definitions import build_sql
from thermogrid.sources.stored import create_local_dataframe

START = dt.date(2023, 1, 1)
CUTOFF = dt.date(2025, 1, 1)
DAY_NUMBERS = np.arange(900)
TEMPS = np.round(
    60 - 25 * np.cos(DAY_NUMBERS / 58.1) + np.random.default_rng(0).normal(0, 6, 900), 1
)
HEATING = np.maximum(65 - TEMPS, 0)
COOLING = np.maximum(TEMPS - 65, 0)
BASELINE_DEMAND = 1000 + 8 * HEATING + 15 * COOLING


def region_days(spark, temps=TEMPS, **demand_by_region):
    """Build a DataFrame of daily demand per region starting at `START`, omitting days with NaN demand."""
    rows = [
        {
            "region_id": region,
            "date": START + dt.timedelta(days=offset),
            "temp_f": temp,
            "demand_mwh": demand,
        }
        for region, series in demand_by_region.items()
        for offset, (temp, demand) in enumerate(zip(temps, series))
        if not np.isnan(demand)
    ]
    return create_local_dataframe(
        spark,
        rows,
        {
            "region_id": "string",
            "date": "date",
            "temp_f": "double",
            "demand_mwh": "double",
        },
    )


def add_noise(demand: np.ndarray, seed: int) -> np.ndarray:
    """Add autocorrelated noise and occasional spikes to a demand series."""
    rng = np.random.default_rng(seed)
    noise = np.convolve(rng.normal(0, 0.017, len(demand)), 0.6 ** np.arange(20))[
        : len(demand)
    ]
    return demand * np.exp(noise) * np.where(rng.random(len(demand)) < 0.01, 1.25, 1)


@pytest.fixture(scope="module")
def sample_days() -> pd.DataFrame:
    return run_sql(get_data_dir("sf0.01"), build_sql("region_days")).to_pandas()


POINTS = st.tuples(
    st.integers(55, 75), st.sampled_from([0.01, 5, 5, 7.5, 1000, 500000])
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(POINTS, min_size=3, max_size=10))
def test_median_regression_matches_brute_force_optimum(points):
    temps, y = np.array(points, dtype=float).T
    x = np.column_stack(
        [np.ones(len(y)), np.maximum(65 - temps, 0), np.maximum(temps - 65, 0)]
    )
    subsets = [
        list(indices)
        for size in (1, 2, 3)
        for indices in combinations(range(len(y)), size)
    ]
    candidate_fits = [np.linalg.lstsq(x[indices], y[indices])[0] for indices in subsets]
    best_mae = min(
        np.abs(y - x @ coefficients).mean() for coefficients in candidate_fits
    )
    assert (
        np.abs(y - x @ least_absolute_deviations(x, y)).mean()
        <= best_mae * 1.001 + 1e-5
    )


def test_median_regression_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(regression, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        least_absolute_deviations(
            np.column_stack([np.ones(900), TEMPS]), BASELINE_DEMAND
        )


def test_robust_fit_ignores_outliers_and_handles_degenerate_regions(spark):
    days_df = region_days(
        spark,
        surges=np.where(DAY_NUMBERS % 9 == 0, 3 * BASELINE_DEMAND, BASELINE_DEMAND),
        only_cold=np.where(TEMPS < 60, BASELINE_DEMAND, np.nan),
        constant=np.full(30, 5.0),
        too_short=BASELINE_DEMAND[:29],
    )
    fits = {row.region_id: row[2:] for row in fit_robust_sensitivity(days_df).collect()}
    assert fits == {
        "surges": pytest.approx(
            (1000, 8, 15, 2 * BASELINE_DEMAND[::9].sum() / 900), rel=1e-3
        ),
        "only_cold": pytest.approx((1000, 8, 0, 0), abs=1e-6),
        "constant": pytest.approx((5, 0, 0, 0), abs=1e-6),
    }


def test_least_squares_finds_balance_point_and_rejects_degenerate_fits(spark):
    v_shape = 900 + 4 * np.maximum(58 - TEMPS, 0) + 9 * np.maximum(TEMPS - 58, 0)
    fits = sensitivity.find_best_balance_point(
        region_days(spark, v_shape=v_shape, flat=np.full(900, 0.1))
    ).collect()
    assert [tuple(fit) for fit in fits] == [
        pytest.approx(("v_shape", 900, 58, 900, 4, 9, 1))
    ]

    two_temps_df = region_days(spark, np.tile([41.3, 77.7], 50), R=BASELINE_DEMAND)
    assert sensitivity.regional_sensitivity(two_temps_df).first()[1:] == (
        100,
        None,
        None,
        None,
        None,
        None,
    )


def test_forecast_does_not_leak_same_day_or_future_demand(spark):
    demand = add_noise(BASELINE_DEMAND, 1)
    model = forecast.train(region_days(spark, R=demand), CUTOFF)

    def predict(series) -> list[float]:
        forecast_df = forecast.forecast(region_days(spark, R=series), model, CUTOFF)
        return [
            mwh for _, mwh in collect_sorted_rows(forecast_df, "date", "predicted_mwh")
        ]

    first_perturbed_day = (CUTOFF - START).days + 20
    baseline = predict(demand)
    perturbed = predict(
        np.where(DAY_NUMBERS >= first_perturbed_day, 2 * demand, demand)
    )
    assert baseline[:21] == perturbed[:21] and baseline[21] != perturbed[21]


def test_edge_case_regions_get_valid_forecasts_or_are_skipped(spark):
    train_mask = DAY_NUMBERS < (CUTOFF - START).days
    days_df = region_days(
        spark,
        every_other_day=np.where(
            train_mask & (DAY_NUMBERS % 2 == 0), np.nan, BASELINE_DEMAND
        ),
        constant=np.full(900, 7.0),
        wild=np.random.default_rng(2).choice([0.01, 500000], 900),
        too_young=np.where(
            DAY_NUMBERS < train_mask.sum() - 99, np.nan, BASELINE_DEMAND
        ),
    )
    result = forecast.forecast(
        days_df, forecast.train(days_df, CUTOFF), CUTOFF
    ).toPandas()
    assert set(result["region_id"]) == {"every_other_day", "constant", "wild"}
    assert (
        np.isfinite(result["predicted_mwh"]).all()
        and (result["predicted_mwh"] > 0).all()
    )
    assert (
        stress.score(days_df, stress.train(days_df, CUTOFF), CUTOFF)
        .toPandas()["stress_score"]
        .between(0, 1)
        .all()
    )


def test_stress_scores_do_not_leak_demand_from_scored_days(spark):
    days_df = region_days(spark, R=add_noise(BASELINE_DEMAND, 3))
    doubled_df = days_df.withColumn(
        "demand_mwh",
        F.when(F.col("date") >= CUTOFF, 2).otherwise(1) * F.col("demand_mwh"),
    )
    baseline_df, perturbed_df = (
        stress.score(df, stress.train(df, CUTOFF), CUTOFF)
        for df in (days_df, doubled_df)
    )
    assert collect_sorted_rows(
        baseline_df, "date", "stress_score"
    ) == collect_sorted_rows(perturbed_df, "date", "stress_score")


def test_regime_detection_flags_only_persistent_shifts(spark):
    def build_step(start_day: int, factor: float) -> np.ndarray:
        return np.where(DAY_NUMBERS >= start_day, factor, 1)

    scenarios = {
        "plant_closed": BASELINE_DEMAND * build_step(400, 0.9),
        "two_steps": BASELINE_DEMAND * build_step(250, 1.1) * build_step(600, 1.12),
        "heat_pumps": BASELINE_DEMAND + 12 * HEATING * (DAY_NUMBERS >= 365),
        "outage": BASELINE_DEMAND * build_step(300, 0.8) * build_step(420, 1.25),
        "steady_growth": BASELINE_DEMAND * 1.04 ** (DAY_NUMBERS / 365),
        **{f"quiet_{i}": BASELINE_DEMAND for i in range(10)},
    }
    demand_by_region = {
        name: add_noise(demand, seed)
        for seed, (name, demand) in enumerate(scenarios.items())
    }
    days_df = region_days(
        spark, constant=np.full(900, 3.0), short=BASELINE_DEMAND[:2], **demand_by_region
    )
    changes_df = regimes.detect_regime_changes(days_df).withColumn(
        "day_number", F.datediff("change_date", F.lit(START))
    )
    unchanged = dict.fromkeys(
        {"constant", *scenarios} - {"plant_closed", "two_steps", "heat_pumps"}, "none"
    )
    kind_by_region = dict(
        collect_sorted_rows(
            changes_df.where("change_date IS NULL"), "region_id", "kind"
        )
    )
    assert kind_by_region == unchanged | {"short": "too_few_days"}
    assert collect_sorted_rows(
        changes_df.dropna(), "region_id", "day_number", "kind", "level_change_pct"
    ) == [
        (
            "heat_pumps",
            pytest.approx(365, abs=5),
            "temperature_response",
            pytest.approx(10, abs=3),
        ),
        ("plant_closed", pytest.approx(400, abs=5), "level", pytest.approx(-10, abs=2)),
        ("two_steps", pytest.approx(250, abs=5), "level", pytest.approx(10, abs=2)),
        ("two_steps", pytest.approx(600, abs=5), "level", pytest.approx(12, abs=2)),
    ]


def test_newly_reporting_city_does_not_trigger_regime_change(spark):
    base_df = region_days(spark, R=add_noise(BASELINE_DEMAND, 4)).withColumnRenamed(
        "demand_mwh", "avg_demand_mwh"
    )
    valley_df = base_df.withColumns(
        {"city": F.lit("Valley"), "temp_mean_f": F.col("temp_f")}
    )
    summit_df = base_df.withColumns(
        {"city": F.lit("Summit"), "temp_mean_f": F.col("temp_f") - 20}
    )
    days_df = valley_df.unionByName(summit_df.where("date >= '2024-01-01'"))
    unadjusted_df = days_df.groupBy("region_id", "date").agg(
        F.avg("temp_mean_f").alias("temp_f"),
        F.max("avg_demand_mwh").alias("demand_mwh"),
    )
    assert regimes.detect_regime_changes(unadjusted_df).dropna().count() > 0
    assert collect_sorted_rows(
        regimes.detect_regime_changes(regimes.homogenize_region_days(days_df)), "kind"
    ) == [("none",)]


def assert_converged_clustering(assignments: pd.DataFrame, days: pd.DataFrame) -> None:
    monthly_means = (
        days.groupby(["city", [date.month for date in days["date"]]])["avg_demand_mwh"]
        .mean()
        .unstack()
        .dropna()
    )
    profiles = monthly_means.div(monthly_means.mean(axis=1), axis=0).round(12)
    assignments = assignments.set_index("city").sort_index()
    assert list(assignments.index) == list(profiles.index)
    assert sorted(set(assignments["cluster_no"])) == list(
        range(min(4, len(profiles.drop_duplicates())))
    )
    assert len(profiles.join(assignments["cluster_no"]).drop_duplicates()) == len(
        profiles.drop_duplicates()
    )

    centroids = profiles.groupby(assignments["cluster_no"]).mean().to_numpy()
    sq_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(assignments)), assignments["cluster_no"]
    ]
    np.testing.assert_allclose(
        assignments["distance"], np.sqrt(assigned_sq_distances), atol=1e-9
    )
    assert sq_distances.min(axis=1).sum() >= 0.99 * assigned_sq_distances.sum() - 1e-18


@pytest.mark.parametrize("peaks", [[0.0, 0.5], [0.0, 1e-7, 2e-7, 3e-7, 9.0]])
def test_no_empty_clusters_with_few_or_near_identical_profiles(spark, lake, peaks):
    rows = [
        {
            "city": f"{peak}x{scale}",
            "date": dt.date(2024, month, 1),
            "avg_demand_mwh": scale * (1 + peak * (month == 7)),
        }
        for peak in peaks
        for scale in (0.1, 30.0, 7000.0)
        for month in range(1, 13)
    ]
    days_df = create_local_dataframe(
        spark, rows[1:], {"city": "string", "date": "date", "avg_demand_mwh": "double"}
    )
    assert_converged_clustering(
        reporting.cluster_load_shapes(lake, days_df).toPandas(), pd.DataFrame(rows[1:])
    )
    assert spark.read.parquet(
        lake.path("models", "load_shapes", "centres")
    ).count() == min(4, len(peaks))


def test_clustering_at_iteration_limit_raises_unless_within_tolerance(
    spark, monkeypatch
):
    profiles = np.random.default_rng(0).random((400, 12)).tolist()
    profiles_df = create_local_dataframe(
        spark,
        [{"profile": profile} for profile in profiles],
        {"profile": "array<double>"},
    )
    for name in ("_STEPS", "_ATTEMPTS"):
        monkeypatch.setattr(load_shapes, name, 1)
    monkeypatch.setattr(load_shapes, "MAX_GAIN", 0.0001)
    with pytest.raises(RuntimeError, match="converge"):
        load_shapes.assign_clusters(profiles_df)
    monkeypatch.setattr(load_shapes, "MAX_GAIN", 0.5)
    assert load_shapes.assign_clusters(profiles_df).count() == 400
