"""Temperature sensitivity of regional demand.

The model is `demand = base + heating * H + cooling * C`, where H and C are the degrees below and
above a balance point. Least squares needs only means and covariances, so all regions are fitted
in a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions import dates
from thermogrid.functions.temperature import BALANCE_F, cooling_degrees, heating_degrees
from thermogrid.operators.percentiles import discrete_percentile

# Floating-point tolerances: absolute in degrees, and relative to a variance.
_TEMP_TOLERANCE_F = 1e-9
_RELATIVE_TOLERANCE = 1e-12


def with_degree_days(
    region_days: DataFrame, balance_f: Column | float = BALANCE_F
) -> DataFrame:
    temp = F.col("temp_f")
    return region_days.withColumns(
        {"h": heating_degrees(temp, balance_f), "c": cooling_degrees(temp, balance_f)}
    )


def fit_degree_model(degree_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the degree-day model to each group of `with_degree_days` rows.

    Returns `days`, the means `mean_h`, `mean_c` and `mean_mwh`, and `base`, `heating`, `cooling` and
    `r_squared`. The last four are null if the fit is not unique; `r_squared` is also null if demand is constant.
    """
    moments = degree_days.groupBy(*keys).agg(
        F.count("*").alias("days"),
        F.avg("h").alias("mean_h"),
        F.avg("c").alias("mean_c"),
        F.avg("demand_mwh").alias("mean_mwh"),
        F.var_pop("h").alias("hh"),
        F.var_pop("c").alias("cc"),
        F.var_pop("demand_mwh").alias("dd"),
        F.covar_pop("h", "demand_mwh").alias("hd"),
        F.covar_pop("c", "demand_mwh").alias("cd"),
        (F.least(F.max("h"), F.max("c")) > _TEMP_TOLERANCE_F).alias("both_sides"),
        (F.min("demand_mwh") < F.max("demand_mwh")).alias("varies"),
    )
    var_h, var_c, cov_hd, cov_cd, mean_h, mean_c = map(
        F.col, ("hh", "cc", "hd", "cd", "mean_h", "mean_c")
    )
    # No day has both heating and cooling degrees, so their covariance follows from the means.
    cov_hc = -mean_h * mean_c
    determinant = var_h * var_c - cov_hc * cov_hc
    has_unique_fit = F.col("both_sides") & (
        determinant > _RELATIVE_TOLERANCE * var_h * var_c
    )
    slopes = moments.withColumns(
        {
            "heating": F.when(
                has_unique_fit,
                F.try_divide(cov_hd * var_c - cov_cd * cov_hc, determinant),
            ),
            "cooling": F.when(
                has_unique_fit,
                F.try_divide(cov_cd * var_h - cov_hd * cov_hc, determinant),
            ),
        }
    )
    heating = F.col("heating")
    cooling = F.col("cooling")
    base = (F.col("mean_mwh") - heating * mean_h - cooling * mean_c).alias("base")
    r_squared = F.when(
        F.col("varies"), F.try_divide(heating * cov_hd + cooling * cov_cd, F.col("dd"))
    ).alias("r_squared")
    return slopes.select(
        *keys, "days", "mean_h", "mean_c", "mean_mwh", base, heating, cooling, r_squared
    )


def regional_sensitivity(region_days: DataFrame) -> DataFrame:
    """Estimate each region's added demand per 10 heating or cooling degrees, in MWh and as a percentage of its mean."""
    fits = fit_degree_model(with_degree_days(region_days), ["region_id"])
    slope_cols = ("heating", "cooling")
    return fits.select(
        "region_id",
        "days",
        F.col("base").alias("base_mwh"),
        *[(10 * F.col(name)).alias(f"{name}_mwh_per_10f") for name in slope_cols],
        *[
            (100 * 10 * F.col(name) / F.col("mean_mwh")).alias(f"{name}_pct_per_10f")
            for name in slope_cols
        ],
    )


def yearly_trend(region_days: DataFrame) -> DataFrame:
    """Compute degree days, heating and cooling slopes, and year-over-year slope changes per region and year."""
    degree_days = with_degree_days(region_days).withColumn(
        "year", dates.format_year(F.col("date"))
    )
    year = F.col("year").cast("int")
    window = Window.partitionBy("region_id").orderBy("year")
    has_prev_year = F.lag(year).over(window) == year - 1
    slope_cols = ("heating", "cooling")
    return fit_degree_model(degree_days, ["region_id", "year"]).select(
        "region_id",
        "year",
        "days",
        (F.col("mean_h") * F.col("days")).alias("heating_degree_days"),
        (F.col("mean_c") * F.col("days")).alias("cooling_degree_days"),
        *[F.col(name).alias(f"{name}_mwh_per_f") for name in slope_cols],
        *[
            F.when(has_prev_year, F.col(name) - F.lag(name).over(window)).alias(
                f"{name}_change"
            )
            for name in slope_cols
        ],
    )


def find_best_balance_point(
    region_days: DataFrame, lowest_f: int = 50, highest_f: int = 75
) -> DataFrame:
    """Return each region's best-fitting integer balance point and its fit. Ties resolve to the lowest point."""
    # Repartition by region before exploding the candidate points so the replicated rows are not shuffled.
    candidates = region_days.repartition("region_id").withColumn(
        "balance_f", F.explode(F.sequence(F.lit(lowest_f), F.lit(highest_f)))
    )
    fits = fit_degree_model(
        with_degree_days(candidates, F.col("balance_f")), ["region_id", "balance_f"]
    )
    region_window = Window.partitionBy("region_id")
    is_best_fit = (
        F.col("r_squared")
        >= F.max("r_squared").over(region_window) - _RELATIVE_TOLERANCE
    )
    best_fits = (
        fits.withColumn("among_best", is_best_fit)
        .filter("among_best")
        .withColumn("chosen_f", F.min("balance_f").over(region_window))
        .filter(F.col("balance_f") == F.col("chosen_f"))
    )
    return best_fits.select(
        "region_id",
        "days",
        "balance_f",
        F.col("base").alias("base_mwh"),
        F.col("heating").alias("heating_mwh_per_f"),
        F.col("cooling").alias("cooling_mwh_per_f"),
        "r_squared",
    )


def normalize_for_weather(region_days: DataFrame) -> DataFrame:
    """Compute actual and weather-normalized mean demand per region and year, using monthly degree-day normals."""
    degree_days = with_degree_days(region_days).repartition("region_id")
    monthly_totals = degree_days.groupBy(
        "region_id", dates.month_start(F.col("date")).alias("month_start")
    ).agg(
        F.count("*").alias("days"),
        *[F.sum(name).alias(name) for name in ("h", "c", "demand_mwh")],
    )
    calendar_month_window = Window.partitionBy("region_id", F.month("month_start"))

    def compute_degree_deficit(degree_col: str) -> Column:
        daily_normal = F.sum(degree_col).over(calendar_month_window) / F.sum(
            "days"
        ).over(calendar_month_window)
        return daily_normal * F.col("days") - F.col(degree_col)

    yearly_totals = (
        monthly_totals.withColumns(
            {"h_gap": compute_degree_deficit("h"), "c_gap": compute_degree_deficit("c")}
        )
        .groupBy("region_id", dates.format_year(F.col("month_start")).alias("year"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("days", "demand_mwh", "h_gap", "c_gap")
            ]
        )
    )
    slopes = fit_degree_model(degree_days, ["region_id"]).select(
        "region_id", "heating", "cooling"
    )
    normalized = (
        F.col("demand_mwh")
        + F.col("heating") * F.col("h_gap")
        + F.col("cooling") * F.col("c_gap")
    )
    return yearly_totals.join(slopes, "region_id").select(
        "region_id",
        "year",
        "days",
        (F.col("demand_mwh") / F.col("days")).alias("actual_mwh"),
        (normalized / F.col("days")).alias("normalized_mwh"),
    )


def response_curve(city_days: DataFrame, bin_width_f: int = 5) -> DataFrame:
    """Compute the mean and 95th percentile of city-day demand per region and temperature bin."""
    keys = ["region_id", "bin_from_f"]
    bin_from = (
        (F.floor(F.col("temp_mean_f") / bin_width_f) * bin_width_f)
        .cast("int")
        .alias("bin_from_f")
    )
    demand_counts = (
        city_days.filter(F.col("region_id").isNotNull())
        .groupBy("region_id", bin_from, "date", "avg_demand_mwh")
        .count()
    )
    bin_stats = demand_counts.groupBy(*keys).agg(
        F.sum("count").alias("city_days"),
        F.count_distinct("date").alias("dates"),
        (F.sum(F.col("avg_demand_mwh") * F.col("count")) / F.sum("count")).alias(
            "mean_mwh"
        ),
    )
    percentiles = discrete_percentile(
        demand_counts, keys, "avg_demand_mwh", percent=95, bucket_width=1000.0
    )
    return bin_stats.join(percentiles.withColumnRenamed("percentile", "p95_mwh"), keys)
