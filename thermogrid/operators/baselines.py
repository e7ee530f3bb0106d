"""Per-city demand baselines, with daily, seasonal and yearly comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions import dates, temperature
from thermogrid.functions.exact import sum_error_bound

DEMAND_COLUMN = "avg_demand_mwh"
TEMP_COLUMN = "temp_mean_f"


def monthly_baselines(days: DataFrame) -> DataFrame:
    """Compute demand statistics per city and calendar month, including the ratio to the city's overall mean."""
    # An exact median cannot be pre-aggregated, so shuffle once by city for both the aggregation and the window.
    monthly_stats = (
        days.repartition("city")
        .groupBy("city", F.month("date").alias("month_no"))
        .agg(
            F.count("*").alias("days"),
            F.avg(DEMAND_COLUMN).alias("mean_mwh"),
            F.median(DEMAND_COLUMN).alias("median_mwh"),
            F.stddev_samp(DEMAND_COLUMN).alias("stddev_mwh"),
            F.avg(TEMP_COLUMN).alias("avg_temp_f"),
        )
    )
    city_window = Window.partitionBy("city")
    overall_mean = F.sum(F.col("mean_mwh") * F.col("days")).over(city_window) / F.sum(
        "days"
    ).over(city_window)
    return monthly_stats.withColumn("demand_index", F.col("mean_mwh") / overall_mean)


def january_july_contrast(days: DataFrame) -> DataFrame:
    """Classify cities as winter- or summer-peaking by comparing January and July demand. Ties go to January."""
    month = F.month("date")

    def monthly_mean(month_no: int, measure: str) -> Column:
        return F.avg(F.when(month == month_no, F.col(measure)))

    means = (
        days.filter(month.isin(1, 7))
        .groupBy("city")
        .agg(
            monthly_mean(1, DEMAND_COLUMN).alias("january_mwh"),
            monthly_mean(7, DEMAND_COLUMN).alias("july_mwh"),
            monthly_mean(1, TEMP_COLUMN).alias("january_temp_f"),
            monthly_mean(7, TEMP_COLUMN).alias("july_temp_f"),
            (2 * sum_error_bound(F.col(DEMAND_COLUMN)) / F.count("*")).alias("noise"),
        )
    )
    january = F.col("january_mwh")
    july = F.col("july_mwh")
    return (
        means.dropna(subset=["january_mwh", "july_mwh"])
        .withColumns(
            {
                "july_to_january": F.try_divide(july, january),
                "peak_month": F.when(july - january > F.col("noise"), "July").otherwise(
                    "January"
                ),
            }
        )
        .drop("noise")
    )


def detect_demand_spikes(days: DataFrame, z_threshold: float = 2.0) -> DataFrame:
    """Return days whose demand z-score for the city and season exceeds `z_threshold`, flagging temperature outliers."""
    season_window = Window.partitionBy("city", "season")

    def z_score(measure: str) -> Column:
        # Compare min and max to detect a constant series, whose computed stddev may be floating-point noise.
        varies = F.min(measure).over(season_window) < F.max(measure).over(season_window)
        deviation = F.col(measure) - F.avg(measure).over(season_window)
        return F.when(
            varies, F.try_divide(deviation, F.stddev_samp(measure).over(season_window))
        )

    scored = days.select(
        "city",
        "date",
        dates.season(F.col("date")).alias("season"),
        TEMP_COLUMN,
        DEMAND_COLUMN,
    ).withColumns(
        {
            "norm_mwh": F.avg(DEMAND_COLUMN).over(season_window),
            "demand_z": z_score(DEMAND_COLUMN),
            "temp_z": z_score(TEMP_COLUMN),
        }
    )
    temp_z = F.col("temp_z")
    weather = (
        F.when(temp_z > z_threshold, "warm_outlier")
        .when(temp_z < -z_threshold, "cold_outlier")
        .otherwise("normal")
    )
    return scored.filter(F.col("demand_z") > z_threshold).withColumn("weather", weather)


def extreme_day_uplift(days: DataFrame) -> DataFrame:
    """Compare mean demand on hot and on cold days with moderate days, per city and season."""
    day_type = temperature.classify_day(F.col(TEMP_COLUMN))
    agg_exprs = []
    for name in ("hot", "cold", "moderate"):
        demand = F.when(day_type == name, F.col(DEMAND_COLUMN))
        agg_exprs += [
            F.count(demand).alias(f"{name}_days"),
            F.avg(demand).alias(f"{name}_mwh"),
        ]
    seasonal_stats = days.groupBy(
        "city", dates.season(F.col("date")).alias("season")
    ).agg(*agg_exprs)

    extremes = F.stack(
        F.lit(2),
        F.lit("hot"),
        "hot_days",
        "hot_mwh",
        F.lit("cold"),
        "cold_days",
        "cold_mwh",
    )
    unpivoted = seasonal_stats.select(
        "city",
        "season",
        extremes.alias("kind", "extreme_days", "extreme_mwh"),
        "moderate_days",
        "moderate_mwh",
    )
    ratio = F.try_divide("extreme_mwh", "moderate_mwh")
    return unpivoted.filter(F.col("extreme_days") > 0).withColumn("demand_ratio", ratio)


def lagged_correlation(days: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Compute the Pearson correlation of demand with same-day and lagged temperature, per city and season."""
    city_window = Window.partitionBy("city").orderBy("date")

    def lagged_temperature(lag_days: int) -> Column:
        # If the series has gaps, the target date can be in any of the preceding `lag_days` rows.
        target_date = F.date_sub("date", lag_days)
        return F.coalesce(
            *[
                F.when(F.col(f"date_{offset}") == target_date, F.col(f"temp_{offset}"))
                for offset in range(1, lag_days + 1)
            ]
        )

    lags = range(1, max_lag_days + 1)
    with_lags = days.select(
        "city",
        "date",
        TEMP_COLUMN,
        DEMAND_COLUMN,
        *[
            F.lag("date", offset).over(city_window).alias(f"date_{offset}")
            for offset in lags
        ],
        *[
            F.lag(TEMP_COLUMN, offset).over(city_window).alias(f"temp_{offset}")
            for offset in lags
        ],
    )
    pairs = with_lags.select(
        "city",
        dates.season(F.col("date")).alias("season"),
        DEMAND_COLUMN,
        F.posexplode(F.array(F.col(TEMP_COLUMN), *map(lagged_temperature, lags))).alias(
            "lag_days", "temp"
        ),
    ).filter(F.col("temp").isNotNull())

    both_vary = (F.min("temp") < F.max("temp")) & (
        F.min(DEMAND_COLUMN) < F.max(DEMAND_COLUMN)
    )
    pearson = F.try_divide(
        F.covar_pop("temp", DEMAND_COLUMN),
        F.stddev_pop("temp") * F.stddev_pop(DEMAND_COLUMN),
    )
    return pairs.groupBy("city", "season", "lag_days").agg(
        F.count("*").alias("pairs"), F.when(both_vary, pearson).alias("correlation")
    )


def year_over_year(days: DataFrame) -> DataFrame:
    """Compare each city's year with the prior year, using only the calendar days present in both."""
    # Ordering by calendar day first puts the same day of the prior year in the preceding row.
    calendar_day = F.month("date") * 100 + F.dayofmonth("date")
    calendar_window = Window.partitionBy("city").orderBy(calendar_day, "date")
    prior_cols = {
        f"prior_{name}": F.lag(name).over(calendar_window)
        for name in ("date", DEMAND_COLUMN, TEMP_COLUMN)
    }
    has_prior_year = (F.add_months("prior_date", 12) == F.col("date")) & (
        F.day("prior_date") == F.day("date")
    )
    pairs = days.withColumns(prior_cols).filter(has_prior_year)
    yearly_stats = pairs.groupBy(
        "city", dates.format_year(F.col("date")).alias("year")
    ).agg(
        F.count("*").alias("matched_days"),
        F.avg(DEMAND_COLUMN).alias("demand_mwh"),
        F.avg(f"prior_{DEMAND_COLUMN}").alias("prior_demand_mwh"),
        F.avg(TEMP_COLUMN).alias("temp_f"),
        F.avg(f"prior_{TEMP_COLUMN}").alias("prior_temp_f"),
    )
    return yearly_stats.withColumn(
        "demand_ratio", F.try_divide("demand_mwh", "prior_demand_mwh")
    )


def rolling_baseline(days: DataFrame, window_days: int = 28) -> DataFrame:
    """Compare each city-day with its trailing average and flag record highs, without using future data."""
    city_window = Window.partitionBy("city").orderBy("day_no")
    trailing_window = city_window.rangeBetween(-window_days, -1)
    prior_max = F.max(DEMAND_COLUMN).over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_baseline = days.withColumn("day_no", F.unix_date("date")).withColumns(
        {
            "baseline_days": F.count("*").over(trailing_window).cast("int"),
            "baseline_mwh": F.avg(DEMAND_COLUMN).over(trailing_window),
            "baseline_temp_f": F.avg(TEMP_COLUMN).over(trailing_window),
            "is_record": F.coalesce(F.col(DEMAND_COLUMN) > prior_max, F.lit(False)),
        }
    )
    ratio = F.try_divide(DEMAND_COLUMN, "baseline_mwh").alias("demand_ratio")
    return with_baseline.select(
        "city",
        "date",
        DEMAND_COLUMN,
        "baseline_days",
        "baseline_mwh",
        "baseline_temp_f",
        ratio,
        "is_record",
    )
