"""Approximate percentiles and distinct counts using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.functions import dates
from thermogrid.operators import city_days
from thermogrid.sources.schemas import MAIN_MEASURE

# Gives a rank error of 0.05 percentage points.
PERCENTILE_ACCURACY = 2_000

# 2^15 registers: a standard error of 0.6% in at most 32 KB.
SKETCH_BITS = 15


def monthly_percentiles(
    days: DataFrame, percents: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate monthly temperature and demand percentiles across all cities."""
    quantiles = [percent / 100 for percent in percents]
    measures = list(MAIN_MEASURE.values())
    monthly_stats = days.groupBy(
        dates.month_start(F.col("date")).alias("month_start")
    ).agg(
        F.count("*").alias("city_days"),
        *[
            F.percentile_approx(measure, quantiles, PERCENTILE_ACCURACY).alias(measure)
            for measure in measures
        ],
    )
    estimates = monthly_stats.unpivot(
        ["month_start", "city_days"], measures, "measure", "estimates"
    ).select("*", F.posexplode("estimates").alias("position", "estimate"))
    pct = F.get(F.lit(list(percents)), "position").alias("pct")
    return estimates.select("month_start", "measure", pct, "city_days", "estimate")


def coverage_sketches(records: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of cities and city-days per `dataset` and month."""
    return (
        city_days.filter_valid_keys(records)
        .groupBy("dataset", dates.month_start(F.col("date")).alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("city"), SKETCH_BITS).alias("cities"),
            F.hll_sketch_agg(F.xxhash64("city", "date"), SKETCH_BITS).alias(
                "city_days"
            ),
        )
    )


def coverage(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate distinct counts per month, per year and overall (`all`)."""
    month = F.col("month_start")
    periods = F.explode(
        F.array(F.date_format(month, "yyyy-MM"), dates.format_year(month), F.lit("all"))
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("cities", "city_days")
    ]
    return (
        sketches.withColumn("period", periods)
        .groupBy("dataset", "period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )
