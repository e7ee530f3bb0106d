"""The analytics stage: the standard reports and the models, stored in the lake."""

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.functions import temperature
from thermogrid.models import forecast, load_shapes, stress
from thermogrid.operators import reports, sketches
from thermogrid.session import limit_task_size, run_concurrently
from thermogrid.sources import catalog
from thermogrid.sources.lake import Lake
from thermogrid.sources.stored import create_local_dataframe, store
from thermogrid.sources.workspace import cached

logger = logging.getLogger(__name__)


def run_reports(lake: Lake, table_name: str | None = None) -> DataFrame:
    """Publish the curated table for SQL, store each standard report in its own folder and count what was stored."""
    # Not cached: each report reads few of the columns, and the table may dwarf the cluster's memory.
    days = lake.spark.table(catalog.publish(lake.curated, table_name))
    stored: dict[Callable, DataFrame] = {}

    def store_all(results: Mapping[Callable, DataFrame]) -> None:
        steps = [
            partial(
                store, rows, lake.path("reports", report.__name__), compression="zstd"
            )
            for report, rows in results.items()
        ]
        stored.update(zip(results, run_concurrently(lake.spark, steps)))

    # A sort spills in a large task, whereas a summary shuffles the less, the more days a task reads.
    with limit_task_size(lake.spark):
        store_all({report: report(days) for report in reports.DETAIL_REPORTS})
    # The table's hot and cold days have just been listed, so the top ones need no further scan of it.
    mean = F.col("temp_mean_f")
    flags = {
        "is_hot_day": temperature.is_hot(mean),
        "is_cold_day": temperature.is_cold(mean),
    }
    top_days = reports.top_extreme_days(
        stored[reports.extreme_weather_days].withColumns(flags)
    )
    with cached(reports.season_totals(days)) as totals:
        # The first summary fills the cache. Started together, each of them would run a stage to fill it.
        first, *others = reports.SUMMARY_REPORTS
        store_all(
            {reports.top_extreme_days: top_days, first: first(totals, condensed=True)}
        )
        store_all({report: report(totals, condensed=True) for report in others})
    return _count_report_rows(
        lake.spark,
        {report.__name__: stored[report] for report in reports.STANDARD_REPORTS},
    )


def _count_report_rows(
    spark: SparkSession, results: Mapping[str, DataFrame]
) -> DataFrame:
    """The rows and distinct cities of each result, in the given order, counted in one aggregation."""
    rows = [
        result.select(
            F.lit(position).alias("position"), "city", F.lit(True).alias("is_row")
        )
        for position, result in enumerate(results.values())
    ]
    # A placeholder for each result keeps the empty ones in the count.
    placeholders = spark.range(len(results), numPartitions=1).select(
        F.col("id").cast("int").alias("position")
    )
    everything = reduce(DataFrame.unionByName, rows).unionByName(
        placeholders, allowMissingColumns=True
    )
    sizes = everything.groupBy("position").agg(
        F.count("is_row").alias("result_rows"), F.count_distinct("city").alias("cities")
    )
    report = F.lit(list(results))[F.col("position")].alias("report")
    return (
        sizes.coalesce(1)
        .sortWithinPartitions("position")
        .select(report, "result_rows", "cities")
    )


def report_coverage(lake: Lake, records: DataFrame) -> DataFrame:
    """Store one sketch per dataset and month, and estimate the coverage of longer periods from those alone."""
    return sketches.coverage(
        store(
            sketches.coverage_sketches(records),
            lake.path("reports", "coverage_sketches"),
        )
    )


def backtest_forecast(lake: Lake, region_days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train the forecast on the days before `cutoff`, store it, predict the later days from it and store its error."""
    with cached(region_days):
        model = store(
            forecast.train(region_days, cutoff),
            lake.path("models", "forecast", "model"),
        )
        forecasts = store(
            forecast.forecast(region_days, model, cutoff),
            lake.path("models", "forecast", "predictions"),
        )
    errors = store(
        forecast.errors(forecasts), lake.path("models", "forecast", "errors")
    )
    logger.info("Forecast errors: %s", errors.first().asDict())
    return forecasts


def backtest_stress(lake: Lake, region_days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train the stress model on the days before `cutoff`, store it, score the later days from it and store its AUC."""
    with cached(region_days):
        model = store(
            stress.train(region_days, cutoff), lake.path("models", "stress", "model")
        )
        scores = store(
            stress.score(region_days, model, cutoff),
            lake.path("models", "stress", "scores"),
        )
    quality = {"area_under_roc": stress.area_under_roc(scores)}
    store(
        create_local_dataframe(lake.spark, [quality], {"area_under_roc": "double"}),
        lake.path("models", "stress", "quality"),
    )
    logger.info("Stress model: %s", quality)
    return scores


def cluster_load_shapes(
    lake: Lake, days: DataFrame, clusters: int = load_shapes.CLUSTERS
) -> DataFrame:
    """Cluster the cities' yearly demand profiles, store the profiles and the centres, and return the members."""
    profiles = store(
        load_shapes.yearly_profiles(days),
        lake.path("models", "load_shapes", "profiles"),
    )
    assigned = load_shapes.assign_clusters(profiles, clusters)
    centres = store(
        load_shapes.centres(assigned), lake.path("models", "load_shapes", "centres")
    )
    return load_shapes.memberships(assigned, centres)
