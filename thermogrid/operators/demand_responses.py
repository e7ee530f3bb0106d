"""Parse demand API responses, one per region and day, into readings and daily statistics."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions.dates import date_array
from thermogrid.functions.parsing import label_day, parse_number
from thermogrid.operators import sites
from thermogrid.operators.inventory import collect_distinct_dates
from thermogrid.operators.readings import DEMAND_SERIES, daily_statistics
from thermogrid.sources.documents import with_document

HOURS_PER_REQUEST = 24

BODY_TYPE = "struct<response: struct<data: array<struct<period: string, type: string, value: string>>>>"


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Add the parsed `data` array and a `usable` flag, true if the status is 200 and the body is a JSON object."""
    parsed = with_document(
        payloads, F.when(F.col("http_status") == 200, F.col("body")), BODY_TYPE
    )
    document = F.col("document")
    return parsed.withColumns(
        {"usable": document.isNotNull(), "data": document["response"]["data"]}
    ).drop("document")


def flatten(payloads: DataFrame) -> DataFrame:
    """Deduplicate usable responses by `fetch_id` and explode all their entries into typed rows."""
    deduplicated = payloads.filter(F.col("http_status") == 200).dropDuplicates(
        ["fetch_id"]
    )
    entries = parse_responses(deduplicated).select(
        "fetch_id",
        "region_id",
        "request_date",
        F.posexplode("data").alias("entry_no", "entry"),
    )
    return entries.select(
        "fetch_id",
        "entry_no",
        "region_id",
        "request_date",
        "entry.period",
        F.col("entry.type").alias("series_type"),
        parse_number(F.col("entry.value")).alias("demand_mwh"),
    )


def take_first_hours(
    data: Column, day: Column, max_hours: int = HOURS_PER_REQUEST
) -> Column:
    """Return the first `max_hours` demand readings of `day` by period, then position, including null values."""

    def to_demand_reading(reading: Column, position: Column) -> Column:
        period = reading["period"]
        value = reading["value"]
        is_demand_for_day = (reading["type"] == DEMAND_SERIES) & (
            label_day(period) == day
        )
        return F.when(
            is_demand_for_day,
            F.struct(
                period.alias("period"), position.alias("entry_no"), value.alias("value")
            ),
        )

    return F.slice(
        F.sort_array(F.array_compact(F.transform(data, to_demand_reading))),
        1,
        max_hours,
    )


def get_request_readings(payloads: DataFrame) -> DataFrame:
    """Return the first `HOURS_PER_REQUEST` readings from each request's latest usable response.

    A request with no readings keeps one row with a null `period`. Responses are truncated
    before the shuffle, so frequently re-requested regions do not cause skew.
    """
    responses = parse_responses(payloads).select(
        "region_id",
        F.col("request_date").alias("date"),
        F.col("http_status").eqNullSafe(200).alias("answered"),
        F.when(F.col("usable"), F.col("fetch_id")).alias("fetch_id"),
        take_first_hours(F.col("data"), F.col("request_date")).alias("readings"),
    )
    requests = responses.groupBy("region_id", "date").agg(
        F.bool_or("answered").alias("answered"),
        F.max("fetch_id").alias("fetch_id"),
        F.max_by("readings", "fetch_id").alias("readings"),
    )
    exploded = requests.withColumn("reading", F.explode_outer("readings"))
    demand = parse_number(F.col("reading.value")).alias("demand_mwh")
    return exploded.select(
        "region_id", "date", "answered", "fetch_id", "reading.*", demand
    )


def _is_bad_value() -> Column:
    return F.col("value").isNotNull() & F.col("demand_mwh").isNull()


def get_landed_readings(payloads: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return the readings that roll up to the landed region-days.

    Excludes requests that contain an unparseable value or whose region has no mapped cities.
    """
    has_bad_value = F.bool_or(_is_bad_value()).over(
        Window.partitionBy("region_id", "date")
    )
    readings = (
        get_request_readings(payloads)
        .withColumn("lost", has_bad_value)
        .filter(~F.col("lost") & F.col("period").isNotNull())
    )
    return readings.join(
        sites.count_cities_per_region(region_map), "region_id", "left_semi"
    ).drop("answered", "value", "lost")


def request_outcomes(payloads: DataFrame) -> DataFrame:
    """Return one row per requested region and date, with its daily statistics or `failure` reason."""
    readings = get_request_readings(payloads)
    failure = (
        F.when(~F.bool_or("answered"), "no_answer")
        .when(F.max("fetch_id").isNull(), "invalid_body")
        .when(F.bool_or(_is_bad_value()), "bad_value")
    )
    return readings.groupBy("region_id", "date").agg(
        failure.alias("failure"), *daily_statistics(F.col("demand_mwh"))
    )


def energy_records(outcomes: DataFrame, region_map: DataFrame) -> DataFrame:
    """Fan out the statistics of each successful request to every city in its region."""
    return sites.fan_out(
        outcomes.filter(F.col("failure").isNull()).drop("failure"), region_map
    )


def skipped_regions(
    outcomes: DataFrame, region_map: DataFrame, days: Sequence[dt.date]
) -> DataFrame:
    """Return each mapped region and date in `days` that has no successful request, with the `reason`."""
    # `outcomes` has one row per region and day, so the map size is bounded by the number of dates.
    failure_by_day = F.map_from_entries(F.collect_list(F.struct("date", "failure")))
    requested_regions = outcomes.groupBy("region_id").agg(
        failure_by_day.alias("by_day")
    )
    failures = F.col("by_day")
    successful_days = F.map_keys(
        F.map_filter(failures, lambda day, failure: failure.isNull())
    )
    skipped_days = F.transform(
        F.array_except(date_array(days), F.coalesce(successful_days, F.array())),
        lambda day: F.struct(
            day.alias("date"),
            F.coalesce(failures[day], F.lit("no_answer")).alias("reason"),
        ),
    )
    regions = sites.count_cities_per_region(region_map).join(
        requested_regions, "region_id", "left"
    )
    return regions.select("region_id", F.inline(skipped_days)).select(
        "date", "region_id", "reason"
    )


def skipped_cities(payloads: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return the cities with no demand record on a date requested for any region, with the `reason`."""
    regions = skipped_regions(
        request_outcomes(payloads),
        region_map,
        collect_distinct_dates(payloads, "request_date"),
    )
    return sites.fan_out(regions, region_map)
