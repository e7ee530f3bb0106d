"""Parse the parallel arrays in weather API responses into one record per city and day."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions.dates import date_array, is_in_dates
from thermogrid.functions.parsing import parse_day, parse_number
from thermogrid.operators.city_days import KEY
from thermogrid.operators.latest import latest_per_key
from thermogrid.sources.documents import with_document

# Maps each measure column to its source array in the response's `daily` object.
DAILY_ARRAYS = {
    "temp_max_f": "temperature_2m_max",
    "temp_min_f": "temperature_2m_min",
    "temp_mean_f": "temperature_2m_mean",
    "precipitation_mm": "precipitation_sum",
    "windspeed_max_kmh": "windspeed_10m_max",
}

_ARRAY_FIELDS = ", ".join(
    f"`{name}`: array<string>" for name in ("time", *DAILY_ARRAYS.values())
)
BODY_TYPE = f"struct<daily: struct<{_ARRAY_FIELDS}>>"


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Add the parsed `daily` arrays and a `usable` flag (HTTP 200 with a JSON object body)."""
    parsed = with_document(
        payloads, F.when(F.col("http_status") == 200, F.col("body")), BODY_TYPE
    )
    document = F.col("document")
    return parsed.withColumns(
        {"usable": document.isNotNull(), "daily": document["daily"]}
    ).drop("document")


def filter_usable_responses(payloads: DataFrame) -> DataFrame:
    return parse_responses(payloads.filter(F.col("http_status") == 200)).filter(
        "usable"
    )


def explode_daily_entries(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per `daily.time` entry. Missing or short measure arrays yield nulls."""
    times = F.col("daily.time")
    arrays = [
        F.coalesce(F.col("daily")[source], F.array()).alias(name)
        for name, source in DAILY_ARRAYS.items()
    ]
    zipped = F.slice(F.arrays_zip(times.alias("time"), *arrays), 1, F.array_size(times))
    entries = responses.select(
        "fetch_id", "city", F.posexplode(zipped).alias("entry_no", "entry")
    )
    entry = F.col("entry")
    measures = [parse_number(entry[name]).alias(name) for name in DAILY_ARRAYS]
    return entries.select(
        "fetch_id",
        "entry_no",
        "city",
        parse_day(entry["time"]).alias("date"),
        *measures,
    )


def flatten(payloads: DataFrame) -> DataFrame:
    """Return the daily entries of all usable responses, deduplicating responses by `fetch_id`."""
    deduplicated = payloads.filter(F.col("http_status") == 200).dropDuplicates(
        ["fetch_id"]
    )
    return explode_daily_entries(filter_usable_responses(deduplicated))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """For each city and valid date, return the first entry from the latest response containing that date."""
    return latest_per_key(
        entries.filter(F.col("date").isNotNull()), KEY, "fetch_id", "entry_no"
    )


def filter_single_day_requests(payloads: DataFrame) -> DataFrame:
    """Filter to single-day requests and add the requested day as `date`."""
    return payloads.filter(F.col("start_date") == F.col("end_date")).withColumn(
        "date", F.col("start_date")
    )


def get_single_day_responses(requests: DataFrame, city_list: DataFrame) -> DataFrame:
    """Return the latest usable response per listed city and date.

    `has_record` is true if the response contains the requested date.
    """
    index = F.array_position("daily.time", F.col("date").cast("string")).cast("int") - 1
    indexed = filter_usable_responses(requests).withColumn("index", index)
    responses = indexed.select(
        "city",
        "date",
        "fetch_id",
        F.coalesce(F.col("index") >= 0, F.lit(False)).alias("has_record"),
        *_measures_at(F.col("index")),
    )
    return latest_per_key(responses, KEY, "fetch_id").join(
        city_list.select("city"), "city"
    )


def unanswered_cities(
    responses: DataFrame, city_list: DataFrame, days: Sequence[dt.date]
) -> DataFrame:
    """Return each listed city and `date` in `days` that is missing from the output of `get_single_day_responses`."""
    dates_by_city = (
        responses.filter(is_in_dates("date", days))
        .groupBy("city")
        .agg(F.collect_set("date").alias("answered"))
    )
    missing_dates = F.array_except(date_array(days), F.coalesce("answered", F.array()))
    return city_list.join(dates_by_city, "city", "left").select(
        "city", F.explode(missing_dates).alias("date")
    )


def get_range_responses(payloads: DataFrame, city_list: DataFrame) -> DataFrame:
    """Return the latest usable response to a multi-day request for each listed city."""
    responses = filter_usable_responses(
        payloads.filter(F.col("start_date") < F.col("end_date"))
    )
    latest = latest_per_key(
        responses.select("city", "fetch_id", "daily"), ["city"], "fetch_id"
    )
    return latest.join(city_list.select("city"), "city")


def _measures_at(index: Column) -> list[Column]:
    return [
        parse_number(F.get(F.col("daily")[source], index)).alias(name)
        for name, source in DAILY_ARRAYS.items()
    ]
