"""Queries that ingest API responses into the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from thermogrid.operators import (
    city_days,
    demand_responses,
    reliability,
    sites,
    weather_responses,
)
from thermogrid.plans import end_to_end, landing
from thermogrid.plans.ingest import ingest
from thermogrid.plans.run_log import RunLog
from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import ENERGY, RAW_RECORD_SCHEMAS, WEATHER
from thermogrid.sources.tables import read_feeds, read_table


def site_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's coordinates and grid region, and whether it is in both the city list and region map."""
    return sites.site_dimension(
        read_table(spark, tables_dir, "city_list"),
        read_table(spark, tables_dir, "region_map"),
    )


def cities_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the regions to request, each with the cities that share its demand."""
    return sites.cities_by_region(read_table(spark, tables_dir, "region_map"))


def weather_payload_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten each valid weather response into one row per day."""
    return weather_responses.flatten(read_table(spark, tables_dir, "weather_payloads"))


def demand_payload_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten each valid demand response into one row per reading."""
    return demand_responses.flatten(read_table(spark, tables_dir, "demand_payloads"))


def first_hours_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each landed demand day's source readings: the first 24 in the request's latest valid response."""
    feeds = read_feeds(spark, tables_dir)
    return demand_responses.get_landed_readings(feeds.demand_payloads, feeds.region_map)


def service_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize API failures per requested date and count the requests that succeeded on retry."""
    feeds = read_feeds(spark, tables_dir)
    return reliability.service_reliability(
        feeds.weather_payloads, feeds.demand_payloads
    )


def skipped_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the cities missing demand data on a requested date, with their region's failure reason."""
    payloads = read_table(spark, tables_dir, "demand_payloads")
    region_map = read_table(spark, tables_dir, "region_map")
    return demand_responses.skipped_cities(payloads, region_map)


def weather_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all single-day weather responses in daily raw partitions and read them back."""
    lake = Lake.scratch(spark, "weather_landing")
    feeds = read_feeds(spark, tables_dir)
    landing.land(lake, feeds, landing.collect_weather_request_days(feeds), [WEATHER])
    return _read_landed_records(lake, WEATHER)


def energy_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate all demand responses by day, land them for each region's cities and read them back."""
    lake = Lake.scratch(spark, "energy_landing")
    feeds = read_feeds(spark, tables_dir)
    landing.land(lake, feeds, landing.collect_demand_request_days(feeds), [ENERGY])
    return _read_landed_records(lake, ENERGY)


def daily_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily ingest for every requested day and return its run log."""
    lake = Lake.scratch(spark, "ingest")
    feeds = read_feeds(spark, tables_dir)
    ingest(lake, feeds, landing.collect_request_days(feeds))
    return RunLog(lake).read().drop("deployment_id")


def responses_to_city_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all responses, curate the landed days and summarize each city from the curated table."""
    return end_to_end.profile_cities(
        Lake.scratch(spark, "end_to_end"), read_feeds(spark, tables_dir)
    )


def _read_landed_records(lake: Lake, dataset: str) -> DataFrame:
    records = lake.raw.scan(datasets=[dataset]).records(dataset)
    return city_days.with_parsed_date(records).select(*RAW_RECORD_SCHEMAS[dataset])
