"""Helpers for building small test inputs. All locations, measurements and API responses are synthetic."""

import datetime as dt
import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import TABLE_SCHEMAS
from thermogrid.sources.stored import create_local_dataframe
from thermogrid.sources.tables import Feeds

day = dt.date.fromisoformat


def at(iso_timestamp: str) -> dt.datetime:
    return dt.datetime.fromisoformat(iso_timestamp).replace(tzinfo=dt.timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create an input table. Missing ids default to the row index, so later rows supersede earlier ones."""
    id_column = next(
        (
            column
            for column in ("record_id", "fetch_id", "reading_id")
            if column in TABLE_SCHEMAS[name]
        ),
        "",
    )
    return create_local_dataframe(
        spark,
        [{id_column: index} | row for index, row in enumerate(rows)],
        TABLE_SCHEMAS[name],
    )


def weather(city: str | None, date: str, mean: float | None, **other) -> dict:
    return _record(city, date, other) | {"temp_mean_f": mean} | other


def energy(city: str | None, date: str, demand: float | None, **other) -> dict:
    return (
        _record(city, date, other)
        | {"region_id": "R", "avg_demand_mwh": demand, "hours_collected": 24}
        | other
    )


def _record(city: str | None, date: str, other: dict) -> dict:
    partition_date = other.get("folder_date") or day(date)
    return {
        "city": city,
        "date": date,
        "folder_date": partition_date,
        "ingested_at": at(str(partition_date)) + dt.timedelta(hours=30),
    }


def history(
    spark: SparkSession, weather_rows: list[dict], energy_rows: list[dict]
) -> tuple[DataFrame, DataFrame]:
    return table(spark, "raw_weather", weather_rows), table(
        spark, "raw_energy", energy_rows
    )


def build_matched_history(
    spark: SparkSession, *observations: tuple[str, str, float, float]
) -> tuple[DataFrame, DataFrame]:
    """Build raw weather and energy tables with matching records for each (city, date, temperature, demand)."""
    return history(
        spark,
        [weather(c, d, t) for c, d, t, _ in observations],
        [energy(c, d, mwh) for c, d, _, mwh in observations],
    )


def weather_response(city: str, dates: list[str], mean_temps: list, **other) -> dict:
    body = json.dumps({"daily": {"time": dates, "temperature_2m_mean": mean_temps}})
    request = {"city": city, "start_date": day(dates[0]), "end_date": day(dates[-1])}
    return request | {"http_status": 200, "body": body} | other


def demand_response(region: str, date: str, values: list, **other) -> dict:
    data = [
        {"period": f"{date}T{hour:02}", "type": "D", "value": value}
        for hour, value in enumerate(values)
    ]
    body = json.dumps({"response": {"data": data}})
    return {
        "region_id": region,
        "request_date": day(date),
        "http_status": 200,
        "body": body,
    } | other


def feeds(
    spark: SparkSession,
    region_by_city: dict[str, str],
    weather_rows: list[dict],
    demand_rows: list[dict],
) -> Feeds:
    rows_by_table = {
        "city_list": [
            {"city": city, "lat": 0.0, "lon": 0.0} for city in region_by_city
        ],
        "region_map": [
            {"city": city, "region_id": region}
            for city, region in region_by_city.items()
        ],
        "weather_payloads": weather_rows,
        "demand_payloads": demand_rows,
    }
    return Feeds(lambda name: table(spark, name, rows_by_table[name]))


def write_raw_file(
    lake: Lake, dataset: str, date: str, records: list[dict] | str, suffix: str = "a"
) -> Path:
    """Simulate an external upload by writing an indented JSON array, or arbitrary text, to a raw date partition."""
    path = (
        Path(lake.raw.root(dataset))
        / f"{day(date):year=%Y/month=%m/day=%d}"
        / f"{dataset}_{suffix}.json"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        records
        if isinstance(records, str)
        else json.dumps(records, indent=2, default=str)
    )
    return path


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting dates to strings."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(str(value) if type(value) is dt.date else value for value in row)
        for row in selected_df.collect()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def list_data_files(directory: str) -> set[Path]:
    """List data files recursively. Spark file names are unique, so an unchanged set means nothing was rewritten."""
    return {
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and not path.name.startswith((".", "_"))
    }


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_at(
    owner: object, method: str, call: int, expected: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Raise `SimulatedCrash` in place of the `call`-th call to `method`, and assert that the block raises `expected`."""
    original, calls = getattr(owner, method), []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(method)
        if len(calls) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(expected):
        patch.setattr(owner, method, crash_on_nth_call)
        yield
