"""Parse raw JSON array files and the archive table that stores one such file per row."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions.parsing import (
    parse_day,
    parse_instant,
    parse_number,
    parse_whole,
)
from thermogrid.sources.documents import with_document
from thermogrid.sources.folders import folder_name
from thermogrid.sources.schemas import (
    DATASETS,
    ENERGY,
    VALUE_SCHEMAS,
    WEATHER,
    Schema,
    to_ddl,
)

# Combined schema of both datasets. Fields specific to the other dataset are null in each record.
RECORD_SCHEMA: Schema = {
    "city": "string",
    "date": "string",
    **VALUE_SCHEMAS[WEATHER],
    **VALUE_SCHEMAS[ENERGY],
    "ingested_at": "timestamp",
}

_PARSERS = {
    "string": lambda text: text,
    "double": parse_number,
    "int": parse_whole,
    "timestamp": parse_instant,
}

_ARCHIVE_PATH = rf"\Araw/({'|'.join(DATASETS)})/year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/[^/]+\z"


def parse_fields(
    record: Column, field_names: Iterable[str] = RECORD_SCHEMA
) -> list[Column]:
    """Parse a record's string fields into their declared types. Invalid values become null."""
    return [
        _PARSERS[RECORD_SCHEMA[name]](record[name]).alias(name) for name in field_names
    ]


def with_records(
    files_df: DataFrame, fields: Iterable[str] = RECORD_SCHEMA, strict: bool = True
) -> DataFrame:
    """Parse `content` into a `records` array of objects, or null if it is not a valid JSON array.

    If `strict`, an array with non-object elements also yields null. `entries` is the length
    of the array, including non-object elements.
    """
    # Read fields as strings, because the JSON reader turns quoted numbers into null.
    record_ddl = to_ddl(dict.fromkeys(fields, "string"))
    parsed_df = with_document(
        files_df, F.col("content"), f"array<struct<{record_ddl}>>"
    )
    has_only_objects = F.forall("document", lambda record: record.isNotNull())
    records = (
        F.when(has_only_objects, F.col("document"))
        if strict
        else F.array_compact("document")
    )
    return parsed_df.withColumns(
        {"records": records, "entries": F.array_size("document")}
    ).drop("document")


def with_folder_metadata(archive_df: DataFrame) -> DataFrame:
    """Extract `dataset` and `folder_date` from each path, dropping files outside a valid daily partition."""
    dataset, *date_parts = (
        F.regexp_extract("path", _ARCHIVE_PATH, group) for group in (1, 2, 3, 4)
    )
    enriched_df = archive_df.withColumns(
        {"dataset": dataset, "folder_date": parse_day(F.concat_ws("-", *date_parts))}
    )
    return enriched_df.filter(F.col("folder_date").isNotNull())


def filter_by_folder_date(
    archive_df: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Filter archived files to an inclusive partition date range. Paths sort by date, allowing predicate pushdown."""
    start_folder = folder_name(start, "day")
    end_folder = folder_name(end, "day")
    # `0` sorts immediately after `/`, so the upper bound covers every file in the last partition.
    in_weather_range, in_energy_range = (
        F.col("path").between(
            f"raw/{name}/{start_folder}/", f"raw/{name}/{end_folder}0"
        )
        for name in DATASETS
    )
    return archive_df.filter(in_weather_range | in_energy_range)
