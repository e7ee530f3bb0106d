"""Explicit schema definitions. The library never uses schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = dict[str, str]

WEATHER = "weather"
ENERGY = "energy"
DATASETS = (WEATHER, ENERGY)

WEATHER_MEASURES: Schema = {
    "temp_max_f": "double",
    "temp_min_f": "double",
    "temp_mean_f": "double",
    "precipitation_mm": "double",
    "windspeed_max_kmh": "double",
}
DEMAND_MEASURES: Schema = {
    "avg_demand_mwh": "double",
    "max_demand_mwh": "double",
    "min_demand_mwh": "double",
    "hours_collected": "int",
}

# Each dataset's value columns for a city-day, and the measure required for a record to be usable.
VALUE_SCHEMAS: dict[str, Schema] = {
    WEATHER: WEATHER_MEASURES,
    ENERGY: {"region_id": "string", **DEMAND_MEASURES},
}
MAIN_MEASURE = {WEATHER: "temp_mean_f", ENERGY: "avg_demand_mwh"}

RAW_RECORD_SCHEMAS: dict[str, Schema] = {
    WEATHER: {
        "city": "string",
        "date": "string",
        **WEATHER_MEASURES,
        "ingested_at": "timestamp",
    },
    ENERGY: {
        "city": "string",
        "region_id": "string",
        "date": "string",
        **DEMAND_MEASURES,
        "ingested_at": "timestamp",
    },
}

FEATURE_SCHEMA: Schema = {
    "temp_range_f": "double",
    "is_hot_day": "boolean",
    "is_cold_day": "boolean",
}
CITY_DAY_SCHEMA: Schema = {
    "city": "string",
    "date": "date",
    **VALUE_SCHEMAS[WEATHER],
    **VALUE_SCHEMAS[ENERGY],
    **FEATURE_SCHEMA,
}
CURATED_SCHEMA: Schema = {**CITY_DAY_SCHEMA, "processed_at": "timestamp"}

RUN_RECORD_SCHEMA: Schema = {
    "deployment_id": "bigint",
    "run_date": "date",
    "run_ts": "timestamp",
    "status": "string",
    "weather_records": "bigint",
    "energy_records": "bigint",
    "total_records": "bigint",
    "duration_ms": "bigint",
    "error": "string",
}

_RESPONSE_SCHEMA: Schema = {
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "city_list": {"city": "string", "lat": "double", "lon": "double"},
    "region_map": {"city": "string", "region_id": "string"},
    "raw_weather": {
        "record_id": "bigint",
        "folder_date": "date",
        **RAW_RECORD_SCHEMAS[WEATHER],
    },
    "raw_energy": {
        "record_id": "bigint",
        "folder_date": "date",
        **RAW_RECORD_SCHEMAS[ENERGY],
    },
    "raw_files": {"path": "string", "modified_at": "timestamp", "content": "string"},
    "weather_payloads": {
        "fetch_id": "bigint",
        "city": "string",
        "start_date": "date",
        "end_date": "date",
        **_RESPONSE_SCHEMA,
    },
    "demand_payloads": {
        "fetch_id": "bigint",
        "region_id": "string",
        "request_date": "date",
        **_RESPONSE_SCHEMA,
    },
    "demand_readings": {
        "reading_id": "bigint",
        "region_id": "string",
        "period": "string",
        "series_type": "string",
        "value": "string",
        "received_at": "timestamp",
    },
    "settled_demand": {
        "record_id": "bigint",
        "region_id": "string",
        "date": "date",
        "avg_demand_mwh": "double",
        "hourly_mwh": "array<int>",
        "issued_at": "timestamp",
    },
    "source_outcomes": {
        "deployment_id": "bigint",
        "run_date": "date",
        "run_ts": "timestamp",
        "source": "string",
        "records": "bigint",
        "duration_ms": "bigint",
        "error": "string",
    },
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        ]
    )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    return (
        spark.range(0)
        .select(
            [
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in schema.items()
            ]
        )
        .limit(0)
    )
