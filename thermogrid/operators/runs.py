"""Ingestion monitoring: statuses, metrics, alerts and trends derived from per-source outcomes.

An attempt is a single execution of a deployment for a run date. A source fails an attempt if it
reported no outcome, reported an error or delivered no records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions import dates
from thermogrid.operators.latest import latest_per_key
from thermogrid.sources.schemas import DATASETS, ENERGY, RUN_RECORD_SCHEMA, WEATHER

SUCCESS = "SUCCESS"
PARTIAL = "PARTIAL"
FAILED = "FAILED"
NO_RECORDS = "no records"

RUN_KEY = ("deployment_id", "run_date")
ATTEMPT_KEY = (*RUN_KEY, "run_ts")

# Maps each monitoring metric name to its source column and unit.
METRICS = {
    "WeatherRecordsIngested": ("weather_records", "Count"),
    "EnergyRecordsIngested": ("energy_records", "Count"),
    "TotalRecordsIngested": ("total_records", "Count"),
    "IngestionDurationMs": ("duration_ms", "Milliseconds"),
    "PipelineSuccess": ("succeeded", "Count"),
}


def _source_succeeded(source: str) -> Column:
    """Build an aggregate that is true if any row in the group has records from `source` and no error."""
    no_error = F.coalesce("error", F.lit("")) == ""
    return (
        F.count_if((F.col("source") == source) & (F.col("records") > 0) & no_error) > 0
    )


def attempts(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes into one run record per attempt, adding `succeeded`, `failed_source` and `errors`."""
    source_aggs = []
    for source in DATASETS:
        records, duration, error = (
            F.max(F.when(F.col("source") == source, F.col(name)))
            for name in ("records", "duration_ms", "error")
        )
        source_aggs += [
            _source_succeeded(source).alias(f"{source}_ok"),
            F.coalesce(records, F.lit(0)).alias(f"{source}_records"),
            F.coalesce(duration, F.lit(0)).alias(f"{source}_ms"),
            F.coalesce(F.nullif(error, F.lit("")), F.lit(NO_RECORDS)).alias(
                f"{source}_error"
            ),
        ]

    weather_ok = F.col("weather_ok")
    energy_ok = F.col("energy_ok")
    status = (
        F.when(weather_ok & energy_ok, SUCCESS)
        .when(weather_ok | energy_ok, PARTIAL)
        .otherwise(FAILED)
    )
    failed_source = (
        F.when(~weather_ok & ~energy_ok, "both")
        .when(~weather_ok, WEATHER)
        .when(~energy_ok, ENERGY)
    )
    errors = [
        F.when(~F.col(f"{source}_ok"), F.col(f"{source}_error")) for source in DATASETS
    ]
    return (
        outcomes.groupBy(*ATTEMPT_KEY)
        .agg(*source_aggs)
        .select(
            *ATTEMPT_KEY,
            status.alias("status"),
            "weather_records",
            "energy_records",
            (F.col("weather_records") + F.col("energy_records")).alias("total_records"),
            (F.col("weather_ms") + F.col("energy_ms")).alias("duration_ms"),
            F.concat_ws("; ", *errors).alias("error"),
            (weather_ok & energy_ok).alias("succeeded"),
            failed_source.alias("failed_source"),
            F.array_compact(F.array(*errors)).alias("errors"),
        )
    )


def select_run_records(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.select(*RUN_RECORD_SCHEMA)


def get_latest_runs(attempts_df: DataFrame) -> DataFrame:
    """Return the latest attempt's run record per deployment and run date, regardless of status."""
    return latest_per_key(select_run_records(attempts_df), RUN_KEY, "run_ts")


def failed_runs(attempts_df: DataFrame) -> DataFrame:
    """Return the runs where both sources failed on the latest attempt."""
    runs = attempts_df.groupBy(*RUN_KEY).agg(
        F.max("run_ts").alias("run_ts"),
        F.count("*").alias("attempts"),
        F.max_by("error", "run_ts").alias("error"),
        F.max_by("status", "run_ts").alias("status"),
    )
    return runs.filter(F.col("status") == FAILED).drop("status")


def metrics(attempts_df: DataFrame) -> DataFrame:
    """Unpivot each attempt into one row per monitoring metric."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(column).cast("long").alias("value"),
            F.lit(unit).alias("unit"),
        )
        for name, (column, unit) in METRICS.items()
    ]
    return attempts_df.select(*ATTEMPT_KEY, F.inline(F.array(*metric_structs)))


def alerts(attempts_df: DataFrame) -> DataFrame:
    """Build an alert for each attempt with a failed source. `retry` is true only if both sources failed."""
    should_retry = F.col("status") == FAILED
    severity = F.when(should_retry, "FAILURE").otherwise("WARNING")
    run_date = F.col("run_date").cast("string")
    failed_sources = F.when(should_retry, "weather and energy").otherwise(
        F.col("failed_source")
    )
    message = F.format_string(
        "The ingest of %s lost %s after %d ms, with %d weather and %d energy records. Cause: %s",
        run_date,
        failed_sources,
        "duration_ms",
        "weather_records",
        "energy_records",
        "error",
    )
    return attempts_df.filter(~F.col("succeeded")).select(
        *ATTEMPT_KEY,
        severity.alias("severity"),
        should_retry.alias("retry"),
        "failed_source",
        F.format_string("%s: ingest of %s", severity, run_date).alias("subject"),
        message.alias("message"),
    )


def summaries(attempts_df: DataFrame) -> DataFrame:
    """Build the JSON response for each attempt where at least one source succeeded."""
    run_date = F.col("run_date").cast("string").alias("date")
    body = F.to_json(
        F.struct(
            run_date,
            "status",
            "weather_records",
            "energy_records",
            "duration_ms",
            "errors",
        )
    )
    non_failed = attempts_df.filter(F.col("status") != FAILED)
    return non_failed.select(
        *ATTEMPT_KEY, "status", F.lit(200).alias("status_code"), body.alias("body")
    )


def daily_alarms(attempts_df: DataFrame) -> DataFrame:
    """Return the UTC days on which a deployment had an unsuccessful attempt, even if a retry succeeded."""
    alarm_ts = F.when(~F.col("succeeded"), F.col("run_ts"))
    per_day = attempts_df.groupBy(
        "deployment_id", dates.utc_date(F.col("run_ts")).alias("alarm_day")
    ).agg(
        F.count("*").alias("attempts"),
        F.count(alarm_ts).alias("unsuccessful"),
        F.min(alarm_ts).alias("first_alarm_ts"),
    )
    return per_day.filter(F.col("unsuccessful") > 0)


def monthly_success(attempts_df: DataFrame) -> DataFrame:
    """Compute the success rate, recovery count and durations per deployment and month.

    A run date counts as successful if its latest attempt succeeded.
    """
    runs = attempts_df.groupBy(*RUN_KEY).agg(
        F.count("*").alias("attempts"),
        F.max_by("succeeded", "run_ts").alias("ended_well"),
        F.min_by("succeeded", "run_ts").alias("began_well"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("longest_ms"),
    )
    return runs.groupBy(
        "deployment_id", dates.month_start(F.col("run_date")).alias("month_start")
    ).agg(
        F.count("*").alias("run_dates"),
        F.sum("attempts").alias("attempts"),
        F.count_if("ended_well").alias("successful_dates"),
        F.count_if(F.col("ended_well") & ~F.col("began_well")).alias("recovered_dates"),
        (F.count_if("ended_well") / F.count("*")).alias("success_rate"),
        (F.sum("total_ms") / F.sum("attempts")).alias("avg_duration_ms"),
        F.max("longest_ms").alias("max_duration_ms"),
    )


def health_board(attempts_df: DataFrame) -> DataFrame:
    """Count deployments by latest attempt status for each run date, along with total attempts and alerts."""
    runs = attempts_df.groupBy(*RUN_KEY).agg(
        F.max_by("succeeded", "run_ts").alias("succeeded"),
        F.max_by(F.col("status") == FAILED, "run_ts").alias("failed"),
        F.count("*").alias("attempts"),
        F.count_if(~F.col("succeeded")).alias("alerts"),
    )
    return runs.groupBy("run_date").agg(
        F.count("*").alias("deployments"),
        F.count_if("succeeded").alias("success_runs"),
        F.count_if(~F.col("succeeded") & ~F.col("failed")).alias("partial_runs"),
        F.count_if("failed").alias("failed_runs"),
        F.sum("attempts").alias("attempts"),
        F.sum("alerts").alias("alerts"),
    )


def find_outage_periods(outcomes: DataFrame) -> DataFrame:
    """Find the date ranges in which a source never succeeded, between each deployment's first and last run date."""
    daily_status = outcomes.groupBy(*RUN_KEY).agg(
        *[_source_succeeded(source).alias(source) for source in DATASETS]
    )
    run_date = F.col("run_date")
    date_window = Window.partitionBy("deployment_id").orderBy(run_date)
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)

    # Each outage is emitted by the row that ends it: the next success, or the deployment's last run date.
    def build_outage_struct(source: str) -> Column:
        succeeded = F.col(source)
        day_after_last_success = F.date_add(
            F.max(F.when(succeeded, run_date)).over(preceding_window), 1
        )
        is_last = F.lead(run_date).over(date_window).isNull()
        return F.struct(
            F.lit(source).alias("source"),
            F.coalesce(day_after_last_success, F.min(run_date).over(date_window)).alias(
                "start_date"
            ),
            F.when(succeeded, F.date_sub(run_date, 1))
            .when(is_last, run_date)
            .alias("end_date"),
            (~succeeded).alias("ongoing"),
        )

    candidates = daily_status.withColumn(
        "spells", F.array(*map(build_outage_struct, DATASETS))
    )
    outages = candidates.select("deployment_id", F.inline("spells")).filter(
        F.col("start_date") <= F.col("end_date")
    )
    duration_days = (F.datediff("end_date", "start_date") + 1).alias("days")
    return outages.select(
        "deployment_id", "source", "start_date", "end_date", duration_days, "ongoing"
    )
