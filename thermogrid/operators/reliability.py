"""Reliability metrics for the weather and demand APIs, computed from their call logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.operators import demand_responses, weather_responses
from thermogrid.operators.city_days import union_datasets

TOO_MANY_REQUESTS = 429


def service_reliability(
    weather_payloads: DataFrame, demand_payloads: DataFrame
) -> DataFrame:
    """Aggregate call failures by type, retry outcomes and recovery time per dataset and request start date.

    A request is `recovered` if its first call was unusable and a later one was usable, and `lost` if none was usable.
    """
    call_cols = ("fetch_id", "fetched_at", "http_status", "usable")
    weather = weather_responses.parse_responses(weather_payloads).select(
        F.col("city").alias("place"),
        F.col("start_date").alias("date"),
        "end_date",
        *call_cols,
    )
    demand = demand_responses.parse_responses(demand_payloads).select(
        F.col("region_id").alias("place"),
        F.col("request_date").alias("date"),
        *call_cols,
    )

    status = F.col("http_status")
    usable = F.col("usable")
    failure_conditions: dict[str, Column] = {
        "unreachable_calls": status.isNull(),
        "throttled_calls": status == TOO_MANY_REQUESTS,
        "refused_calls": ~status.isin(200, TOO_MANY_REQUESTS),
        "damaged_calls": (status == 200) & ~usable,
    }
    fetched_micros = F.unix_micros("fetched_at")
    requests = (
        union_datasets(weather, demand)
        .distinct()
        .groupBy("dataset", "date", "end_date", "place")
        .agg(
            F.count("*").alias("calls"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
            F.min_by("usable", F.struct("fetched_at", "fetch_id")).alias("at_once"),
            (
                (F.min(F.when(usable, fetched_micros)) - F.min(fetched_micros)) / 1e6
            ).alias("wait_seconds"),
        )
    )
    recovery_seconds = F.when(~F.col("at_once"), F.col("wait_seconds"))
    return requests.groupBy("dataset", "date").agg(
        F.count("*").alias("requests"),
        F.count(recovery_seconds).alias("recovered_requests"),
        F.count_if(F.col("wait_seconds").isNull()).alias("lost_requests"),
        *[F.sum(name).alias(name) for name in ("calls", *failure_conditions)],
        F.avg(recovery_seconds).alias("avg_recovery_seconds"),
    )
