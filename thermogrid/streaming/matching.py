"""Incremental interval join of the weather and demand streams."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions.dates import is_in_dates
from thermogrid.operators import city_days
from thermogrid.operators.inventory import collect_distinct_dates
from thermogrid.operators.skew import (
    MIN_PAIRS_PER_TASK,
    skew_join,
    compute_hot_key_grids,
)
from thermogrid.sources.schemas import ENERGY, MAIN_MEASURE, WEATHER, Schema
from thermogrid.sources.workspace import cached
from thermogrid.streaming.job import StreamingJob

_RECORD_SCHEMA: Schema = {
    "dataset": "string",
    "record_id": "bigint",
    "city": "string",
    "date": "date",
    "measure": "double",
    "ingested_at": "timestamp",
}
_PAIR_SCHEMA: Schema = {
    "weather_record_id": "bigint",
    "energy_record_id": "bigint",
    "city": "string",
    "date": "date",
    "temp_mean_f": "double",
    "avg_demand_mwh": "double",
    "matched_at": "timestamp",
}


def union_valid_records(weather_df: DataFrame, energy_df: DataFrame) -> DataFrame:
    """Union the two raw streams, keeping records with a valid key and a non-null main measure."""
    records_df = city_days.filter_valid_keys(
        city_days.union_datasets(weather_df, energy_df)
    )
    return records_df.withColumn("measure", F.coalesce(*MAIN_MEASURE.values())).filter(
        F.col("measure").isNotNull()
    )


@dataclass(frozen=True)
class RecordMatcher(StreamingJob):
    """Append weather and demand pairs that share a city and date and were ingested at most `max_lag` apart.

    Consumes the output of `union_valid_records`. A pair belongs to the batch in which its later
    record first arrived, so it is emitted only once even if the records are redelivered.
    """

    name = "record_matching"

    max_lag: dt.timedelta = dt.timedelta(hours=48)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def deduplicate_against_state(df: DataFrame) -> DataFrame:
            counts_df = df.groupBy(*_RECORD_SCHEMA).agg(
                F.count_if("is_stored").alias("stored")
            )
            return counts_df.filter(F.col("stored") == 0).withColumn(
                "first_batch", F.lit(batch_id)
            )

        def flag_new_records(df: DataFrame) -> DataFrame:
            return df.withColumn("is_new", F.col("first_batch") == batch_id)

        state = self._state("records", {**_RECORD_SCHEMA, "first_batch": "bigint"})
        incoming_df = batch_df.withColumn("first_batch", F.lit(batch_id))
        state_update = state.extend(
            incoming_df,
            deduplicate_against_state,
            tally=lambda df: _count_records_by_date(flag_new_records(df)),
        )
        pairs_df = find_new_pairs(
            flag_new_records(state.read(state_update.folders)),
            self.max_lag,
            state_update.tallies,
        )
        self._batch_log("pairs", _PAIR_SCHEMA).record(pairs_df, batch_id, arranged=True)

    def result(self) -> DataFrame:
        return self._batch_log("pairs", _PAIR_SCHEMA).read().select(*_PAIR_SCHEMA)


def find_new_pairs(
    records_df: DataFrame, max_lag: dt.timedelta, counts_df: DataFrame | None = None
) -> DataFrame:
    """Return the pairs ingested at most `max_lag` apart in which at least one record is flagged `is_new`.

    New weather records join all demand records; old ones join only new demand. Hot keys are split across tasks.
    Finding potentially skewed dates requires an extra scan unless `counts_df` provides counts covering the records.
    """
    counts_df = _count_records_by_date(records_df) if counts_df is None else counts_df
    with cached(_compute_match_flags_by_date(counts_df).coalesce(1)) as date_flags_df:
        can_match_new_weather, can_match_old_weather, is_skewed = (
            is_in_dates(
                "date", collect_distinct_dates(date_flags_df.filter(flag), "date")
            )
            for flag in ("new_weather_pairs", "old_weather_pairs", "is_busy")
        )

    is_weather = F.col("dataset") == WEATHER
    is_new = F.col("is_new")
    has_demand = (is_new & can_match_new_weather) | (~is_new & can_match_old_weather)
    joins_new_weather = can_match_new_weather
    joins_old_weather = is_new & can_match_old_weather
    weather_is_new_values = F.when(
        joins_new_weather & joins_old_weather, F.lit([True, False])
    ).otherwise(F.array(joins_new_weather))
    records_df = records_df.filter(
        (is_weather & has_demand)
        | (~is_weather & (joins_new_weather | joins_old_weather))
    )

    max_lag_micros = max_lag // dt.timedelta(microseconds=1)
    pairs_df = _match_non_skewed_keys(records_df.filter(~is_skewed)).unionByName(
        _match_skewed_keys(
            records_df.filter(is_skewed), weather_is_new_values, max_lag_micros
        )
    )
    weather_at = F.col("weather_at")
    energy_at = F.col("energy_at")
    matched_at = F.timestamp_micros(F.greatest(weather_at, energy_at))
    return (
        pairs_df.filter(F.abs(weather_at - energy_at) <= max_lag_micros)
        .withColumn("matched_at", matched_at)
        .select(*_PAIR_SCHEMA)
    )


def _get_pair_columns(dataset: str) -> list[Column]:
    """Return the measure, record ID and ingestion time columns, aliased for the dataset's side of a pair."""
    return [
        F.col("measure").alias(MAIN_MEASURE[dataset]),
        F.col("record_id").alias(f"{dataset}_record_id"),
        F.unix_micros("ingested_at").alias(f"{dataset}_at"),
    ]


def _match_non_skewed_keys(records_df: DataFrame) -> DataFrame:
    """Return new pairs for non-skewed keys. A window needs one scan and one shuffle; a self-join needs two of each."""
    flagged_df = records_df.withColumn("is_weather", F.col("dataset") == WEATHER)
    demand_struct = F.when(
        ~F.col("is_weather"),
        F.struct(*_get_pair_columns(ENERGY), F.col("is_new").alias("energy_is_new")),
    )
    with_demand_df = flagged_df.withColumn(
        "demand", F.collect_list(demand_struct).over(Window.partitionBy(*city_days.KEY))
    )
    pairs_df = with_demand_df.filter("is_weather").select(
        *city_days.KEY, *_get_pair_columns(WEATHER), "is_new", F.inline("demand")
    )
    return pairs_df.filter(F.col("is_new") | F.col("energy_is_new")).drop(
        "is_new", "energy_is_new"
    )


def _match_skewed_keys(
    records_df: DataFrame, weather_is_new_values: Column, max_lag_micros: int
) -> DataFrame:
    """Return candidate pairs for skewed keys, including all within `max_lag_micros`. Two old records are never joined.

    `weather_is_new_values` is an array selecting the weather each demand record joins: true for new, false for old.
    """

    def select_join_side(dataset: str, weather_is_new: Column) -> DataFrame:
        dataset_df = records_df.filter(F.col("dataset") == dataset)
        return dataset_df.select(
            *city_days.KEY,
            *_get_pair_columns(dataset),
            weather_is_new.alias("weather_is_new"),
        )

    # Add a time bucket to the join key to avoid a Cartesian product of a hot key's corrections.
    bucket_micros = 8 * max_lag_micros + 1
    weather_at = F.col("weather_at")
    energy_at = F.col("energy_at")
    candidate_buckets = F.sequence(
        F.floor((weather_at - max_lag_micros) / bucket_micros),
        F.floor((weather_at + max_lag_micros) / bucket_micros),
    )
    weather_df = select_join_side(WEATHER, F.col("is_new")).withColumn(
        "stretch", F.explode(candidate_buckets)
    )
    energy_df = select_join_side(ENERGY, F.explode(weather_is_new_values)).withColumn(
        "stretch", F.floor(energy_at / bucket_micros)
    )
    join_keys = ["date", "city", "stretch", "weather_is_new"]
    if compute_hot_key_grids(weather_df, energy_df, join_keys).isEmpty():
        pairs_df = weather_df.hint("merge").join(energy_df, join_keys)
    else:
        pairs_df = skew_join(weather_df, energy_df, join_keys)
    return pairs_df.drop("stretch", "weather_is_new")


def _count_records_by_date(records_df: DataFrame) -> DataFrame:
    """Compute the total `count` and maximum per-city count (`most`) by date, `is_weather` and `is_new`.

    Cities are hashed to keep the grouping key small. A hash collision can inflate `most` but never reduce it.
    """
    flagged_df = records_df.withColumn("is_weather", F.col("dataset") == WEATHER)
    city_counts_df = flagged_df.groupBy(
        "date", "is_weather", "is_new", F.hash("city")
    ).count()
    return city_counts_df.groupBy("date", "is_weather", "is_new").agg(
        F.sum("count").alias("count"), F.max("count").alias("most")
    )


def _compute_match_flags_by_date(counts_df: DataFrame) -> DataFrame:
    """Flag, per date, whether new and old weather records may form new pairs and whether a hot key may exist.

    Records counted more than once can cause false positives but never false negatives.
    """
    is_weather = F.col("is_weather")
    is_new = F.col("is_new")
    max_pairs_per_key = (F.sum("most") / 2) ** 2
    return counts_df.groupBy("date").agg(
        (F.bool_or(is_weather & is_new) & F.bool_or(~is_weather)).alias(
            "new_weather_pairs"
        ),
        (F.bool_or(is_weather & ~is_new) & F.bool_or(~is_weather & is_new)).alias(
            "old_weather_pairs"
        ),
        (max_pairs_per_key > MIN_PAIRS_PER_TASK).alias("is_busy"),
    )
