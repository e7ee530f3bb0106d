"""Load city-days from the raw history into a table, applying corrections and excluding invalid rows."""

import datetime as dt
import logging
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.functions.dates import utc_now
from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits
from thermogrid.operators import city_days, quarantine
from thermogrid.operators.by_day import day_by_day
from thermogrid.session import run_concurrently
from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import DATASETS
from thermogrid.sources.stored import DatePartitionedTable, store
from thermogrid.sources.workspace import spooled

logger = logging.getLogger(__name__)


def load_city_days(
    table: DatePartitionedTable,
    weather: DataFrame,
    energy: DataFrame,
    start: dt.date = dt.date.min,
    end: dt.date = dt.date.max,
    limits: ValidationLimits = DEFAULT_LIMITS,
    **audit_columns: object,
) -> None:
    """Write the city-days from `start` to `end`. Days with output rows are fully overwritten; others are unchanged.

    `audit_columns` are constant columns that identify the load; `processed_at` defaults to the current time.
    """
    # Valid date strings sort chronologically, so the range filter can be pushed down to the Parquet scan.
    in_range = F.col("date").between(start.isoformat(), end.isoformat())
    inputs = (weather.filter(in_range), energy.filter(in_range))
    day = F.col("date").try_cast("date")
    audit_columns = {"processed_at": utc_now(), **audit_columns}
    with day_by_day(
        partial(city_days.city_days, limits=limits), *inputs, day=day
    ) as days:
        table.replace(
            days.withColumns(
                {name: F.lit(value) for name, value in audit_columns.items()}
            ),
            arranged=True,
        )


def load_with_quarantine(
    lake: Lake,
    weather: DataFrame,
    energy: DataFrame,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Curate the full history, quarantining each rejected record intact with its reason instead of aborting.

    Returns the stored quarantine table after reconciling the curated and quarantined counts with the input.
    """
    now = utc_now()
    # Scan each input table once and write both outputs from the classified records.
    with ExitStack() as stack:
        tables = [stack.enter_context(spooled(table)) for table in (weather, energy)]
        table_stats = [quarantine.count_records(table).first() for table in tables]
        input_counts = {
            dataset: stats.records for dataset, stats in zip(DATASETS, table_stats)
        }
        records = city_days.union_datasets(*tables)
        classify_with_joins = partial(quarantine.verdicts, limits=limits)
        if any(stats.scattered for stats in table_stats):
            classified = classify_with_joins(records).hint("rebalance", "date")
        else:
            classify_with_sort = partial(quarantine.verdicts_within_days, limits=limits)
            classified = stack.enter_context(
                day_by_day(
                    classify_with_sort, records, on_crowded_days=classify_with_joins
                )
            )
        classified = stack.enter_context(spooled(classified))

        def write_curated() -> int:
            days = quarantine.get_curated_days(classified)
            lake.curated.replace(
                days.withColumn("processed_at", F.lit(now)), arranged=True
            )
            return lake.curated.read().filter(F.col("processed_at") == now).count()

        def write_quarantine() -> DataFrame:
            return store(
                classified.filter(F.col("reason").isNotNull()), lake.path("quarantine")
            )

        curated_count, quarantined = run_concurrently(
            lake.spark, [write_curated, write_quarantine]
        )
    quarantined_counts = dict(quarantined.groupBy("dataset").count().collect())
    summary = f"{curated_count} curated rows and {quarantined_counts} quarantined records, of {input_counts}"
    if any(
        curated_count + quarantined_counts.get(dataset, 0)
        != input_counts.get(dataset, 0)
        for dataset in DATASETS
    ):
        raise RuntimeError(f"The counts do not add up: {summary}.")
    logger.info("Wrote %s.", summary)
    return quarantined
