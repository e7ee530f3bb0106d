"""Incrementally merge late-arriving and corrected records into the city-day table in monthly loads."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from thermogrid.functions import dates
from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits
from thermogrid.operators import city_days, inventory
from thermogrid.operators.by_day import day_by_day
from thermogrid.operators.latest import latest_per_key
from thermogrid.session import limit_task_size, tuned
from thermogrid.sources.folders import Grain, period_start
from thermogrid.sources.lake import Lake
from thermogrid.sources.schemas import (
    CITY_DAY_SCHEMA,
    DATASETS,
    ENERGY,
    VALUE_SCHEMAS,
    WEATHER,
    Schema,
)
from thermogrid.sources.stored import (
    DatePartitionedTable,
    StagingTable,
    AppendOnlyTable,
    create_local_dataframe,
)
from thermogrid.sources.workspace import cached, spooled

logger = logging.getLogger(__name__)

_RECORD_SCHEMA: Schema = {
    "dataset": "string",
    "record_id": "bigint",
    "city": "string",
    "date": "date",
    **VALUE_SCHEMAS[WEATHER],
    **VALUE_SCHEMAS[ENERGY],
}
_MERGED_ROW_SCHEMA: Schema = {
    **CITY_DAY_SCHEMA,
    "weather_record_id": "bigint",
    "energy_record_id": "bigint",
}
_CHANGE_TYPES = ("inserted", "updated", "deleted")
_LOAD_SCHEMA: Schema = {
    "load_month": "date",
    **dict.fromkeys(_CHANGE_TYPES, "bigint"),
    "table_rows": "bigint",
}
_DAILY_COUNT_SCHEMA: Schema = {
    "load_month": "date",
    "date": "string",
    "count": "bigint",
}

# Daily counts are exact up to this many days (over 270 years). Beyond that, the largest days are still detected.
_MAX_COUNTED_DAYS = 100_000
# Prevent AQE from pruning empty shuffle stages, which would also discard their observed metrics.
_KEEP_EMPTY_STAGES_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


@dataclass(frozen=True)
class MergedCityDays:
    """A city-day table updated incrementally from the raw history.

    A load consists of the records ingested in one UTC month. They are written to a staging table, where
    unmatched records remain available to later loads. The affected partitions are then recomputed,
    and only after that is the load logged as complete.
    """

    lake: Lake
    grain: Grain = "month"
    limits: ValidationLimits = DEFAULT_LIMITS

    @property
    def table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.lake.spark,
            self.lake.path("curated", "merged_city_days"),
            _MERGED_ROW_SCHEMA,
            self.grain,
        )

    @property
    def loads(self) -> AppendOnlyTable:
        """The log of completed loads and their change counts."""
        return self.lake.log("merged_loads", _LOAD_SCHEMA)

    @property
    def _journal(self) -> StagingTable:
        return StagingTable(
            self.lake.spark,
            self.lake.path("journals", "merged_city_days"),
            _RECORD_SCHEMA,
            self.grain,
        )

    def merge(
        self, weather: DataFrame, energy: DataFrame, through: dt.date | None = None
    ) -> DataFrame:
        """Apply the loads after the last completed one, oldest first, and return the full load log.

        Loads are applied up to and including the month of `through`. Completed loads are
        never reprocessed, so the current month is excluded by default.
        """
        through = through or dates.utc_now().date().replace(day=1) - dt.timedelta(
            days=1
        )
        is_pending = F.col("load_month") <= dates.date_literal(through)
        last_load = max(self.loads.read().collect(), default=None)
        if last_load:
            resume_at = dt.datetime.combine(
                dates.next_month_start(last_load.load_month), dt.time(), dt.timezone.utc
            )
            is_pending &= F.col("ingested_at") >= resume_at
        load_month = dates.month_start(dates.utc_date(F.col("ingested_at")))
        records = (
            city_days.union_datasets(weather, energy)
            .withColumn("load_month", load_month)
            .filter(is_pending)
        )

        with cached(self._record(records)) as load_stats:
            if pending_months := inventory.collect_distinct_dates(
                load_stats, "load_month"
            ):
                self._load(
                    pending_months,
                    load_stats.dropna(subset="date"),
                    last_load.table_rows if last_load else 0,
                )
        # Deduplicate, as an entry from an interrupted append can appear alongside the entry from the retried load.
        return self.loads.read().distinct()

    def _record(self, records: DataFrame) -> DataFrame:
        """Stage the records and compute statistics in one scan: a row per `load_month` and a `count` per `date`.

        Every load is listed, even if it has no usable records. The counts are only used to detect skewed days.
        """
        observation = Observation()
        max_days = F.lit(_MAX_COUNTED_DAYS)
        daily_counts = F.call_function(
            "approx_top_k", F.col("date").try_cast("date"), max_days, max_days
        )
        records = records.observe(
            observation,
            F.collect_set("load_month").alias("loads"),
            daily_counts.cast("array<struct<date: string, count: bigint>>").alias(
                "days"
            ),
        )
        # Stage all pending loads in one write. Monthly grain has too few partitions to need a shuffle.
        with limit_task_size(self.lake.spark), tuned(
            self.lake.spark, _KEEP_EMPTY_STAGES_CONF
        ):
            self._journal.record(
                city_days.filter_valid_keys(records),
                F.col("load_month"),
                arranged=self.grain == "month",
            )
        rows = [{"load_month": month} for month in observation.get["loads"]] + [
            row.asDict() for row in observation.get["days"]
        ]
        return create_local_dataframe(
            self.lake.spark, rows, _DAILY_COUNT_SCHEMA
        ).coalesce(1)

    def _load(
        self, pending_months: list[dt.date], daily_counts: DataFrame, row_count: int
    ) -> None:
        """Apply the pending loads from the staging table. `daily_counts` holds their record `count` per date."""
        batches = [month.isoformat() for month in pending_months]
        staged = self._journal.read(self._journal.touched_by(*batches))
        count_dfs = [
            daily_counts,
            staged.filter(~F.col("batch").isin(batches)).withColumn("count", F.lit(1)),
        ]
        with day_by_day(self._versions, staged, tallies=count_dfs) as versions, spooled(
            versions, "period"
        ) as versions:
            self._apply(pending_months, versions, row_count)

    def _apply(
        self, pending_months: list[dt.date], versions: DataFrame, row_count: int
    ) -> None:
        """Apply each load's changes in order. Only counts per load and period are collected to the driver."""
        changes = _count_changes(versions).collect()
        for month in pending_months:
            load_changes = [
                change for change in changes if change.batch == month.isoformat()
            ]
            if non_empty_periods := [
                change.period for change in load_changes if change.period_rows
            ]:
                is_superseded = F.coalesce(
                    F.col("next_batch") <= month.isoformat(), F.lit(False)
                )
                is_current = (
                    (F.col("batch") <= month.isoformat())
                    & ~is_superseded
                    & F.col("is_stored")
                )
                current_rows = versions.filter(
                    dates.is_in_dates("period", non_empty_periods) & is_current
                )
                self.table.replace(city_days.with_features(current_rows), arranged=True)
            self.table.withdraw(
                change.period for change in load_changes if not change.period_rows
            )

            counts = {
                name: sum(change[name] for change in load_changes)
                for name in _CHANGE_TYPES
            }
            row_count += counts["inserted"] - counts["deleted"]
            self.loads.append_entries(
                [{"load_month": month, **counts, "table_rows": row_count}]
            )
            logger.info("Merged the load of %s: %s.", month, counts)

    def _versions(self, staged: DataFrame) -> DataFrame:
        """Return one version of each city-day per load (`batch`) that changes it, valid until `next_batch`.

        Deduplication leaves at most two records per key and load, which bounds the window size.
        """
        deduplicated = latest_per_key(
            staged, [*city_days.KEY, "batch", "dataset"], "record_id"
        )
        window = Window.partitionBy(*city_days.KEY).orderBy("batch")
        id_columns = [f"{dataset}_record_id" for dataset in DATASETS]
        latest_by_dataset = {}
        for dataset, id_column in zip(DATASETS, id_columns):
            record = F.struct(
                F.col("record_id").alias(id_column), *VALUE_SCHEMAS[dataset]
            )
            latest_by_dataset[dataset] = F.max_by(
                record, F.when(F.col("dataset") == dataset, F.col("record_id"))
            ).over(window)
        merged = deduplicated.withColumns(latest_by_dataset).select(
            *city_days.KEY, "batch", *(f"{dataset}.*" for dataset in DATASETS)
        )
        before, after = F.col("before"), F.col("after")
        states = merged.withColumn(
            "after", F.when(city_days.is_plausible(self.limits), F.struct(*id_columns))
        )
        changed = states.withColumn("before", F.lag(after).over(window)).filter(
            ~before.eqNullSafe(after)
        )
        version_columns = {
            "was_stored": before.isNotNull(),
            "is_stored": after.isNotNull(),
            "next_batch": F.lead("batch").over(window),
            "period": period_start(F.col("date"), self.grain),
        }
        return changed.withColumns(version_columns).drop("before", "after")


def _count_changes(versions: DataFrame) -> DataFrame:
    """Count the inserts, updates, deletes and remaining rows for each load and affected period."""
    was_stored = F.col("was_stored")
    is_stored = F.col("is_stored")
    counts = versions.groupBy("batch", "period").agg(
        F.count_if(~was_stored).alias("inserted"),
        F.count_if(was_stored & is_stored).alias("updated"),
        F.count_if(~is_stored).alias("deleted"),
    )
    net_change = F.col("inserted") - F.col("deleted")
    return counts.withColumn(
        "period_rows",
        F.sum(net_change).over(Window.partitionBy("period").orderBy("batch")),
    )
