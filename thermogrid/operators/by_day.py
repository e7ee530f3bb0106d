"""Run an operator whose keys all include the date, and write its result, with a single shuffle."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.session import limit_task_size, tuned

MOST_ROWS_OF_A_WHOLE_DAY = 1_000_000

_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@contextmanager
def day_by_day(
    operator: Callable[..., DataFrame],
    *tables: DataFrame,
    day: Column | None = None,
    on_crowded_days: Callable[..., DataFrame] | None = None,
    tallies: Sequence[DataFrame] = (),
) -> Iterator[DataFrame]:
    """Yield `operator(*tables)`, partitioned by its `date` for writing inside the `with` block.

    All of the operator's grouping and join keys must include `day`, which defaults to the `date` column.
    A normal day fits in one partition, so those steps need no further shuffle. Skewed days, such as those
    with a hot key, use the operator's own shuffles instead, or `on_crowded_days` if provided.

    Detecting skewed days requires a scan of the tables unless the caller passes `tallies`: DataFrames with
    a day and a `count`, which is summed per day. They affect only how a day is processed, never the result.
    """
    day = F.col("date") if day is None else day
    day_key = F.coalesce(day.cast("string"), F.lit(""))
    tallies = tallies or [table.withColumn("count", F.lit(1)) for table in tables]
    with limit_task_size(tables[0].sparkSession):
        counts = reduce(
            DataFrame.union,
            (df.select(day_key.alias("day"), "count") for df in tallies),
        )
        daily_counts = counts.groupBy("day").agg(F.sum("count").alias("count"))
        skewed_days = [
            row.day
            for row in daily_counts.filter(
                F.col("count") > MOST_ROWS_OF_A_WHOLE_DAY
            ).collect()
        ]
    is_skewed = day_key.isin(skewed_days)
    result = operator(*(table.filter(~is_skewed).repartition(day) for table in tables))
    if skewed_days:
        skewed_result = (on_crowded_days or operator)(
            *(table.filter(is_skewed) for table in tables)
        )
        result = result.unionByName(skewed_result.hint("rebalance", "date"))
    with limit_task_size(result.sparkSession), tuned(
        result.sparkSession, _COPARTITIONED_JOIN_CONF
    ):
        yield result
