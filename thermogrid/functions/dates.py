"""Date helpers and expressions. Dates have no time zone; timestamps are interpreted in UTC."""

import datetime as dt
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def yesterday(now: dt.datetime | None = None) -> dt.date:
    """Return the last complete UTC day."""
    return (now or utc_now()).astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)


def next_month_start(day: dt.date) -> dt.date:
    """Return the first day of the following month."""
    return (day.replace(day=1) + dt.timedelta(days=31)).replace(day=1)


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return all dates from `start` to `end` inclusive, or an empty list if `start` is after `end`."""
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def format_date_ranges(days: Iterable[dt.date]) -> str:
    """Format dates for logging, collapsing consecutive dates into ranges."""
    indexed_days = enumerate(sorted(set(days)))
    ranges = (
        [day for _, day in group]
        for _, group in groupby(
            indexed_days, lambda pair: pair[1].toordinal() - pair[0]
        )
    )
    return ", ".join(
        f"{group[0]} to {group[-1]}" if len(group) > 1 else str(group[0])
        for group in ranges
    )


def date_literal(day: dt.date) -> Column:
    """Build a date literal. Unlike `lit`, this supports years below 1000, such as in `date.min`."""
    return F.expr(f"DATE '{day.isoformat()}'")


def is_in_dates(column: str, days: Iterable[dt.date]) -> Column:
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)


def is_in_date_range(day: Column, start: dt.date, end: dt.date) -> Column:
    return day.between(date_literal(start), date_literal(end))


def date_array(days: Iterable[dt.date]) -> Column:
    """Build a literal array of dates, sent to the JVM in a single call regardless of length."""
    return F.from_json(F.lit(str([day.isoformat() for day in days])), "array<date>")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def format_year(day: Column) -> Column:
    return F.date_format(day, "yyyy")


def partition_keys(day: Column) -> dict[str, Column]:
    """Return the zero-padded `year`, `month` and `day` partition columns for a date."""
    return {
        "year": format_year(day),
        "month": F.date_format(day, "MM"),
        "day": F.date_format(day, "dd"),
    }


def season(day: Column) -> Column:
    """Return the meteorological season: Winter is December to February, and so on."""
    month = F.month(day)
    return (
        F.when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.between(9, 11), "Fall")
        .when(month.isNotNull(), "Winter")
    )


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5
