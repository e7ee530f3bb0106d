"""Strict parsing of strings into dates, hours and numbers.

Spark's casts are lenient (`2024-1-5 x` is a date, `1d` a number), so the format is validated first.
Invalid input returns null, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_PATTERN = _DATE_PATTERN + r"T(?:[01][0-9]|2[0-3])"
_NUMBER_PATTERN = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_day(text: Column) -> Column:
    """Parse a date in strict `YYYY-MM-DD` format, returning null if it is invalid."""
    return F.when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def is_valid_date(text: Column) -> Column:
    """Return whether `parse_day` can parse the text."""
    return parse_day(text).isNotNull()


def label_day(label: Column) -> Column:
    """Extract the date from a `YYYY-MM-DDTHH` hour label, returning null if the label is invalid."""
    return F.when(
        _is_full_match(label, _HOUR_PATTERN), F.substring(label, 1, 10).try_cast("date")
    )


def parse_label_hour(label: Column) -> Column:
    """Extract the hour (0 to 23) from a label that `label_day` accepts."""
    return F.substring(label, 12, 2).try_cast("int")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding whitespace."""
    number = text.try_cast("double")
    return F.when(
        _is_full_match(text, _NUMBER_PATTERN),
        F.when(F.abs(number) < float("inf"), number),
    )


def parse_whole(text: Column) -> Column:
    """Parse with `parse_number` and truncate to an integer: `24.0` and `24.9` both become 24."""
    return parse_number(text).try_cast("int")


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset, regardless of the session time zone."""
    has_offset = text.rlike(r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z")
    return (
        F.when(has_offset, text)
        .otherwise(F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )
