"""Expression helpers for operators that use only built-in Spark functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    The optimizer inlines a regular column's expression into the filters and lambdas that reference it,
    where it would be evaluated once per reference or array element. A generator prevents this inlining.
    """
    return df.select("*", F.inline(F.array(record(**columns))))


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def constant(value: object, schema: str) -> Column:
    """Build a single literal column from nested lists and dicts."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan: O(n log n), versus O(n²) for repeated appends."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
        )
        return F.aggregate(levels, values, add_stride)

    return let(numbers, scan)


def find_indices(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the items that match the predicate."""
    return F.array_compact(
        F.transform(items, lambda item, i: F.when(predicate(item), i))
    )


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in the text that match a regex character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))
