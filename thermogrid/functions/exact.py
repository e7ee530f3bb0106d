"""Sums and means of doubles with deterministic rounding and comparison.

A floating-point sum depends on summation order, which Spark does not guarantee. This only matters
when the result is rounded, or tested for a tie or for zero.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Preserves all 17 significant digits of any double from 0.0001 to 10^15.
DECIMAL = "decimal(35,20)"
# Spark's result type for an average of DECIMAL values.
_DECIMAL_MEAN = "decimal(38,24)"
_EPSILON = 2.0**-52


@dataclass(frozen=True)
class Subtotals:
    """Partial aggregates of a column that can be rolled up into its mean over any union of groups."""

    column: str

    def sums(self) -> list[Column]:
        """Return the partial aggregate expressions to compute for each group."""
        value = F.col(self.column)
        regular, large = _sum_by_magnitude(value)
        aggs = {
            "count": F.count(value),
            "sum": F.sum(value),
            "ordinary": F.try_sum(regular),
            "huge": F.sum(large),
        }
        return [agg.alias(f"{self.column}_{suffix}") for suffix, agg in aggs.items()]

    def mean(self, suffix: str = "sum") -> Column:
        return F.try_divide(F.sum(self._part(suffix)), F.sum(self._part("count")))

    def decimal_mean(self) -> Column:
        """Return the mean of the decimal terms, or null if the mean or any of their sums overflows."""
        partial_sum = self._part("ordinary")
        count = F.sum(self._part("count"))
        total = F.when(
            F.count(partial_sum) == F.count(self._part("sum")), F.try_sum(partial_sum)
        )
        # The quotient's scale is limited to the dividend's, so widen the total first where it fits.
        quotients = F.try_divide(total.try_cast(_DECIMAL_MEAN), count), F.try_divide(
            total, count
        )
        return F.coalesce(*(quotient.try_cast(_DECIMAL_MEAN) for quotient in quotients))

    def _part(self, suffix: str) -> Column:
        return F.col(f"{self.column}_{suffix}")


def sum_error_bound(value: Column) -> Column:
    """Return a bound on the rounding error between the floating-point and decimal sums, at any magnitude."""
    return _EPSILON * (1 + F.sqrt(F.count(value))) * F.sum(F.abs(value))


def sum_with_zero_tolerance(value: Column) -> Column:
    """Return the unrounded sum, or exactly 0 if its magnitude is below the rounding error bound."""
    return F.when(F.abs(F.sum(value)) < sum_error_bound(value), 0.0).otherwise(
        F.sum(value)
    )


def mean_half_up(value: Column | Subtotals, scale: int) -> Column:
    """Compute the mean in decimal arithmetic, rounding ties away from zero."""
    return _rounded_mean(value, lambda mean: F.round(mean, scale))


def mean_half_even(value: Column, scale: int) -> Column:
    """Compute the mean in decimal arithmetic, rounding ties to even."""
    return _rounded_mean(value, lambda mean: F.bround(mean, scale))


def _sum_by_magnitude(value: Column) -> tuple[Column, Column]:
    """Split values into decimal terms and terms too large for DECIMAL, to sum separately without losing precision."""
    is_large = F.abs(value) >= 1e15
    return F.when(is_large, 0.0).otherwise(value).cast(DECIMAL), F.when(
        is_large, value
    ).when(~is_large, 0.0)


def _rounded_mean(
    value: Column | Subtotals, round_fn: Callable[[Column], Column]
) -> Column:
    if isinstance(value, Subtotals):
        decimal_mean = value.decimal_mean()
        large_mean = value.mean("huge")
        fallback_mean = value.mean()
    else:
        decimal_term, large_term = _sum_by_magnitude(value)
        decimal_mean = F.try_avg(decimal_term)
        large_mean = F.avg(large_term)
        fallback_mean = F.avg(value)
    # The decimal mean is null only on overflow, where a double has no fractional digits left to round.
    double_mean = F.coalesce(decimal_mean.cast("double") + large_mean, fallback_mean)
    return F.coalesce(
        F.when(large_mean == 0, round_fn(decimal_mean).cast("double")),
        round_fn(double_mean),
    )
