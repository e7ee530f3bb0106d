"""Data quality thresholds for measurement plausibility and daily completeness."""

from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class ValidationLimits:
    """Plausibility and completeness limits. NaN sorts above every number, so it fails both range checks."""

    min_temp_f: float = -60.0
    max_temp_f: float = 140.0
    max_demand_mwh: float = 500_000.0
    full_day_hours: int = 24
    min_rows_per_date: int = 40

    def plausible_temperature(self, temp_f: Column) -> Column:
        return temp_f.between(self.min_temp_f, self.max_temp_f)

    def plausible_demand(self, demand_mwh: Column) -> Column:
        return (demand_mwh > 0) & (demand_mwh <= self.max_demand_mwh)


DEFAULT_LIMITS = ValidationLimits()
