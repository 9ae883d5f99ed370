"""The two reporting months, read from the one-row control table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT = "Current"
COMPARISON = "Comparison"


class ControlTableError(ValueError):
    """The control table does not hold exactly one row."""


@dataclass(frozen=True)
class Periods:
    current: str | None
    comparison: str | None

    def months(self) -> list[str]:
        return sorted({m for m in (self.current, self.comparison) if m is not None})

    def in_periods(self, c: str = "period_month") -> Column:
        """Lines of either month; a literal test, so it reaches the Parquet scan."""
        months = self.months()
        if not months:
            return F.lit(False)
        return F.col(c).isin(months)

    def labels(self, c: str = "period_month") -> Column:
        """Array of the labels a month carries: one, both (equal months) or none."""
        parts = []
        if self.comparison is not None:
            parts.append(F.when(F.col(c) == F.lit(self.comparison), F.lit(COMPARISON)))
        if self.current is not None:
            parts.append(F.when(F.col(c) == F.lit(self.current), F.lit(CURRENT)))
        if not parts:
            return F.array().cast("array<string>")
        return F.filter(F.array(*parts), lambda x: x.isNotNull())


def control_periods(control: DataFrame) -> DataFrame:
    """The one row of current and comparison month, validated.

    Raises :class:`ControlTableError` unless the control table has exactly one row.
    At most two rows ever reach the driver.
    """
    chosen = control.select("current_period", "comparison_period")
    rows = chosen.limit(2).collect()
    if len(rows) != 1:
        raise ControlTableError(f"report_control must hold exactly one row, found {len(rows) if rows else 0}")
    return chosen


def resolve_periods(control: DataFrame) -> Periods:
    """The reporting months as Python values, for literal filters."""
    rows = control.select("current_period", "comparison_period").limit(2).collect()
    if len(rows) != 1:
        raise ControlTableError(f"report_control must hold exactly one row, found {len(rows)}")
    return Periods(current=rows[0]["current_period"], comparison=rows[0]["comparison_period"])


def with_labels(df: DataFrame, periods: Periods, c: str = "period_month") -> DataFrame:
    """One copy of each row per label its month carries, as ``period_label``.

    Applied to aggregated rows only, so equal months cost two small rows and no join.
    """
    return df.withColumn("period_label", F.explode(periods.labels(c)))
