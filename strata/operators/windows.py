"""Window operators for the report tables.

The inputs are Gold tables (a few dozen rows at most), so windows without a
partition are fine here; ranks and shares over large inputs should be taken
after aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from strata.operators.aggregate import exact_mean_over


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_desc(value, partition_by: list[str] | None = None) -> Column:
    """1 + number of rows (in the partition) with a strictly greater value.

    Ties share a rank and the next rank skips; NULL values rank after all
    others and share one rank.
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy(_col(value).desc_nulls_last())
    return F.rank().over(w).cast("long")


def delta_previous(value, order: Column) -> Column:
    """Value minus the previous row's value in ``order``; NULL on the first row."""
    w = Window.orderBy(order)
    return _col(value) - F.lag(_col(value)).over(w)


def baseline_value(value, order: Column) -> Column:
    """The first row's value in ``order`` on every row, NULL included."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.first(_col(value), ignorenulls=False).over(w)


def delta_baseline(value, order: Column) -> Column:
    """Value minus the first row's value in ``order``."""
    return _col(value) - baseline_value(value, order)


def group_mean(value, partition_by: list[str] | None = None) -> Column:
    """Unweighted mean of the non-null values of the partition, on every row."""
    return exact_mean_over(value, Window.partitionBy(*(partition_by or [])))


def deviation_from_mean(value) -> Column:
    """Value minus the mean of all non-null values."""
    return _col(value) - group_mean(value)


def share_of_total(value) -> Column:
    """100 * value / total of the column, as a double; NULL if the total is 0."""
    total = F.sum(_col(value)).over(Window.partitionBy())
    return F.try_divide(F.lit(100.0) * _col(value).cast("double"), total.cast("double"))


def share_of_total_rounded(value, decimals: int = 1) -> Column:
    """Percent share rounded half away from zero, computed exactly on integers.

    round(100 * n / S, d) = floor((2 * 10^(d+2) * n + S) / (2 S)) / 10^d for
    counts n >= 0, with no floating-point step before the final division.
    """
    scale = 10 ** (decimals + 2)
    n = _col(value).cast("decimal(38,0)")
    total = F.sum(_col(value)).over(Window.partitionBy()).cast("decimal(38,0)")
    num = F.lit(2 * scale).cast("decimal(38,0)") * n + total
    den = F.lit(2).cast("decimal(38,0)") * total
    units = F.when(total > 0, F.call_function("div", num, den))
    return units.cast("double") / F.lit(float(10**decimals))
