"""Aggregation operators.

Means are taken over exact sums, so that a mean does not depend on how rows are
split into partitions: a plain floating-point sum does, and a last-bit
difference can flip a later rounding tie. Each value is split into integer
millionths, summed as decimals, and a remainder, summed as a double. The
remainder is zero for data with up to six decimals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNITS_PER_ONE = 1_000_000
_UNIT_SUM = T.DecimalType(20, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split(x: Column) -> tuple[Column, Column]:
    """Integer millionths of the value, and what they leave of it (all of it when out of range)."""
    units = F.coalesce(F.rint(x * F.lit(float(UNITS_PER_ONE))).try_cast("long"), F.lit(0).cast("long"))
    return F.when(x.isNotNull(), units).cast(_UNIT_SUM), x - units.cast("double") / F.lit(float(UNITS_PER_ONE))


def exact_sum(c) -> Column:
    """Aggregate sum of a double column that is reproducible across partitionings; NULL without values."""
    units, rest = _split(_col(c))
    return F.sum(units).cast("double") / F.lit(float(UNITS_PER_ONE)) + F.sum(rest)


def exact_mean(c) -> Column:
    """Aggregate mean of a double column that is reproducible across partitionings."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))


def exact_mean_over(c, w: WindowSpec) -> Column:
    """Window mean with the same exact-sum rule (for the small report tables)."""
    x = _col(c)
    units, rest = _split(x)
    total = F.sum(units).over(w).cast("double") / F.lit(float(UNITS_PER_ONE)) + F.sum(rest).over(w)
    return F.try_divide(total, F.count(x).over(w).cast("double"))


def grouped_means(
    df: DataFrame,
    keys: Iterable[str],
    value_cols: dict[str, str],
    count_col: str | None = None,
    count_name: str = "qtd_participantes",
    drop_null_keys: bool = False,
) -> DataFrame:
    """Count and unrounded means per group.

    ``value_cols`` maps output name -> input column. The count is of non-null
    ``count_col`` values (all rows if None). With ``drop_null_keys`` rows with
    any NULL key are left out, as a grouping that ignores missing keys would.
    """
    keys = list(keys)
    if drop_null_keys:
        df = df.dropna(how="any", subset=keys)
    counter = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    aggs = [counter.alias(count_name)] + [exact_mean(src).alias(name) for name, src in value_cols.items()]
    return df.groupBy(*keys).agg(*aggs)


def conditional_mean(value, condition: Column) -> Column:
    """Mean of ``value`` over the rows meeting ``condition``; NULL if none do."""
    return exact_mean(F.when(condition, _col(value)))


def pivot_wide(
    df: DataFrame,
    index: Iterable[str],
    column: str,
    value: str,
    values: dict[str, str],
) -> DataFrame:
    """Long to wide with a declared set of pivot values.

    ``values`` maps each pivot value to its output column name, so the output
    schema never depends on the data and no extra job discovers the values.
    An absent cell is NULL.
    """
    index = list(index)
    wide = df.groupBy(*index).pivot(column, list(values)).agg(F.first(value))
    return wide.select(*index, *[F.col(f"`{v}`").alias(name) for v, name in values.items()])


def table_summary(df: DataFrame, value_col: str) -> DataFrame:
    """Row count and the sorted distinct non-null values of one column."""
    return df.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sort_array(F.collect_set(F.col(value_col))).alias("anos"),
    )


def approx_distinct(
    df: DataFrame, keys: Iterable[str], value_col: str, rsd: float = 0.005
) -> DataFrame:
    """Exact rows and a HyperLogLog++ distinct estimate per group.

    rsd=0.005 puts a 2 % error bound at four standard errors; the estimate is
    capped at the exact row count, which it can never truly exceed.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.approx_count_distinct(F.col(value_col), rsd).alias("_est"),
    )
    return agg.select(*keys, "linhas", F.least(F.col("_est"), F.col("linhas")).alias("inscricoes_distintas"))


def approx_quartiles(df: DataFrame, key: str, value_col: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 25/50/75 % quantiles per group.

    Quantiles are actual values of the group, within rank error N/accuracy.
    """
    q = F.percentile_approx(F.col(value_col), [0.25, 0.5, 0.75], accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("qtd"), q.alias("_q"))
    return agg.select(
        key, "qtd", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def least_squares(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Per group, the least-squares line y = a + b x and its R².

    Spark's regression aggregates keep running central moments, which stay
    stable on large groups where the textbook sums would cancel. With fewer
    than two distinct x the line is undefined (NULL); R² is NULL when y does
    not vary.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    px, py = F.when(both, F.col(x)), F.when(both, F.col(y))
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(px, py).alias("_xy"),
        F.var_pop(px).alias("_xx"),
        F.var_pop(py).alias("_yy"),
        F.avg(px).alias("_x"),
        F.avg(py).alias("_y"),
    )
    slope = F.try_divide("_xy", "_xx")
    return agg.select(
        key,
        "n",
        (F.col("_y") - slope * F.col("_x")).alias("intercepto"),
        slope.alias("inclinacao"),
        F.try_divide(F.col("_xy") * F.col("_xy"), F.col("_xx") * F.col("_yy")).alias("r2"),
    )
