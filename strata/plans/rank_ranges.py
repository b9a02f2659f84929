"""How firm the states' ranking by school gap is, from repeated draws of their candidates (bootstrap)."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.rowwise import mean_of
from strata.operators.aggregate import conditional_mean

#: Resamples that one task draws for one state and school type.
BLOCK = 250
_CELLS = 1 << 20


def _drawn(resamples: int, seed: int) -> Callable:
    """Means of resamples of one state and school type, from how often each value occurs."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        value, n = group["value"].to_numpy(), group["n"].to_numpy()
        state, school, block = (group[c][0].as_py() for c in (M.STATE, M.SCHOOL, "block"))
        draws = np.random.default_rng([seed, crc32(f"{state}/{school}".encode()), block])
        first, last = block * BLOCK, min((block + 1) * BLOCK, resamples)
        means, step = [], max(1, _CELLS // len(n))
        for at in range(first, last, step):
            means.append(draws.multinomial(n.sum(), n / n.sum(), size=min(step, last - at)) @ value / n.sum())
        rows = last - first
        return pa.table(
            {
                M.STATE: pa.array([state] * rows, pa.string()),
                M.SCHOOL: pa.array([school] * rows, pa.string()),
                "resample": pa.array(range(first, last), pa.int32()),
                "mean": pa.array(np.concatenate(means), pa.float64()),
            }
        )

    return run


def state_rank_ranges(silver: DataFrame, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """Per state: private minus public gap and its place among the states, each with the range of 95 % of all resamples.

    A candidate counts with the mean of mathematics and essay. A resample draws
    as many candidates as there are within each state and school type, with
    replacement, and ranks the states anew. States without candidates of both
    school types are left out. Equal parameters give equal rows.

    Draws are made from how often each value occurs. Scores have few distinct
    values, so the work does not grow with the candidates beyond counting them.
    """
    if resamples < 1 or seed < 0:
        raise ValueError("resamples must be positive and seed not negative")
    private, public = (F.col(M.SCHOOL) == label for label in (M.PRIVATE, M.PUBLIC))
    rows = silver.where(F.col(M.REGION).isNotNull() & (private | public)).select(
        M.STATE, M.REGION, M.SCHOOL, mean_of([M.MATH, M.ESSAY]).alias("value")
    )
    states = (
        rows.groupBy(M.STATE, M.REGION)
        .agg(
            F.count(F.lit(1)).alias("qtd_participantes"),
            (conditional_mean("value", private) - conditional_mean("value", public)).alias("gap"),
        )
        .where("gap is not null")
    )
    blocks = F.explode(F.sequence(F.lit(0), F.lit((resamples - 1) // BLOCK))).alias("block")
    means = (
        rows.groupBy(M.STATE, M.SCHOOL, "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("*", blocks)
        .groupBy(M.STATE, M.SCHOOL, "block")
        .applyInArrow(_drawn(resamples, seed), f"{M.STATE} string, {M.SCHOOL} string, resample int, mean double")
    )
    largest_first = F.col("gap").desc()
    drawn = (
        means.groupBy("resample", M.STATE)
        .agg((F.max(F.when(private, F.col("mean"))) - F.max(F.when(public, F.col("mean")))).alias("gap"))
        .where("gap is not null")
        .withColumn("posicao", F.rank().over(Window.partitionBy("resample").orderBy(largest_first)).cast("long"))
    )

    def quantile(column: str, share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})").cast(drawn.schema[column].dataType)

    ranges = drawn.groupBy(M.STATE).agg(
        *[quantile(c, q).alias(f"{c}_{end}") for c in ("gap", "posicao") for end, q in (("min", 0.025), ("max", 0.975))]
    )
    place = F.rank().over(Window.orderBy(largest_first)).cast("long")  # at most one row per state
    return states.withColumn("posicao", place).join(ranges, M.STATE).select(
        M.STATE, M.REGION, "qtd_participantes", "gap", "gap_min", "gap_max", "posicao", "posicao_min", "posicao_max"
    )
