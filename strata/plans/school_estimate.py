"""How likely candidates who did not state their school type come from a private school."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import model as M

#: Highest score there is; others count as the nearest possible one.
TOP_SCORE = 1000.0
_STATED = f"{M.SCHOOL} IN ('{M.PUBLIC}', '{M.PRIVATE}')"
_HELD_OUT = f"({_STATED} AND right({M.ID}, 1) IN ('0', '1'))"


def _bounded(score: str) -> Column:
    return F.greatest(F.least(F.col(score), F.lit(TOP_SCORE)), F.lit(0.0))


def _discriminant(silver: DataFrame) -> tuple[float, dict[str, float], dict[str, float]]:
    """Constant, weight of a point in each score, and weight of each income band, in log odds of a private school.

    Learned from sums and products of scores, in whole tenths, per school type
    and band: a dozen rows, equal however the candidates are partitioned.
    """
    tenths = [F.rint(_bounded(c) * 10).cast("long").alias(c) for c in M.SCORES]
    pairs = list(combinations_with_replacement(M.SCORES, 2))
    cells = (
        silver.where(f"{_STATED} AND NOT {_HELD_OUT}")
        .select(M.SCHOOL, F.coalesce(M.BAND, F.lit(M.NOT_STATED)).alias(M.BAND), *tenths)
        .groupBy(M.SCHOOL, M.BAND)
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(c).alias(c) for c in M.SCORES],
            *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs],
        )
        .orderBy(M.SCHOOL, M.BAND)
        .collect()
    )
    bands = sorted({r[M.BAND] for r in cells})
    size = len(M.SCORES) + len(bands)
    count, total, squares = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for r in cells:
        side, band = int(r[M.SCHOOL] == M.PRIVATE), len(M.SCORES) + bands.index(r[M.BAND])
        sums = np.array([r[c] for c in M.SCORES]) / TOP_SCORE  # hundreds of points
        count[side] += r["n"]
        total[side, : len(M.SCORES)] += sums
        total[side, band] += r["n"]
        for a, b in pairs:
            i, j = M.SCORES.index(a), M.SCORES.index(b)
            squares[side, i, j] += r[f"{a}*{b}"] / TOP_SCORE**2
            squares[side, j, i] = squares[side, i, j]
        squares[side, : len(M.SCORES), band] += sums
        squares[side, band, : len(M.SCORES)] += sums
        squares[side, band, band] += r["n"]
    weights, centre = np.zeros(size), np.zeros(size)
    if count.all():
        means = total / count[:, None]
        within = (squares.sum(axis=0) - sum(n * np.outer(m, m) for n, m in zip(count, means))) / count.sum()
        # A little variance more keeps few candidates, or bands that add up to one, solvable.
        weights = np.linalg.solve(within + 1e-3 * np.eye(size), means[1] - means[0])
        centre = means.mean(axis=0)
    constant = np.log((count[1] + 1) / (count[0] + 1)) - weights @ centre
    by_score = dict(zip(M.SCORES, (weights[: len(M.SCORES)] / 100).tolist()))
    return float(constant), by_score, dict(zip(bands, weights[len(M.SCORES) :].tolist()))


def school_type_estimate(silver: DataFrame) -> DataFrame:
    """``prob_privada`` for each candidate without a stated school type, and for those held out.

    A linear discriminant of the five scores and the income band, learned from
    candidates who stated a public or private school. Those of them whose
    registration number ends in 0 or 1 are held out: they are estimated too,
    but nothing is learned from them. A band that was not met in learning
    adds nothing. Without anything to learn from, all get one half.
    """
    constant, by_score, by_band = _discriminant(silver)
    odds = F.lit(constant)
    for score, weight in by_score.items():
        odds = odds + F.coalesce(_bounded(score), F.lit(0.0)) * F.lit(weight)
    band = F.coalesce(M.BAND, F.lit(M.NOT_STATED))
    for label, weight in by_band.items():
        odds = odds + F.when(band == label, F.lit(weight)).otherwise(F.lit(0.0))
    return silver.where(f"{_HELD_OUT} OR {M.SCHOOL} = '{M.NOT_STATED}'").select(
        M.BATCH, M.ID, M.SCHOOL, (F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))).alias("prob_privada")
    )


def estimate_quality(estimates: DataFrame) -> DataFrame:
    """One row on the held-out candidates: their number, share of private schools, mean estimate and ``auc``.

    ``auc`` is the chance that a private candidate has a higher estimate than a
    public one, equal ones counting half, with estimates taken to three decimals.
    """
    private = F.col(M.SCHOOL) == M.PRIVATE
    steps = (
        estimates.where(_STATED)
        .groupBy(F.round("prob_privada", 3).alias("p"))
        .agg(F.count_if(private).alias("a"), F.count_if(~private).alias("b"), F.sum("prob_privada").alias("s"))
    )
    # At most 1,001 rows, so one task may order them.
    below = F.sum("b").over(Window.orderBy("p")) - F.col("b") / 2
    totals = steps.withColumn("won", F.col("a") * below).agg(*[F.sum(c).alias(c) for c in ("a", "b", "s", "won")])
    n = F.col("a") + F.col("b")
    return totals.select(
        F.coalesce(n, F.lit(0)).alias("qtd_participantes"),
        F.try_divide("a", n).alias("parte_privada"),
        F.try_divide("s", n).alias("prob_media"),
        F.try_divide("won", F.col("a").cast("double") * F.col("b")).alias("auc"),
    )
