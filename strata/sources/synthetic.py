"""Generated candidate lines, for load tests at any volume.

Every value follows from the seed, the exam year, the column and the line's
number alone. Lines are therefore the same on any cluster, a lost task draws
them again unchanged, and a larger table begins with the lines of a smaller one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.numeric import clamp
from strata.functions.random import hashed_choice, hashed_normal
from strata.functions.rounding import round_half_even

#: Mean and standard deviation of each score before it is clamped to the scale of 0 to 1000.
SCORE_SHAPES = {
    "NU_NOTA_CN": (520, 90),
    "NU_NOTA_CH": (540, 85),
    "NU_NOTA_LC": (530, 80),
    "NU_NOTA_MT": (510, 100),
    "NU_NOTA_REDACAO": (600, 150),
}
SCHOOL_WEIGHTS = {1: 0.15, 2: 0.75, 3: 0.10}
STATUS_WEIGHTS = {1: 0.90, 2: 0.05, 3: 0.03, 4: 0.02}
LINES_PER_TASK = 4_000_000


def registration_number(year: int, number) -> Column:
    """The year, then the line's number with leading zeros up to 12 digits (longer numbers stay whole)."""
    return F.format_string("%d%012d", F.lit(year), number)


def _year_lines(spark: SparkSession, year: int, n: int, seed: int) -> DataFrame:
    tasks = max(1, min(n, max(spark.sparkContext.defaultParallelism, -(-n // LINES_PER_TASK))))
    i = F.col("id")

    def drawn(column: str, weights: Mapping) -> Column:
        return hashed_choice(weights, seed, year, column, i)

    scores = {c: round_half_even(clamp(hashed_normal(*shape, seed, year, c, i), 0.0, 1000.0), 1) for c, shape in SCORE_SHAPES.items()}
    return spark.range(0, n, 1, tasks).select(
        registration_number(year, i).alias("NU_INSCRICAO"),
        F.lit(year).cast("long").alias("NU_ANO"),
        drawn("SG_UF_PROVA", dict.fromkeys(M.STATE_REGIONS, 1)).alias("SG_UF_PROVA"),
        drawn("TP_ESCOLA", SCHOOL_WEIGHTS).cast("long").alias("TP_ESCOLA"),
        drawn("Q006", dict.fromkeys(M.INCOME_DESCRIPTIONS, 1)).alias("Q006"),
        *[score.alias(c) for c, score in scores.items()],
        drawn("TP_STATUS_REDACAO", STATUS_WEIGHTS).cast("long").alias("TP_STATUS_REDACAO"),
    )


def synthetic_candidates(spark: SparkSession, lines: Mapping[int, int], seed: int = 42) -> DataFrame:
    """``lines[year]`` candidate lines for each exam year, with independent columns.

    States and incomes are equally likely, school types and essay statuses
    weighted, scores normal within 0 to 1000 and of one decimal.
    """
    if not lines:
        return _year_lines(spark, 0, 0, seed)
    return reduce(DataFrame.unionByName, [_year_lines(spark, int(year), int(n), seed) for year, n in sorted(lines.items())])


def declared_lines(deliveries: DataFrame) -> dict[int, int]:
    """Lines that a delivery manifest declares per exam year (one entry per year)."""
    totals = deliveries.groupBy("exam_year").agg(F.sum("declared_rows").alias("n")).where("exam_year is not null")
    return {row["exam_year"]: max(row["n"] or 0, 0) for row in totals.collect()}
