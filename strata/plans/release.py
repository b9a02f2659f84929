"""Open release of candidates' results in which nobody stands out.

Candidates are alike at a place if they share batch year, school type, income
band and the place. Each is released at the finest place where at least k alike
candidates are left; those left at the end are withheld.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import model as M

ALIKE = [M.BATCH, M.SCHOOL, M.BAND]
#: From fine to coarse; the whole country comes last and needs no column.
PLACES = ["CO_MUNICIPIO_PROVA", M.STATE, M.REGION]


def release_levels(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per combination of ``ALIKE`` and ``PLACES``: its candidates ``n`` and the level of their release, NULL if withheld.

    Levels are 1 (city) to 4 (country). All candidates of a combination share
    their fate, so levels are found on these counts, not on the candidates.
    """
    cells = silver.groupBy(*ALIKE, *PLACES).agg(F.count(F.lit(1)).alias("n")).withColumn("nivel", F.lit(None).cast("int"))
    for level, place in enumerate([*PLACES, None], 1):
        known = F.col(place).isNotNull() if place else F.lit(True)
        group = Window.partitionBy(*ALIKE, *([place] if place else []))
        left = F.sum(F.when(F.col("nivel").isNull(), F.col("n"))).over(group)
        cells = cells.withColumn("nivel", F.coalesce("nivel", F.when(known & (left >= k), F.lit(level))))
    return cells


def released(silver: DataFrame, levels: DataFrame) -> DataFrame:
    """One row per released candidate: what it shares with others, and its scores; nothing that identifies it."""
    keys = [*ALIKE, *PLACES]
    levels = levels.where("nivel is not null").select(*[F.col(c).alias(f"_{c}") for c in keys], "nivel")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    place = F.coalesce(*[F.when(F.col("nivel") == i, F.col(c)) for i, c in enumerate(PLACES, 1)])
    return silver.select(*keys, *M.SCORES).join(levels, same).select(*ALIKE, "nivel", place.alias("local"), *M.SCORES)


def withheld(levels: DataFrame) -> DataFrame:
    """Per batch year: candidates, and how many of them the release leaves out."""
    left_out = F.sum(F.when(F.col("nivel").isNull(), F.col("n")).otherwise(0))
    return levels.groupBy(M.BATCH).agg(F.sum("n").alias("qtd_participantes"), left_out.alias("qtd_retidos"))
