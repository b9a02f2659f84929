"""Ordering operators: declared category order, null placement and top-k."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_desc_nulls_last(df: DataFrame, col: str, *then: str) -> DataFrame:
    """Rows by ``col`` descending with NULLs last, then by ``then`` ascending."""
    return df.orderBy(F.col(col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in then])


def top_k_per_group(
    df: DataFrame,
    group: Iterable[str],
    order: list,
    k: int,
    position: str = "posicao",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based position.

    Filtering ``row_number() <= k`` lets Spark keep only k rows per group in
    every map task before the shuffle, so a large group costs k rows of
    network traffic per task, not all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
