"""Cleaning operators: renaming, lenient typing, filters and deduplication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import to_double, to_whole_long


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by mapping (exact, case-sensitive); absent keys are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def select_columns(df: DataFrame, names: Iterable[str], prefix: str | None = None) -> DataFrame:
    """Listed columns in list order, then columns starting with ``prefix`` in table order."""
    names = list(names)
    chosen = list(dict.fromkeys(names))
    if prefix:
        chosen += [c for c in df.columns if c.startswith(prefix) and c not in chosen]
    return df.select(*[F.col(f"`{c}`") for c in chosen])


def coerce_double(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace text columns by their lenient double value, in place."""
    return df.withColumns({c: to_double(c) for c in cols})


def coerce_integer(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace text columns by their lenient whole-number value, in place."""
    return df.withColumns({c: to_whole_long(c) for c in cols})


def all_not_null(cols: Iterable[str]) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (zero is a value)."""
    return df.dropna(how="any", subset=list(cols))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column equals ``value``; NULL never passes."""
    return df.where(F.col(col) == F.lit(value))


def order_columns(order: Iterable[str], descending: bool = False) -> list[Column]:
    """Sort keys with NULLs last, ascending or descending."""
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in order]


def keep_first(df: DataFrame, keys: Iterable[str], order: Iterable[str], descending: bool = False) -> DataFrame:
    """One row per key: the first by ``order`` (the last if ``descending``).

    ``row_number() == 1`` lets Spark insert a partial window group limit before
    the shuffle, so each map task sends at most one row per key: a key that
    holds a large share of the rows (or many copies of one line) is reduced
    map-side instead of landing whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_columns(order, descending))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
