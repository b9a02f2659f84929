"""Means across columns of one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def non_null_count(cols) -> Column:
    """How many of the columns are non-null, as an int."""
    flags = [F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in _cols(cols)]
    return reduce(lambda a, b: a + b, flags).cast("int")


def row_mean(cols) -> Column:
    """Mean of the non-null values of the row; NULL when all are NULL."""
    cs = _cols(cols)
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cs])
    return F.try_divide(total, non_null_count(cs).cast("double"))


def mean_of(cols) -> Column:
    """Plain mean of columns that are all non-null (NULL if any is NULL)."""
    cs = _cols(cols)
    return reduce(lambda a, b: a + b, cs) / F.lit(float(len(cs)))
