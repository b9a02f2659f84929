"""Dictionary lookups as literal map expressions.

The dictionaries are small and fixed, so a literal map keeps the lookup inside
whole-stage code generation with no join at all. ``try_element_at`` returns
NULL for a missing or NULL key instead of failing under ANSI mode.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(x) -> Column:
    # Integer keys are made long so they compare with long code columns.
    if isinstance(x, int) and not isinstance(x, bool):
        return F.lit(x).cast("long")
    return F.lit(x)


def literal_map(mapping: dict) -> Column:
    """A literal map column holding the dictionary."""
    return F.create_map(*[_lit(x) for x in chain.from_iterable(mapping.items())])


def map_lookup(c, mapping: dict) -> Column:
    """Value for the key, exact match; NULL for unknown keys and NULL."""
    return F.try_element_at(literal_map(mapping), _col(c))


def map_with_default(c, mapping: dict, default) -> Column:
    """Value for the key, or ``default`` for anything else (NULL included)."""
    return F.coalesce(map_lookup(c, mapping), F.lit(default))


def category_ordinal(c, ordered_labels: list[str]) -> Column:
    """1-based position of the label in the declared order; NULL otherwise."""
    return map_lookup(c, {label: i + 1 for i, label in enumerate(ordered_labels)}).cast("int")
