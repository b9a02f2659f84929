"""Reproducible random columns.

Spark's own ``rand`` draws from one stream per partition, so its values change
with the partitioning. Here every value is a hash of what identifies it (a
seed, a name, the row's number), which makes it the same wherever and however
often it is computed, and independent of all other rows and names.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_uniform(*identity) -> Column:
    """Evenly distributed double in [0, 1), the same for equal ``identity`` (columns or plain values)."""
    parts = [part if isinstance(part, Column) else F.lit(part) for part in identity]
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def hashed_normal(mean: float, deviation: float, *identity) -> Column:
    """Normally distributed double, from two uniform ones (Box and Muller, 1958)."""
    radius = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - hashed_uniform("radius", *identity)))
    angle = F.lit(2 * math.pi) * hashed_uniform("angle", *identity)
    return F.lit(float(mean)) + F.lit(float(deviation)) * radius * F.cos(angle)


def hashed_choice(weights: Mapping, *identity) -> Column:
    """One of the keys of ``weights``, each as likely as its share of their sum."""
    if not weights or min(weights.values()) < 0 or not sum(weights.values()):
        raise ValueError("weights need a positive sum and no negative value")
    drawn = hashed_uniform(*identity) * F.lit(float(sum(weights.values())))
    *firsts, last = [value for value, weight in weights.items() if weight]
    *ends, _ = accumulate(filter(None, weights.values()))
    # The last value needs no bound: it takes whatever the others leave.
    choice = F.lit(last)
    for value, end in reversed(list(zip(firsts, ends))):
        choice = F.when(drawn < F.lit(float(end)), F.lit(value)).otherwise(choice)
    return choice
