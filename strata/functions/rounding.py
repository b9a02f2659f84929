"""The two rounding rules used by the layers.

Gold tables round half to even; the SQL reports round half away from zero.
Both scale the double first, round that double to an integer and scale back,
which is not what ``F.round(x, d)`` / ``F.bround(x, d)`` do (they round the
shortest decimal form of ``x`` itself). Adding 0.0 turns -0.0 into 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, decimals: int = 1) -> Column:
    """x scaled by 10^decimals, rounded to the nearest integer with ties to even, scaled back."""
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_away(c, decimals: int = 2) -> Column:
    """x scaled by 10^decimals, rounded to the nearest integer with ties away from zero, scaled back."""
    # F.round with scale 0 rounds the double half up (away from zero) exactly:
    # a double whose shortest form ends in .5 is exactly a half.
    scale = float(10**decimals)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)
