"""Lenient conversion of delivered text to numbers.

Delivered files spell missing values in many ways ('nan', empty text, '-',
'N/A', comma decimals, long garbage). A value is numeric only if, after
trimming spaces, it is an optional sign, digits with an optional point and
fraction (or a point and digits), and an optional exponent. Anything else is
NULL. Spark's own cast would accept more ('NaN', 'Infinity', '1d'), so the
pattern guards the cast and the cast never fails under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_TWO_POW_63 = float(2**63)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c) -> Column:
    """True when the trimmed text is a plain decimal number; NULL for NULL input."""
    return F.trim(_col(c)).rlike(NUMERIC_TEXT_PATTERN)


def to_double(c) -> Column:
    """Numeric text as the nearest double, else NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMERIC_TEXT_PATTERN), trimmed.try_cast("double"))


def whole_long(d) -> Column:
    """A double holding a finite whole number that fits 64 bits, as a long; else NULL."""
    d = _col(d)
    whole = (F.rint(d) == d) & (d >= F.lit(-_TWO_POW_63)) & (d < F.lit(_TWO_POW_63))
    return F.when(whole, d.cast("long"))


def to_whole_long(c) -> Column:
    """Numeric text holding a finite whole number that fits 64 bits, as a long.

    '1.0' gives 1 and '2022.0' gives 2022; '1.5', junk and out-of-range
    values give NULL.
    """
    return whole_long(to_double(c))


def text_equals_number(c, value: float) -> Column:
    """True when the text is numeric and its value equals ``value``; never NULL.

    For a whole ``value`` this is the same as ``to_whole_long(c) == value``
    with a much smaller expression.
    """
    trimmed = F.trim(_col(c))
    return F.coalesce(F.when(trimmed.rlike(NUMERIC_TEXT_PATTERN), trimmed.try_cast("double") == F.lit(float(value))), F.lit(False))


def clamp(c, low: float, high: float) -> Column:
    """The value, or the bound it lies beyond; NULL stays NULL and NaN becomes ``high``."""
    # greatest and least skip NULLs, which would turn a missing value into a bound.
    x = _col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(low)), F.lit(high)))
