"""Column expressions built from Spark's native functions (no Python UDFs)."""
from strata.functions.lookup import category_ordinal, map_lookup, map_with_default
from strata.functions.numeric import NUMERIC_TEXT_PATTERN, clamp, is_numeric_text, to_double, to_whole_long
from strata.functions.random import hashed_choice, hashed_normal, hashed_uniform
from strata.functions.rounding import round_half_away, round_half_even
from strata.functions.rowwise import mean_of, non_null_count, row_mean

__all__ = [
    "NUMERIC_TEXT_PATTERN",
    "category_ordinal",
    "clamp",
    "hashed_choice",
    "hashed_normal",
    "hashed_uniform",
    "is_numeric_text",
    "map_lookup",
    "map_with_default",
    "mean_of",
    "non_null_count",
    "round_half_away",
    "round_half_even",
    "row_mean",
    "to_double",
    "to_whole_long",
]
