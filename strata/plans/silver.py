"""Silver layer: typed, filtered, deduplicated and enriched candidate rows.

Order of the steps matters and is fixed: drop lines with a score that is not
numeric text (zero is a score) and lines whose essay status is not 1, then
rename and type, then deduplicate per batch year and registration number by
delivery order, then enrich with the code dictionaries. Filtering before
deduplicating means a valid later line replaces an invalid earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.lookup import map_lookup, map_with_default
from strata.functions.numeric import is_numeric_text, text_equals_number, whole_long
from strata.functions.rounding import round_half_even
from strata.operators.clean import coerce_double, keep_first, rename_columns
from strata.operators.reshape import replicate_rows

CODE_TO_BAND = {code: label for label, codes in M.INCOME_BANDS for code in codes}


def income_band(code) -> Column:
    """Broad income band of a raw income code (exact match); anything else is not stated."""
    return map_with_default(code, CODE_TO_BAND, M.NOT_STATED)


def income_description(code) -> Column:
    """Monthly family income description of a raw income code; NULL if unknown."""
    return map_lookup(code, M.INCOME_DESCRIPTIONS)


def school_type(code) -> Column:
    """School type label of a typed school code; NULL if unknown."""
    return map_lookup(code, M.SCHOOL_TYPES)


def state_region(uf) -> Column:
    """Macro-region of a state code (exact, case-sensitive); NULL otherwise."""
    return map_lookup(uf, M.STATE_REGIONS)


def type_raw(df: DataFrame) -> DataFrame:
    """Rename the raw columns to Silver names and type scores and codes leniently.

    Codes are parsed to double in one projection and made whole numbers in
    the next, so each parse is generated once rather than once per use.
    """
    renamed = rename_columns(df, M.SILVER_NAMES)
    as_double = coerce_double(renamed, M.SCORES + M.INTEGER_CODES)
    return as_double.withColumns({c: whole_long(c) for c in M.INTEGER_CODES})


def raw_complete() -> Column:
    """All five raw score texts are numeric (each then parses to a non-null double)."""
    cond = F.lit(True)
    for c in M.RAW_SCORE_COLUMNS:
        cond = cond & F.coalesce(is_numeric_text(c), F.lit(False))
    return cond


def raw_status_valid() -> Column:
    """The raw essay status text is numeric and equals the valid status."""
    return text_equals_number("TP_STATUS_REDACAO", M.VALID_ESSAY_STATUS)


def enrich(df: DataFrame) -> DataFrame:
    """Add income band, income description, school type and region labels."""
    return df.withColumns(
        {
            M.BAND: income_band("renda_codigo"),
            "renda_descricao": income_description("renda_codigo"),
            M.SCHOOL: school_type("tipo_escola_codigo"),
            M.REGION: state_region(M.STATE),
        }
    )


def _silver_order(df: DataFrame) -> DataFrame:
    labels = [M.BAND, "renda_descricao", M.SCHOOL, M.REGION]
    rest = [c for c in df.columns if c not in labels and c != M.BATCH]
    return df.select(*rest, *labels, M.BATCH)


def valid_rows(stacked: DataFrame) -> DataFrame:
    """Typed rows of the raw lines with five numeric scores and a valid essay, repeated keys included."""
    # The validity rules are tested on the raw text, before typing: a numeric
    # text always parses, so this keeps exactly the rows with complete typed
    # scores and status 1, with far smaller generated code.
    return type_raw(stacked.where(raw_complete() & raw_status_valid()))


def silver_transform(stacked: DataFrame, keep: str = "first") -> DataFrame:
    """Raw lines with batch_year -> Silver rows, one per (batch_year, id).

    ``keep='first'`` keeps the earliest valid line by delivery order;
    ``keep='last'`` keeps the latest, which is what merging corrections means.
    Columns other than the eleven raw ones pass through unchanged.
    """
    kept = keep_first(valid_rows(stacked), [M.BATCH, M.ID], M.DELIVERY_ORDER, descending=(keep == "last"))
    return _silver_order(enrich(kept))


def retention(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after cleaning per batch year and the percent kept."""
    b = before.groupBy(M.BATCH).agg(F.count(F.lit(1)).alias("linhas_antes"))
    a = after.groupBy(F.col(M.BATCH).alias("_a_batch")).agg(F.count(F.lit(1)).alias("linhas_depois"))
    joined = b.join(a, b[M.BATCH].eqNullSafe(a["_a_batch"]), "left")
    depois = F.coalesce(F.col("linhas_depois"), F.lit(0)).cast("long")
    pct = F.when(
        F.col("linhas_antes") > 0,
        round_half_even(F.lit(100.0) * depois.cast("double") / F.col("linhas_antes").cast("double"), 1),
    ).otherwise(F.lit(0.0))
    return joined.select(M.BATCH, "linhas_antes", depois.alias("linhas_depois"), pct.alias("pct_retido"))


REJECT_INCOMPLETE = "incomplete_scores"
REJECT_STATUS = "invalid_essay_status"
REJECT_DUPLICATE = "duplicate"


def silver_rejects(stacked: DataFrame) -> DataFrame:
    """Every raw line Silver drops, with the first rule it failed.

    Duplicates are found without ranking whole key groups: winners come from
    the same map-side-limited dedup as Silver; lines of a key other than the
    winner's line are duplicates, and of the winner's line (source_file,
    line_no) all verbatim copies but one are, counted by an aggregate.
    """
    raw_cols = M.RAW_COLUMNS + M.PROVENANCE_COLUMNS
    base = stacked.select(*raw_cols, M.BATCH).withColumns(
        {"_complete": raw_complete(), "_status_ok": raw_status_valid()}
    )
    invalid = base.where(~(F.col("_complete") & F.col("_status_ok"))).select(
        *raw_cols,
        M.BATCH,
        F.when(~F.col("_complete"), F.lit(REJECT_INCOMPLETE)).otherwise(F.lit(REJECT_STATUS)).alias("motivo"),
    )
    valid = base.where(F.col("_complete") & F.col("_status_ok")).select(*raw_cols, M.BATCH)
    winners = keep_first(valid, [M.BATCH, "NU_INSCRICAO"], M.DELIVERY_ORDER).select(
        F.col(M.BATCH).alias("_w_batch"),
        F.col("NU_INSCRICAO").alias("_w_id"),
        F.col("source_file").alias("_w_file"),
        F.col("line_no").alias("_w_line"),
    )
    cond = valid[M.BATCH].eqNullSafe(winners["_w_batch"]) & (valid["NU_INSCRICAO"] == winners["_w_id"])
    matched = valid.join(winners, cond, "inner")
    same_line = (F.col("source_file") == F.col("_w_file")) & (F.col("line_no") == F.col("_w_line"))
    other_lines = matched.where(~same_line).select(*raw_cols, M.BATCH, F.lit(REJECT_DUPLICATE).alias("motivo"))
    copies = (
        matched.where(same_line)
        .groupBy(*raw_cols, M.BATCH)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    extra_copies = replicate_rows(
        copies.withColumn("_extra", F.col("_copies") - 1), "_extra"
    ).select(*raw_cols, M.BATCH, F.lit(REJECT_DUPLICATE).alias("motivo"))
    return invalid.unionByName(other_lines).unionByName(extra_copies)
