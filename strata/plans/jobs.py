"""Runnable jobs: each takes a session and the folder holding the delivered
tables (exam_raw, exam_raw_wide, exam_deliveries as Parquet) and returns a
DataFrame. Jobs that store layers write under a fresh folder of the session's
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.numeric import is_numeric_text, to_double, to_whole_long
from strata.functions.rounding import round_half_away, round_half_even
from strata.functions.rowwise import mean_of, non_null_count, row_mean
from strata.operators.aggregate import approx_distinct, approx_quartiles, least_squares, table_summary
from strata.operators.clean import (
    coerce_double,
    coerce_integer,
    drop_incomplete,
    filter_equals,
    keep_first,
    rename_columns,
    select_columns,
)
from strata.operators.ingest import add_audit_columns, batch_fingerprint, ingestion_time, stringify_columns
from strata.operators.ordering import order_desc_nulls_last, top_k_per_group
from strata.operators.windows import (
    baseline_value,
    delta_baseline,
    delta_previous,
    deviation_from_mean,
    group_mean,
    rank_desc,
)
from strata.plans import analyses as A
from strata.plans import gold as G
from strata.plans import reports as R
from strata.plans.bronze import bronze_transform
from strata.plans.drift import score_drift
from strata.plans.effects import adjusted_gaps
from strata.plans.publish import SILVER, checked_refresh
from strata.plans.quality import Thresholds
from strata.plans.rank_ranges import state_rank_ranges
from strata.plans.refresh import (
    LayerStore,
    RawInput,
    delivered_before,
    layered_refresh,
    merge_corrections,
    reprocess_year,
    write_gold,
)
from strata.plans.release import release_levels, released, withheld
from strata.plans.school_estimate import estimate_quality, school_type_estimate
from strata.plans.silver import (
    income_band,
    income_description,
    retention,
    school_type,
    silver_rejects,
    silver_transform,
    state_region,
)
from strata.plans.summary import KEYS, gold_tables, in_batches, new_batches, replace_batches, summarise
from strata.session import new_run_dir
from strata.sources.layers import read_layer, read_table, scan_parquet_sql, write_partitioned, write_rows, write_table
from strata.sources.raw import attach_batch_year, read_deliveries, read_layout, stack_layouts, stacked_raw
from strata.sources.synthetic import declared_lines, synthetic_candidates
from strata.sources.text_lines import load_lines
from strata.sources.versions import VersionedStore

# Cutoff used by the jobs that replay an earlier state of the deliveries.
REPLAY_CUTOFF = "2023-06-01"


def _raw_input(sf_dir: str) -> RawInput:
    return RawInput.in_folder(sf_dir)


def base_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of the base layout, all candidate fields as text."""
    return read_layout(spark, _raw_input(sf_dir).raw_path, M.BASE_LAYOUT)


def wide_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of the wide layout (with exam city and presence), all candidate fields as text."""
    return read_layout(spark, _raw_input(sf_dir).wide_path, M.WIDE_LAYOUT)


def raw_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both layouts stacked by name, every line, with its batch year."""
    src = _raw_input(sf_dir)
    return stacked_raw(spark, src.raw_path, src.wide_path, src.deliveries_path)


def silver_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver: one typed, valid, enriched row per batch year and registration number."""
    return silver_transform(raw_lines(spark, sf_dir))


# ---------------------------------------------------------------- landing


def raw_as_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every base-layout column as text (line numbers as digits, delivery times as 'yyyy-MM-dd HH:mm:ss[.f]'), NULL kept."""
    return stringify_columns(base_lines(spark, sf_dir))


def raw_with_audit(spark: SparkSession, sf_dir: str, source: str = M.DEFAULT_SOURCE_TAG) -> DataFrame:
    """Each base line with the run's source tag and one ingestion time for the whole run."""
    stamped = add_audit_columns(base_lines(spark, sf_dir), source, ingestion_time())
    return stamped.select("source_file", "line_no", "_source", "_ingested_at")


def stacked_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both layouts stacked by column name; a column one layout lacks is NULL there."""
    return stack_layouts(base_lines(spark, sf_dir), wide_lines(spark, sf_dir))


def raw_years_scan(spark: SparkSession, sf_dir: str, years=M.DEFAULT_YEARS) -> DataFrame:
    """Lines of the requested years from listed files, all text, stacked by name."""
    return _raw_input(sf_dir).lines(spark, years)


def raw_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch year: line count and a content digest that tells whether the year's data changed."""
    return batch_fingerprint(raw_lines(spark, sf_dir), M.BATCH, M.CANDIDATE_COLUMNS)


def bronze_rows(spark: SparkSession, sf_dir: str, source: str = M.DEFAULT_SOURCE_TAG) -> DataFrame:
    """Bronze over every line, stored per batch year and read back."""
    out = new_run_dir(spark, "bronze")
    write_partitioned(bronze_transform(raw_lines(spark, sf_dir), source), out)
    return read_layer(spark, out)


def bronze_rewrite_year(spark: SparkSession, sf_dir: str, year: int = 2022) -> DataFrame:
    """Store Bronze for all years, then rewrite one year from its earlier lines only."""
    out = new_run_dir(spark, "bronze")
    lines = raw_lines(spark, sf_dir)
    write_partitioned(bronze_transform(lines), out)
    late = delivered_before(lines.where(F.col(M.BATCH) == year), REPLAY_CUTOFF)
    write_partitioned(bronze_transform(late), out, years=[year])
    return read_layer(spark, out)


def text_files_loaded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text files with headers of their own, landed as Bronze; Silver and the broken lines are stored beside it."""
    store = LayerStore(new_run_dir(spark, "layers"))
    loaded = load_lines(spark.read.parquet(f"{sf_dir.rstrip('/')}/exam_csv_lines.parquet"))
    write_partitioned(loaded.rows, store.bronze)
    write_partitioned(loaded.rejected, store.quarantine)
    bronze = read_layer(spark, store.bronze, schema=loaded.rows.schema)
    # These files come without a delivery time: file and line decide which line of a candidate is first.
    undated = bronze.withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
    write_partitioned(silver_transform(undated), store.silver)
    return bronze


def delivery_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per file: declared against received lines; missing, unlisted or mismatched."""
    lines = stack_layouts(base_lines(spark, sf_dir), wide_lines(spark, sf_dir))
    received = lines.groupBy("source_file").agg(
        F.countDistinct("line_no").alias("linhas_recebidas"), F.count(F.lit(1)).alias("linhas_totais")
    )
    manifest = read_deliveries(spark, _raw_input(sf_dir).deliveries_path).select(
        "source_file", "exam_year", "layout", "declared_rows"
    )
    joined = manifest.join(received, "source_file", "full_outer")
    got = F.coalesce(F.col("linhas_recebidas"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("linhas_totais"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("layout").isNull(), "unlisted")
        .when(total == 0, "missing")
        .when(got == F.col("declared_rows"), "ok")
        .otherwise("mismatch")
    )
    return joined.select(
        "source_file",
        "exam_year",
        "layout",
        "declared_rows",
        got.alias("linhas_recebidas"),
        total.alias("linhas_totais"),
        status.alias("situacao"),
    )


PROFILED_FIELDS = [
    "NU_ANO",
    "TP_ESCOLA",
    "NU_NOTA_CN",
    "NU_NOTA_CH",
    "NU_NOTA_LC",
    "NU_NOTA_MT",
    "NU_NOTA_REDACAO",
    "TP_STATUS_REDACAO",
]


def raw_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch year and field: null, empty, numeric and other values.

    One aggregation computes all counters per year (map-side combined); only
    the small result is unpivoted to one row per field.
    """
    lines = raw_lines(spark, sf_dir)
    aggs = []
    for f in PROFILED_FIELDS:
        c = F.col(f)
        kind = (
            F.when(c.isNull(), "nulos")
            .when(F.trim(c) == "", "vazios")
            .when(is_numeric_text(c), "numericos")
            .otherwise("outros")
        )
        for k in ("nulos", "vazios", "numericos", "outros"):
            aggs.append(F.sum(F.when(kind == k, 1).otherwise(0)).cast("long").alias(f"{f}|{k}"))
    wide = lines.groupBy(M.BATCH).agg(*aggs)
    per_field = [
        F.struct(
            F.lit(f).alias("campo"),
            *[F.col(f"`{f}|{k}`").alias(k) for k in ("nulos", "vazios", "numericos", "outros")],
        )
        for f in PROFILED_FIELDS
    ]
    return wide.select(M.BATCH, F.explode(F.array(*per_field)).alias("p")).select(M.BATCH, "p.*")


def distinct_candidates_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch year: exact lines and an estimate (within 2 %) of distinct registration numbers."""
    return approx_distinct(raw_lines(spark, sf_dir), [M.BATCH], "NU_INSCRICAO")


def first_raw_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First raw line per batch year and registration number, by delivery order."""
    cols = [M.BATCH, *M.RAW_COLUMNS, *M.PROVENANCE_COLUMNS]
    return keep_first(raw_lines(spark, sf_dir), [M.BATCH, "NU_INSCRICAO"], M.DELIVERY_ORDER).select(*cols)


def generated_candidates(spark: SparkSession, sf_dir: str, lines_per_year: int | None = None, seed: int = 42) -> DataFrame:
    """Generated lines for every exam year of the manifest, by default as many as its files declare."""
    declared = declared_lines(read_deliveries(spark, _raw_input(sf_dir).deliveries_path))
    if lines_per_year is not None:
        declared = dict.fromkeys(declared, lines_per_year)
    return synthetic_candidates(spark, declared, seed)


# ---------------------------------------------------------------- row operators


def wide_renamed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wide-layout lines with the eleven raw columns renamed to their Silver names."""
    return rename_columns(wide_lines(spark, sf_dir), M.SILVER_NAMES)


def wide_presence_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registration number and provenance, then every per-subject presence column."""
    return select_columns(wide_lines(spark, sf_dir), ["NU_INSCRICAO", "source_file", "line_no"], "TP_PRESENCA_")


def raw_scores_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five score texts of each base line as lenient doubles."""
    typed = coerce_double(base_lines(spark, sf_dir), M.RAW_SCORE_COLUMNS)
    return typed.select(
        "source_file", "line_no", *[F.col(r).alias(M.SILVER_NAMES[r]) for r in M.RAW_SCORE_COLUMNS]
    )


def raw_codes_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Year, school and essay-status codes of each base line as lenient whole numbers."""
    typed = coerce_integer(base_lines(spark, sf_dir), M.RAW_CODE_COLUMNS)
    return typed.select("source_file", "line_no", *[F.col(r).alias(M.SILVER_NAMES[r]) for r in M.RAW_CODE_COLUMNS])


def complete_raw_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base lines whose five scores all parse (zero is a score)."""
    lines = base_lines(spark, sf_dir)
    typed = lines.withColumns({f"_{c}": to_double(c) for c in M.RAW_SCORE_COLUMNS})
    return drop_incomplete(typed, [f"_{c}" for c in M.RAW_SCORE_COLUMNS]).select(*lines.columns)


def valid_status_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base lines whose essay status is 1 ('1', '1.0', ' 1')."""
    lines = base_lines(spark, sf_dir)
    typed = lines.withColumn("_status", to_whole_long("TP_STATUS_REDACAO"))
    return filter_equals(typed, "_status", M.VALID_ESSAY_STATUS).drop("_status")


def raw_row_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean of the parsable scores of each base line and how many there are."""
    scores = [to_double(c) for c in M.RAW_SCORE_COLUMNS]
    return base_lines(spark, sf_dir).select(
        "source_file", "line_no", row_mean(scores).alias("media_disponivel"), non_null_count(scores).alias("n_notas")
    )


def _code_counts(spark: SparkSession, sf_dir: str, code_col: str, label_col: str, label) -> DataFrame:
    counts = base_lines(spark, sf_dir).groupBy(code_col).agg(F.count(F.lit(1)).alias("linhas"))
    return counts.select(code_col, label(F.col(code_col)).alias(label_col), "linhas")


def income_band_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct raw income code with its broad band and line count."""
    return _code_counts(spark, sf_dir, "Q006", "faixa_renda", income_band)


def income_description_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct raw income code with its monthly income description and line count."""
    return _code_counts(spark, sf_dir, "Q006", "renda_descricao", income_description)


def state_region_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct raw state code with its macro-region and line count."""
    return _code_counts(spark, sf_dir, "SG_UF_PROVA", "regiao", state_region)


def school_type_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each typed school code with its school type label and line count."""
    typed = base_lines(spark, sf_dir).select(to_whole_long("TP_ESCOLA").alias("tipo_escola_codigo"))
    counts = typed.groupBy("tipo_escola_codigo").agg(F.count(F.lit(1)).alias("linhas"))
    return counts.select("tipo_escola_codigo", school_type(F.col("tipo_escola_codigo")).alias("tipo_escola"), "linhas")


# ---------------------------------------------------------------- silver


def silver_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch year: lines before and after Silver cleaning and the percent kept."""
    lines = raw_lines(spark, sf_dir)
    return retention(lines, silver_transform(lines))


def silver_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected lines with their reason, stored per batch year and read back."""
    out = new_run_dir(spark, "quarantine")
    rejects = silver_rejects(raw_lines(spark, sf_dir))
    write_partitioned(rejects, out)
    return read_layer(spark, out, schema=rejects.schema).select(*rejects.columns)


def silver_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver stored per batch year and read back; retention per batch year is stored beside it."""
    store = LayerStore(new_run_dir(spark, "layers"))
    lines = raw_lines(spark, sf_dir)
    rows = silver_transform(lines)
    write_partitioned(rows, store.silver)
    silver = read_layer(spark, store.silver, schema=rows.schema)
    write_table(retention(lines, silver), store.retention)
    return silver


def silver_rewrite_year(spark: SparkSession, sf_dir: str, year: int = 2022) -> DataFrame:
    """Store Silver for all years, then rewrite one year from its earlier lines only."""
    out = new_run_dir(spark, "silver")
    lines = raw_lines(spark, sf_dir)
    write_partitioned(silver_transform(lines), out)
    early = delivered_before(lines.where(F.col(M.BATCH) == year), REPLAY_CUTOFF)
    write_partitioned(silver_transform(early), out, years=[year])
    return read_layer(spark, out)


def silver_latest_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver from early deliveries, then later deliveries merged in: latest valid row per key."""
    out = new_run_dir(spark, "silver")
    lines = raw_lines(spark, sf_dir)
    cutoff = F.lit(REPLAY_CUTOFF).cast("timestamp_ntz")
    write_partitioned(silver_transform(lines.where(F.col("delivered_at") < cutoff), keep="last"), out)
    return merge_corrections(spark, out, lines.where(F.col("delivered_at") >= cutoff))


def silver_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver row count and the sorted exam years present."""
    return table_summary(silver_rows(spark, sf_dir), M.YEAR)


def candidate_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per Silver row: the unrounded mean of the five subject scores."""
    s = silver_rows(spark, sf_dir)
    return s.select(M.BATCH, M.ID, mean_of(M.SCORES).alias("nota_media"))


def candidate_means_one_decimal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidate means rounded to one decimal, ties to even (the Gold rule)."""
    m = candidate_means(spark, sf_dir)
    return m.select(M.BATCH, M.ID, round_half_even("nota_media", 1).alias("nota_media_1"))


def candidate_means_two_decimals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidate means rounded to two decimals, ties away from zero (the report rule)."""
    m = candidate_means(spark, sf_dir)
    return m.select(M.BATCH, M.ID, round_half_away("nota_media", 2).alias("nota_media_2"))


def top_candidates(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ten best mean scores of each batch year, ties by registration number."""
    s = silver_rows(spark, sf_dir).select(M.BATCH, M.ID, M.STATE, mean_of(M.SCORES).alias("nota_media"))
    top = top_k_per_group(s, [M.BATCH], [F.col("nota_media").desc(), F.col(M.ID).asc()], k)
    return top.select(M.BATCH, "posicao", M.ID, M.STATE, "nota_media")


def band_score_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quartiles of candidates' mean score per income band."""
    s = silver_rows(spark, sf_dir).select(M.BAND, mean_of(M.SCORES).alias("nota_media"))
    return approx_quartiles(s, M.BAND, "nota_media")


def score_income_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per exam year: least-squares line of mean score on income band ordinal, with R²."""
    s = silver_rows(spark, sf_dir).select(
        M.YEAR, G.band_ordinal().cast("double").alias("x"), mean_of(M.SCORES).alias("y")
    )
    s = s.where(F.col(M.YEAR).isNotNull() & F.col("x").isNotNull())
    return least_squares(s, M.YEAR, "x", "y")


# ---------------------------------------------------------------- gold


def income_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold: candidates and rounded mean scores per income band, unknown band last."""
    return G.gold_income_scores(silver_rows(spark, sf_dir))


def school_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold: per state, school-type means and the private minus public gap."""
    return G.gold_school_gap(silver_rows(spark, sf_dir))


def yearly_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold: per exam year, school and income mathematics means and gaps."""
    return G.gold_yearly_gaps(silver_rows(spark, sf_dir))


def _replaced(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Store a Gold table in place of the previous one; return it as stored."""
    path = LayerStore(new_run_dir(spark, "layers")).gold(name)
    write_table(table, path)
    return read_table(spark, path)


def _replaced_rows(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Like ``_replaced``, for a table with a row per candidate or place, which no single task should write."""
    path = LayerStore(new_run_dir(spark, "layers")).gold(name)
    write_rows(table, path)
    return read_table(spark, path)


def income_scores_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Gold income table, written and read back."""
    return _replaced(spark, M.GOLD_INCOME, income_scores(spark, sf_dir))


def school_gap_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Gold school gap table, written and read back."""
    return _replaced(spark, M.GOLD_SCHOOL, school_gap(spark, sf_dir))


def yearly_gaps_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Gold table of yearly gaps, written and read back."""
    return _replaced(spark, M.GOLD_YEARLY, yearly_gaps(spark, sf_dir))


def income_scores_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold income scores computed separately for each exam year."""
    return G.gold_income_scores_by_year(silver_rows(spark, sf_dir))


def school_gap_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold school gap computed separately for each exam year."""
    return G.gold_school_gap_by_year(silver_rows(spark, sf_dir))


def band_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and unrounded subject means per Silver income band label."""
    return G.group_means_by_band(silver_rows(spark, sf_dir))


def state_school_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and unrounded mathematics and essay means per state, region and school type."""
    return G.group_means_by_state_school(silver_rows(spark, sf_dir))


def state_school_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per state: unrounded school-type cells side by side, with the private minus public gap."""
    return G.pivot_school_means(state_school_means(spark, sf_dir))


def yearly_conditional_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per exam year: rows and four conditional mathematics means in one pass."""
    return G.yearly_math_means(silver_rows(spark, sf_dir))


def state_gap_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per state and year: school gap, change from the previous year and since the first."""
    return G.state_gap_trend(silver_rows(spark, sf_dir))


def city_school_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per exam city (wide layout): candidates, school-type means and the gap."""
    return G.city_school_gap(silver_rows(spark, sf_dir))


DAY_ONE_SCORES = ["NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_REDACAO"]
DAY_TWO_SCORES = ["NU_NOTA_CN", "NU_NOTA_MT"]


def absence_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch year: candidates (first line per registration number) by
    which exam day left them without scores.

    Day one covers humanities, languages and the essay; day two natural
    sciences and mathematics. A day counts as missed when none of its
    scores is numeric text. Explains most of what Silver drops.
    """
    first = keep_first(raw_lines(spark, sf_dir), [M.BATCH, "NU_INSCRICAO"], M.DELIVERY_ORDER)

    def missed(cols):
        cond = F.lit(True)
        for c in cols:
            cond = cond & ~F.coalesce(is_numeric_text(c), F.lit(False))
        return cond

    d1, d2 = missed(DAY_ONE_SCORES), missed(DAY_TWO_SCORES)
    counts = first.groupBy(M.BATCH).agg(
        F.count(F.lit(1)).alias("candidatos"),
        F.sum(F.when(~d1 & ~d2, 1).otherwise(0)).cast("long").alias("presentes_dois_dias"),
        F.sum(F.when(d1 & ~d2, 1).otherwise(0)).cast("long").alias("ausentes_dia1"),
        F.sum(F.when(~d1 & d2, 1).otherwise(0)).cast("long").alias("ausentes_dia2"),
        F.sum(F.when(d1 & d2, 1).otherwise(0)).cast("long").alias("ausentes_dois_dias"),
    )
    return counts.orderBy(F.col(M.BATCH).asc_nulls_last())


PRESENCE_SUBJECTS = {
    "CN": ("TP_PRESENCA_CN", "NU_NOTA_CN"),
    "CH": ("TP_PRESENCA_CH", "NU_NOTA_CH"),
    "LC": ("TP_PRESENCA_LC", "NU_NOTA_LC"),
    "MT": ("TP_PRESENCA_MT", "NU_NOTA_MT"),
}


def presence_vs_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch year, subject and presence code of the wide layout: lines
    with and without a numeric score. A present candidate without a score,
    or an absent one with a score, points at a broken delivery.

    The four subjects are unpivoted per line and counted map-side before the
    shuffle, so the shuffle carries a handful of rows per task.
    """
    src = _raw_input(sf_dir)
    wide = attach_batch_year(wide_lines(spark, sf_dir), read_deliveries(spark, src.deliveries_path))
    per_subject = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("materia"), F.col(p).alias("presenca"), is_numeric_text(n).alias("_has"))
                for k, (p, n) in PRESENCE_SUBJECTS.items()
            ]
        )
    ).alias("s")
    flat = wide.select(M.BATCH, per_subject).select(M.BATCH, "s.*")
    has = F.coalesce(F.col("_has"), F.lit(False))
    return flat.groupBy(M.BATCH, "materia", "presenca").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum(F.when(has, 1).otherwise(0)).cast("long").alias("com_nota"),
        F.sum(F.when(has, 0).otherwise(1)).cast("long").alias("sem_nota"),
    )


def region_indicators_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regional school measures and mean state gap per region and exam year."""
    return G.regional_indicators_by_year(silver_rows(spark, sf_dir))


def region_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per region: school measures and the plain mean of its states' gaps."""
    s = silver_rows(spark, sf_dir)
    return G.regional_indicators(s, G.gold_school_gap(s))


def gold_rewrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the Gold tables from early deliveries, replace them from all, read income back."""
    store = LayerStore(new_run_dir(spark, "gold"))
    lines = raw_lines(spark, sf_dir)
    write_gold(silver_transform(delivered_before(lines, REPLAY_CUTOFF)), store)
    write_gold(silver_transform(lines), store)
    return read_table(spark, store.gold(M.GOLD_INCOME))


def gold_summary(spark: SparkSession, sf_dir: str, cutoff: str = "2024-03-01 00:00:00") -> DataFrame:
    """Store the summary that feeds Gold as of ``cutoff``, then replace the batch years with later lines.

    The three Gold tables are written beside it, from the summary alone.
    """
    store = LayerStore(new_run_dir(spark, "layers"))
    lines = raw_lines(spark, sf_dir)
    first = summarise(silver_transform(delivered_before(lines, cutoff)))
    write_partitioned(first, store.summary)
    late = new_batches(lines, cutoff)
    if late:
        replace_batches(silver_transform(in_batches(lines, late)), store.summary, late)
    summary = read_layer(spark, store.summary, schema=first.schema)
    for name, table in gold_tables(summary).items():
        write_table(table, store.gold(name))
    return summary.select(*KEYS, *[c for c in first.columns if c not in KEYS])


def school_gap_by_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the school-gap Gold table, then query it by path from SQL."""
    path = LayerStore(new_run_dir(spark, "gold")).gold(M.GOLD_SCHOOL)
    write_table(G.gold_school_gap(silver_rows(spark, sf_dir)), path)
    return scan_parquet_sql(
        spark, path, ["uf", "regiao", "nota_media_publica", "nota_media_privada", "gap_privada_publica"]
    )


# ---------------------------------------------------------------- analyses


def candidate_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each candidate's rank and percentile by mean score, in the batch year and in its state."""
    return A.candidate_standing(silver_rows(spark, sf_dir))


def school_gap_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per exam year: the school gap in mathematics, split into income mix and the rest."""
    return A.school_gap_decomposition(silver_rows(spark, sf_dir))


def unlisted_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw state, income and school codes that the dictionaries lack, per batch year."""
    return A.unknown_codes(raw_lines(spark, sf_dir))


def city_resources_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold table of exam cities: candidates' mean beside the census of their schools; written and read back."""
    census = spark.read.parquet(f"{sf_dir.rstrip('/')}/school_census.parquet")
    return _replaced_rows(spark, M.GOLD_CITY, A.city_resources(silver_rows(spark, sf_dir), census))


def candidate_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dated versions of every candidate's valid results."""
    return A.result_history(raw_lines(spark, sf_dir))


def effects_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per exam year: what income, school type and region are each worth, the other two held equal."""
    return adjusted_gaps(silver_rows(spark, sf_dir))


def open_results(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Results for open use, each alike to at least k - 1 others; stored, with counts of withheld candidates beside them."""
    silver = silver_stored(spark, sf_dir)
    levels = _replaced_rows(spark, "release_levels", release_levels(silver, k))
    _replaced(spark, "release_withheld", withheld(levels))
    return _replaced_rows(spark, "release", released(silver, levels))


def school_types_estimated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chance of a private school for candidates who did not state theirs; stored, with its quality on held-out ones beside it."""
    estimates = _replaced_rows(spark, "school_estimate", school_type_estimate(silver_stored(spark, sf_dir)))
    _replaced(spark, "school_estimate_quality", estimate_quality(estimates))
    return estimates


def state_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """States by school gap, with the range of gaps and places they take when candidates are drawn anew."""
    return state_rank_ranges(silver_stored(spark, sf_dir))


def file_score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivered file and subject: distance of its scores from the rest of the year, and the nearest subject."""
    src = _raw_input(sf_dir)
    wide = read_layout(spark, src.wide_path, M.WIDE_LAYOUT)
    return score_drift([base_lines(spark, sf_dir), wide], read_deliveries(spark, src.deliveries_path))


# ---------------------------------------------------------------- reports


def income_band_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold income rows with their band ordinal, unknown band last."""
    return R.with_band_order(income_scores(spark, sf_dir))


def states_by_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """States by private minus public gap, largest first, missing gaps last."""
    return order_desc_nulls_last(school_gap(spark, sf_dir).select("uf", "regiao", "gap_privada_publica"), "gap_privada_publica", "uf")


def income_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Income report: rank, step from the previous band, gap to the lowest, share of candidates."""
    return R.income_ranking(income_scores(spark, sf_dir))


def state_report(spark: SparkSession, sf_dir: str, decimals: int = 2) -> DataFrame:
    """State report: national and regional rank, regional mean gap, deviation from the national mean."""
    return R.state_ranking(school_gap(spark, sf_dir), decimals)


def trend_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trend report: yearly change of both gaps, base-year school gap and change since."""
    return R.yearly_trend(yearly_gaps(spark, sf_dir))


def income_chart_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overall mean of the five known income bands, in band order."""
    return R.income_chart(income_scores(spark, sf_dir))


def top_states_chart_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten states with the largest private minus public gap."""
    return R.top_states_chart(school_gap(spark, sf_dir))


def gap_trend_chart_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """School and income gaps as two series by year, long form."""
    return R.gap_trend_chart(yearly_gaps(spark, sf_dir))


def band_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each income band's share of all candidates, in percent."""
    return R.share_table(income_scores(spark, sf_dir))


def state_gap_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National rank of each state's gap (ties share, missing last)."""
    g = school_gap(spark, sf_dir)
    return g.select("uf", "gap_privada_publica", rank_desc("gap_privada_publica").alias("ranking"))


def state_gap_rank_in_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank of each state's gap within its region."""
    g = school_gap(spark, sf_dir)
    return g.select("uf", "regiao", "gap_privada_publica", rank_desc("gap_privada_publica", [M.REGION]).alias("ranking_regiao"))


def region_mean_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """On every state row, the unweighted mean gap of its region."""
    g = school_gap(spark, sf_dir)
    return g.select("uf", "regiao", group_mean("gap_privada_publica", [M.REGION]).alias("gap_medio_regiao"))


def state_gap_deviation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each state's gap minus the unweighted national mean of state gaps."""
    g = school_gap(spark, sf_dir)
    return g.select("uf", deviation_from_mean("gap_privada_publica").alias("desvio"))


def _year_order():
    return F.col(M.YEAR).asc_nulls_last()


def school_gap_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly school gap and its change from the previous year."""
    g = yearly_gaps(spark, sf_dir)
    gap = F.col("gap_escola_privada_publica")
    return g.select(M.YEAR, gap, delta_previous(gap, _year_order()).alias("variacao")).orderBy(M.YEAR)


def school_gap_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first year's school gap on every year."""
    g = yearly_gaps(spark, sf_dir)
    return g.select(M.YEAR, baseline_value("gap_escola_privada_publica", _year_order()).alias("gap_ano_base")).orderBy(M.YEAR)


def school_gap_since_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change of the yearly school gap since the first year."""
    g = yearly_gaps(spark, sf_dir)
    return g.select(
        M.YEAR, delta_baseline("gap_escola_privada_publica", _year_order()).alias("variacao_acumulada")
    ).orderBy(M.YEAR)


# ---------------------------------------------------------------- refresh


def refresh_all_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The multi-year refresh; returns the consolidated Silver it stored."""
    return layered_refresh(spark, _raw_input(sf_dir), new_run_dir(spark, "layers")).silver


def reprocess_late_year(spark: SparkSession, sf_dir: str, year: int = 2023) -> DataFrame:
    """Refresh all years as of the replay cutoff, then rerun one year from all its lines."""
    base = new_run_dir(spark, "layers")
    layered_refresh(spark, RawInput.in_folder(sf_dir, REPLAY_CUTOFF), base)
    silver = reprocess_year(spark, _raw_input(sf_dir), base, year).silver
    return silver.select(*[c for c in silver.columns if c not in M.AUDIT_COLUMNS])


def quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh all years behind the quality checks; every check with its value and threshold."""
    store = VersionedStore(spark, new_run_dir(spark, "published"))
    return checked_refresh(spark, _raw_input(sf_dir), store).checks


#: Refreshes as (batch years, delivery cutoff). No file belongs to 2024, so the second one must not be published.
PUBLISHED_IN_TURN = [((2021, 2022, 2023), "2024-03-01 00:00:00"), ((2021, 2022, 2023, 2024), None), ((2022,), None)]


def published_silver(spark: SparkSession, sf_dir: str, refreshes=PUBLISHED_IN_TURN) -> DataFrame:
    """Silver as readers see it after several refreshes, each published only if all its years have rows."""
    store = VersionedStore(spark, new_run_dir(spark, "published"))
    any_rows = Thresholds(min_retention_pct=0.0, min_known_region_share=0.0)
    for years, cutoff in refreshes:
        checked_refresh(spark, RawInput.in_folder(sf_dir, cutoff), store, years, thresholds=any_rows)
    if not store.published():
        return silver_rows(spark, sf_dir).where(F.lit(False))
    return store.read(SILVER).drop(*M.AUDIT_COLUMNS)
