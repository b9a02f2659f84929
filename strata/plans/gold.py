"""Gold layer: three aggregate tables over Silver, and their per-year variants.

The three tables measure different things and round at different points:

* income scores: count and five subject means per income band; the overall
  mean is the mean of the five unrounded means; everything is rounded last.
* school gap: per state, the mean of the mathematics and essay means per
  school type, rounded, then private minus public, rounded again.
* yearly gaps: per year, mathematics means for public/private schools and
  low/high income; gaps come from the unrounded means.

Each is a single aggregation over Silver (one shuffle of partial aggregates);
the conditional means replace per-group Python loops and a pivot. All three can
also be built from stored sums and counts (``strata.plans.summary``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.lookup import category_ordinal
from strata.functions.rounding import round_half_away, round_half_even
from strata.operators.aggregate import conditional_mean, exact_mean, grouped_means, pivot_wide

INCOME_MEANS = {
    "nota_media_ciencias_natureza": "nota_ciencias_natureza",
    "nota_media_ciencias_humanas": "nota_ciencias_humanas",
    "nota_media_linguagens": "nota_linguagens",
    "nota_media_matematica": "nota_matematica",
    "nota_media_redacao": "nota_redacao",
}
INCOME_COLUMNS = ["faixa_renda", "qtd_participantes", *INCOME_MEANS, "nota_media_geral"]
SCHOOL_COLUMNS = [
    "uf",
    "regiao",
    "nota_media_nao_informado",
    "nota_media_privada",
    "nota_media_publica",
    "gap_privada_publica",
]
YEARLY_COLUMNS = [
    "ano",
    "qtd_participantes",
    "nota_media_publica",
    "nota_media_privada",
    "gap_escola_privada_publica",
    "nota_media_renda_baixa",
    "nota_media_renda_alta",
    "gap_renda_alta_baixa",
]
# School type label -> Gold 2 column.
SCHOOL_CELLS = {
    M.NOT_STATED: "nota_media_nao_informado",
    M.PRIVATE: "nota_media_privada",
    M.PUBLIC: "nota_media_publica",
}


def band_ordinal(col="faixa_renda") -> Column:
    """Declared ordinal (1 to 5) of an income band label; NULL for anything else."""
    return category_ordinal(col, M.BAND_LABELS)


def _income(silver: DataFrame, extra_keys: list[str]) -> DataFrame:
    return income_table(grouped_means(silver, [*extra_keys, M.BAND], INCOME_MEANS, count_col=M.ID), extra_keys)


def income_table(g: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Gold income scores from counts and unrounded subject means per Silver band label."""
    overall = sum((F.col(c) for c in INCOME_MEANS), F.lit(0.0)) / F.lit(float(len(INCOME_MEANS)))
    g = g.withColumn("nota_media_geral", overall)
    band = F.when(F.col(M.BAND) == F.lit(M.NOT_STATED), F.lit(None).cast("string")).otherwise(F.col(M.BAND))
    out = g.select(
        *extra_keys,
        band.alias("faixa_renda"),
        "qtd_participantes",
        *[round_half_even(c, 1).alias(c) for c in [*INCOME_MEANS, "nota_media_geral"]],
    )
    return out.orderBy(*[F.col(k).asc_nulls_last() for k in extra_keys], band_ordinal().asc_nulls_last())


def gold_income_scores(silver: DataFrame) -> DataFrame:
    """Candidates and rounded mean scores per income band, band order, unknown last."""
    return _income(silver, [])


def gold_income_scores_by_year(silver: DataFrame) -> DataFrame:
    """Gold income scores computed separately for each exam year."""
    return _income(silver.where(F.col(M.YEAR).isNotNull()), [M.YEAR])


Mean = Callable[[str, Column], Column]


def _school(silver: DataFrame, keys: list[str], with_count: bool = False, mean: Mean = conditional_mean) -> DataFrame:
    rows = silver.where(
        F.col(M.STATE).isNotNull() & F.col(M.REGION).isNotNull() & F.col(M.SCHOOL).isNotNull()
    )
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    aggs = [F.count(F.col(M.ID)).alias("qtd_participantes")] if with_count else []
    for label, name in SCHOOL_CELLS.items():
        is_type = F.col(M.SCHOOL) == F.lit(label)
        aggs += [
            mean(M.MATH, is_type).alias(f"_mt_{name}"),
            mean(M.ESSAY, is_type).alias(f"_rd_{name}"),
        ]
    g = rows.groupBy(*keys).agg(*aggs)
    cells = {name: round_half_even((F.col(f"_mt_{name}") + F.col(f"_rd_{name}")) / F.lit(2.0), 1) for name in SCHOOL_CELLS.values()}
    counted = ["qtd_participantes"] if with_count else []
    g = g.select(*keys, *counted, *[cells[n].alias(n) for n in SCHOOL_CELLS.values()])
    gap = round_half_even(F.col("nota_media_privada") - F.col("nota_media_publica"), 1)
    return g.select(
        *keys, *counted, "nota_media_nao_informado", "nota_media_privada", "nota_media_publica", gap.alias("gap_privada_publica")
    )


def gold_school_gap(silver: DataFrame, mean: Mean = conditional_mean) -> DataFrame:
    """Per state: school-type means and the private minus public gap, gap descending.

    ``mean`` gives the mean of a Silver column over the rows that meet a condition.
    """
    g = _school(silver, [M.STATE, M.REGION], mean=mean)
    return g.orderBy(F.col("gap_privada_publica").desc_nulls_last(), F.col(M.STATE))


def gold_school_gap_by_year(silver: DataFrame) -> DataFrame:
    """Gold school gap computed separately for each exam year."""
    g = _school(silver.where(F.col(M.YEAR).isNotNull()), [M.YEAR, M.STATE, M.REGION])
    return g.orderBy(F.col(M.YEAR), F.col("gap_privada_publica").desc_nulls_last(), F.col(M.STATE))


def yearly_math_means(silver: DataFrame, mean: Mean = conditional_mean, count: Column | None = None) -> DataFrame:
    """Per exam year: rows and four conditional, unrounded mathematics means."""
    school, band = F.col(M.SCHOOL), F.col(M.BAND)
    return (
        silver.where(F.col(M.YEAR).isNotNull())
        .groupBy(M.YEAR)
        .agg(
            (F.count(F.lit(1)) if count is None else count).alias("qtd_participantes"),
            mean(M.MATH, school == F.lit(M.PUBLIC)).alias("media_publica"),
            mean(M.MATH, school == F.lit(M.PRIVATE)).alias("media_privada"),
            mean(M.MATH, band == F.lit(M.LOW_INCOME)).alias("media_renda_baixa"),
            mean(M.MATH, band == F.lit(M.HIGH_INCOME)).alias("media_renda_alta"),
        )
    )


def gold_yearly_gaps(silver: DataFrame, mean: Mean = conditional_mean, count: Column | None = None) -> DataFrame:
    """Per year: school and income mathematics means and gaps, by year."""
    m = yearly_math_means(silver, mean, count)
    school_gap = F.col("media_privada") - F.col("media_publica")
    income_gap = F.col("media_renda_alta") - F.col("media_renda_baixa")
    return m.select(
        M.YEAR,
        "qtd_participantes",
        round_half_even("media_publica").alias("nota_media_publica"),
        round_half_even("media_privada").alias("nota_media_privada"),
        round_half_even(school_gap).alias("gap_escola_privada_publica"),
        round_half_even("media_renda_baixa").alias("nota_media_renda_baixa"),
        round_half_even("media_renda_alta").alias("nota_media_renda_alta"),
        round_half_even(income_gap).alias("gap_renda_alta_baixa"),
    ).orderBy(M.YEAR)


def group_means_by_band(silver: DataFrame) -> DataFrame:
    """Count and unrounded subject means per Silver band label (no relabelling)."""
    return grouped_means(silver, [M.BAND], INCOME_MEANS, count_col=M.ID)


def group_means_by_state_school(silver: DataFrame) -> DataFrame:
    """Count and unrounded mathematics and essay means per state, region and school type."""
    return grouped_means(
        silver,
        [M.STATE, M.REGION, M.SCHOOL],
        {"nota_media_matematica": M.MATH, "nota_media_redacao": M.ESSAY},
        count_col=M.ID,
        drop_null_keys=True,
    )


def pivot_school_means(group_means: DataFrame) -> DataFrame:
    """Per state: unrounded mean of the math and essay means per school type, wide, with the gap."""
    cells = group_means.withColumn(
        "_cell", (F.col("nota_media_matematica") + F.col("nota_media_redacao")) / F.lit(2.0)
    )
    wide = pivot_wide(
        cells,
        [M.STATE, M.REGION],
        M.SCHOOL,
        "_cell",
        {M.NOT_STATED: "media_nao_informado", M.PRIVATE: "media_privada", M.PUBLIC: "media_publica"},
    )
    return wide.withColumn("gap", F.col("media_privada") - F.col("media_publica"))


def regional_indicators_by_year(silver: DataFrame) -> DataFrame:
    """Regional indicators computed separately for each exam year."""
    rows = silver.where(F.col(M.YEAR).isNotNull())
    regional = _school(rows, [M.YEAR, M.REGION])
    states = gold_school_gap_by_year(rows)
    state_mean = states.groupBy(F.col(M.YEAR).alias("_y"), F.col(M.REGION).alias("_r")).agg(
        round_half_away(exact_mean("gap_privada_publica"), 2).alias("gap_medio_estados")
    )
    cond = (regional[M.YEAR] == state_mean["_y"]) & (regional[M.REGION] == state_mean["_r"])
    joined = regional.join(state_mean, cond, "left")
    return joined.select(*regional.columns, "gap_medio_estados").orderBy(M.YEAR, M.REGION)


def regional_indicators(silver: DataFrame, school_gap: DataFrame) -> DataFrame:
    """Per region: Gold school measures grouped by region, and the plain mean
    of its states' gaps (two decimals, half away from zero)."""
    regional = _school(silver, [M.REGION])
    state_mean = school_gap.groupBy(F.col(M.REGION).alias("_r")).agg(
        round_half_away(exact_mean("gap_privada_publica"), 2).alias("gap_medio_estados")
    )
    joined = regional.join(state_mean, regional[M.REGION] == state_mean["_r"], "left")
    return joined.select(*[c for c in regional.columns], "gap_medio_estados").orderBy(M.REGION)


def state_gap_trend(silver: DataFrame) -> DataFrame:
    """Per state and exam year: the school gap, its change from the state's
    previous year and since the state's first year (windows per state)."""
    g = gold_school_gap_by_year(silver)
    w = Window.partitionBy(M.STATE).orderBy(F.col(M.YEAR))
    first = Window.partitionBy(M.STATE).orderBy(F.col(M.YEAR)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap = F.col("gap_privada_publica")
    return g.select(
        M.STATE,
        M.REGION,
        M.YEAR,
        gap,
        (gap - F.lag(gap).over(w)).alias("variacao_vs_ano_anterior"),
        (gap - F.first(gap, ignorenulls=False).over(first)).alias("variacao_desde_primeiro_ano"),
    ).orderBy(M.STATE, M.YEAR)


def city_school_gap(silver: DataFrame) -> DataFrame:
    """Per exam city (known only for the wide layout): candidates, school-type
    means and the private minus public gap, rounded as in the state table.

    One city per state holds most candidates; the partial aggregation before
    the shuffle reduces it to one row per task like any other city."""
    return _school(silver, [M.STATE, M.REGION, "CO_MUNICIPIO_PROVA"], with_count=True).orderBy(
        F.col("gap_privada_publica").desc_nulls_last(), M.STATE, "CO_MUNICIPIO_PROVA"
    )
