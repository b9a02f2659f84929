"""Reports and chart data over the Gold tables.

Gold tables hold a few dozen rows at most, so these window queries run on a
single small partition by design; they never touch row-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.rounding import round_half_away
from strata.operators.reshape import unpivot_columns
from strata.operators.windows import (
    baseline_value,
    delta_baseline,
    delta_previous,
    deviation_from_mean,
    group_mean,
    rank_desc,
    share_of_total,
    share_of_total_rounded,
)
from strata.plans.gold import band_ordinal


def with_band_order(gold_income: DataFrame) -> DataFrame:
    """Gold income rows with the declared band ordinal, unknown bands last."""
    return gold_income.select("faixa_renda", "qtd_participantes", band_ordinal().alias("ordem_renda")).orderBy(
        F.col("ordem_renda").asc_nulls_last()
    )


def income_ranking(gold_income: DataFrame) -> DataFrame:
    """Per band: rank, step from the previous band, gap to the lowest, share of candidates."""
    order = band_ordinal().asc_nulls_last()
    x = F.col("nota_media_geral")
    return gold_income.select(
        "faixa_renda",
        "qtd_participantes",
        "nota_media_geral",
        rank_desc(x).alias("ranking_desempenho"),
        round_half_away(delta_previous(x, order), 2).alias("variacao_vs_faixa_anterior"),
        round_half_away(delta_baseline(x, order), 2).alias("gap_vs_faixa_mais_baixa"),
        share_of_total_rounded("qtd_participantes", 1).alias("pct_do_total_participantes"),
        band_ordinal().alias("_o"),
    ).orderBy(F.col("_o").asc_nulls_last()).drop("_o")


def state_ranking(gold_school: DataFrame, decimals: int = 2) -> DataFrame:
    """Per state: national and regional gap rank, regional mean gap, deviation from the national mean."""
    gap = F.col("gap_privada_publica")
    return gold_school.select(
        "uf",
        "regiao",
        "nota_media_publica",
        "nota_media_privada",
        "gap_privada_publica",
        rank_desc(gap).alias("ranking_gap_nacional"),
        rank_desc(gap, [M.REGION]).alias("ranking_gap_na_regiao"),
        round_half_away(group_mean(gap, [M.REGION]), decimals).alias("gap_medio_da_regiao"),
        round_half_away(deviation_from_mean(gap), decimals).alias("desvio_vs_media_nacional"),
    ).orderBy("ranking_gap_nacional", "uf")


def yearly_trend(gold_yearly: DataFrame) -> DataFrame:
    """Per year: change of both gaps from the previous year, base year gap, change since."""
    order = F.col(M.YEAR).asc_nulls_last()
    school = F.col("gap_escola_privada_publica")
    income = F.col("gap_renda_alta_baixa")
    return gold_yearly.select(
        *gold_yearly.columns,
        delta_previous(school, order).alias("variacao_gap_escola_vs_ano_anterior"),
        delta_previous(income, order).alias("variacao_gap_renda_vs_ano_anterior"),
        baseline_value(school, order).alias("gap_escola_ano_base"),
        delta_baseline(school, order).alias("variacao_acumulada_desde_ano_base"),
    ).orderBy(order)


def income_chart(gold_income: DataFrame) -> DataFrame:
    """Overall mean of the five known bands, in band order."""
    return (
        gold_income.where(F.col("faixa_renda").isNotNull())
        .select("faixa_renda", "nota_media_geral", band_ordinal().alias("_o"))
        .orderBy("_o")
        .drop("_o")
    )


def top_states_chart(gold_school: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the largest private minus public gap."""
    return (
        gold_school.where(F.col("gap_privada_publica").isNotNull())
        .select("uf", "regiao", "gap_privada_publica")
        .orderBy(F.col("gap_privada_publica").desc(), F.col("uf"))
        .limit(k)
    )


def gap_trend_chart(gold_yearly: DataFrame) -> DataFrame:
    """School and income gaps as two series by year, long form."""
    long = unpivot_columns(
        gold_yearly,
        [M.YEAR],
        {"gap_escola_privada_publica": "Gap Escola", "gap_renda_alta_baixa": "Gap Renda"},
        "serie",
        "gap",
    )
    return long.orderBy("serie", M.YEAR)


def share_table(gold_income: DataFrame) -> DataFrame:
    """Each band's unrounded percent share of all candidates."""
    return gold_income.select("faixa_renda", "qtd_participantes", share_of_total("qtd_participantes").alias("pct"))
