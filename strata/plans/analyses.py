"""Analyses beyond the three Gold tables: standings, gap decomposition, unknown
codes, city resources and the dated history of candidates' results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.numeric import to_whole_long
from strata.functions.rounding import round_half_away
from strata.functions.rowwise import mean_of
from strata.operators.aggregate import conditional_mean, exact_mean
from strata.operators.clean import keep_first
from strata.plans.silver import valid_rows

#: Silver columns whose change opens a new version of a candidate's result.
VERSIONED = [M.YEAR, M.STATE, "tipo_escola_codigo", "renda_codigo", *M.SCORES]


def candidate_standing(silver: DataFrame) -> DataFrame:
    """Rank and percentile of each candidate's mean, within the batch year and within its state.

    Means have two decimals, so candidates are first counted per distinct mean.
    Ranks are running totals over those counts, whose number does not grow with
    the candidates, and each candidate then looks up its mean.
    """
    mean = round_half_away(mean_of(M.SCORES), 2).alias("nota_media")
    own = silver.select(M.BATCH, M.ID, M.STATE, mean)
    counts = own.groupBy(M.BATCH, M.STATE, "nota_media").agg(F.count(F.lit(1)).alias("n"))

    def standing(keys: list[str]) -> tuple:
        group = Window.partitionBy(*keys)
        total = F.sum("n").over(group)
        up_to = F.sum("n").over(group.orderBy("nota_media"))  # equal means included
        equal = F.sum("n").over(Window.partitionBy(*keys, "nota_media"))
        return total - up_to + 1, F.lit(100.0) * (up_to - equal) / total

    rank, percentile = standing([M.BATCH])
    state_rank, state_percentile = standing([M.BATCH, M.STATE])
    in_state = F.col(M.STATE).isNotNull()
    places = counts.select(
        F.col(M.BATCH).alias("_batch"),
        F.col(M.STATE).alias("_uf"),
        F.col("nota_media").alias("_media"),
        rank.alias("posicao"),
        percentile.alias("percentil"),
        F.when(in_state, state_rank).alias("posicao_uf"),
        F.when(in_state, state_percentile).alias("percentil_uf"),
    )
    same = (
        own[M.BATCH].eqNullSafe(places["_batch"])
        & own[M.STATE].eqNullSafe(places["_uf"])
        & (own["nota_media"] == places["_media"])
    )
    return own.join(places, same).drop("_batch", "_uf", "_media")


def school_gap_decomposition(silver: DataFrame) -> DataFrame:
    """Per exam year, the private minus public mathematics gap split by what explains it.

    ``gap_por_renda`` comes from the two school types' different mix of income
    bands, ``gap_por_escola`` from their different means within equal bands;
    both add up to ``gap_total``. Bands found in only one school type have
    nothing to compare with and are left out.
    """
    private, public = (F.col(M.SCHOOL) == label for label in (M.PRIVATE, M.PUBLIC))
    bands = (
        silver.where(F.col(M.YEAR).isNotNull() & (private | public) & (F.col(M.BAND) != M.NOT_STATED))
        .groupBy(M.YEAR, M.BAND)
        .agg(
            F.count_if(private).alias("n_priv"),
            F.count_if(public).alias("n_pub"),
            conditional_mean(M.MATH, private).alias("m_priv"),
            conditional_mean(M.MATH, public).alias("m_pub"),
        )
        .where("n_priv > 0 and n_pub > 0")
    )
    year = Window.partitionBy(M.YEAR)
    shares = bands.withColumns(
        {side: F.col(f"n_{side}") / F.sum(f"n_{side}").over(year) for side in ("priv", "pub")}
    )
    return shares.groupBy(M.YEAR).agg(
        F.sum(F.col("n_priv") + F.col("n_pub")).alias("qtd_participantes"),
        F.sum(F.expr("priv * m_priv - pub * m_pub")).alias("gap_total"),
        F.sum(F.expr("(priv - pub) * (m_priv + m_pub) / 2")).alias("gap_por_renda"),
        F.sum(F.expr("(m_priv - m_pub) * (priv + pub) / 2")).alias("gap_por_escola"),
    )


def unknown_codes(lines: DataFrame) -> DataFrame:
    """Raw state, income and school codes that the dictionaries lack, per batch year.

    States and incomes must match exactly; school codes are compared as numbers.
    ``novo`` tells codes that no earlier batch year had.
    """
    state, income, school = F.col("SG_UF_PROVA"), F.col("Q006"), F.col("TP_ESCOLA")
    known_school = F.coalesce(to_whole_long(school).isin(list(M.SCHOOL_TYPES)), F.lit(False))
    fields = {
        "SG_UF_PROVA": F.when(~state.isin(list(M.STATE_REGIONS)), state),
        "Q006": F.when(~income.isin(list(M.INCOME_DESCRIPTIONS)), income),
        "TP_ESCOLA": F.when(~known_school, school),
    }
    found = F.explode(F.array(*[F.struct(F.lit(k).alias("campo"), v.alias("codigo")) for k, v in fields.items()]))
    codes = (
        lines.select(M.BATCH, "delivered_at", found.alias("c"))
        .where("c.codigo is not null")
        .groupBy(M.BATCH, "c.campo", "c.codigo")
        .agg(F.count(F.lit(1)).alias("linhas"), F.min("delivered_at").alias("primeira_entrega"))
    )
    totals = lines.groupBy(F.col(M.BATCH).alias("_batch")).agg(F.count(F.lit(1)).alias("_total"))
    first_year = F.min(M.BATCH).over(Window.partitionBy("campo", "codigo"))
    return codes.join(totals, codes[M.BATCH].eqNullSafe(totals["_batch"])).select(
        M.BATCH,
        "campo",
        "codigo",
        "linhas",
        (F.lit(100.0) * F.col("linhas") / F.col("_total")).alias("pct_linhas"),
        "primeira_entrega",
        (F.col(M.BATCH) == first_year).alias("novo"),
    )


def city_resources(silver: DataFrame, census: DataFrame) -> DataFrame:
    """Per exam city and batch year: candidates and their mean beside the city's secondary schools.

    Of a school's declarations for a year only the latest counts. Percentages
    are of pupils, NULL for a city without secondary schools in the census.
    """
    city = "CO_MUNICIPIO_PROVA"
    candidates = (
        silver.where(F.col(city).isNotNull())
        .select(M.BATCH, city, mean_of(M.SCORES).alias("nota"))
        .groupBy(M.BATCH, city)
        .agg(F.count(F.lit(1)).alias("qtd_participantes"), exact_mean("nota").alias("nota_media"))
    )
    declared = keep_first(census, ["CO_ENTIDADE", "NU_ANO_CENSO"], ["updated_at"], descending=True)

    def pupils(condition: str) -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col("QT_MAT_MED")).otherwise(0))

    schools = (
        declared.where("QT_MAT_MED > 0")
        .groupBy(F.col("NU_ANO_CENSO").alias(M.BATCH), F.col("CO_MUNICIPIO").alias(city))
        .agg(
            F.count(F.lit(1)).alias("escolas"),
            F.sum("QT_MAT_MED").alias("alunos"),
            pupils("TP_DEPENDENCIA = 4").alias("privada"),
            pupils("IN_LABORATORIO_CIENCIAS = 1").alias("laboratorio"),
            pupils("IN_INTERNET = 1").alias("internet"),
        )
    )
    return candidates.join(schools, [M.BATCH, city], "left").select(
        M.BATCH,
        city,
        "qtd_participantes",
        "nota_media",
        F.coalesce("escolas", F.lit(0).cast("long")).alias("escolas"),
        F.coalesce("alunos", F.lit(0).cast("long")).alias("alunos"),
        *[
            (F.lit(100.0) * F.col(c) / F.col("alunos")).alias(f"pct_alunos_{c}")
            for c in ("privada", "laboratorio", "internet")
        ],
    )


def result_history(lines: DataFrame) -> DataFrame:
    """Dated versions of each candidate's valid results, from raw lines with their batch year.

    A valid line opens a version when it differs from the valid line before it;
    the version holds until the next one opens. Lines delivered at the same
    time count as one, the last by file and line. The state of Silver at a time
    t is the rows with ``valido_desde <= t`` and ``valido_ate`` NULL or later.
    """
    key = [M.BATCH, M.ID]
    rows = keep_first(valid_rows(lines), [*key, "delivered_at"], ["source_file", "line_no"], descending=True)
    order = Window.partitionBy(*key).orderBy("delivered_at")
    values = F.struct(*VERSIONED)
    opening = rows.withColumn("_opens", ~values.eqNullSafe(F.lag(values).over(order))).where("_opens")
    return opening.select(
        *key,
        F.row_number().over(order).cast("long").alias("versao"),
        F.col("delivered_at").alias("valido_desde"),
        F.lead("delivered_at").over(order).alias("valido_ate"),
        *VERSIONED,
    )
