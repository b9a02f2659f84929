"""Reports over fixed Gold figures (inputs), with the derived columns worked out by hand."""

import pytest

from strata.plans import reports as R

BANDS = ["Baixa renda", "Média-baixa renda", "Média renda", "Média-alta renda", "Alta renda"]


def test_income_ranking(spark):
    overall = [512.3, 556.5, 595.8, 617.6, 635.6]
    # Listed out of band order on purpose: the report orders by band.
    rows = [(b, 100, x) for b, x in reversed(list(zip(BANDS, overall)))]
    df = spark.createDataFrame(rows, "faixa_renda string, qtd_participantes long, nota_media_geral double")
    got = [tuple(r) for r in R.income_ranking(df).collect()]
    assert [r[0] for r in got] == BANDS
    assert [r[3] for r in got] == [5, 4, 3, 2, 1]
    assert [r[4] for r in got] == [None, 44.2, 39.3, 21.8, 18.0]
    assert [r[5] for r in got] == [0.0, 44.2, 83.5, 105.3, 123.3]
    assert [r[6] for r in got] == [20.0] * 5


def test_income_ranking_unknown_band_last(spark):
    rows = [(None, 1, 700.0), ("Baixa renda", 2, 500.0)]
    df = spark.createDataFrame(rows, "faixa_renda string, qtd_participantes long, nota_media_geral double")
    got = [tuple(r) for r in R.income_ranking(df).collect()]
    assert got == [("Baixa renda", 2, 500.0, 2, None, 0.0, 66.7), (None, 1, 700.0, 1, 200.0, 200.0, 33.3)]


def test_state_ranking(spark):
    gaps = [
        ("PI", "Nordeste", 162.0), ("CE", "Nordeste", 156.2), ("AC", "Norte", 147.8), ("TO", "Norte", 145.5),
        ("GO", "Centro-Oeste", 144.3), ("MA", "Nordeste", 140.7), ("AM", "Norte", 139.3), ("MG", "Sudeste", 138.1),
        ("MT", "Centro-Oeste", 137.7), ("MS", "Centro-Oeste", 131.8),
    ]
    df = spark.createDataFrame(
        [(u, r, 500.0, 500.0 + g, g) for u, r, g in gaps],
        "uf string, regiao string, nota_media_publica double, nota_media_privada double, gap_privada_publica double",
    )
    got = {r.uf: r for r in R.state_ranking(df).collect()}
    assert [got[u].ranking_gap_nacional for u, _, _ in gaps] == list(range(1, 11))
    assert [got[u].ranking_gap_na_regiao for u in ("PI", "CE", "MA", "AC", "TO", "AM", "GO", "MT", "MS", "MG")] == [1, 2, 3, 1, 2, 3, 1, 2, 3, 1]
    assert got["PI"].gap_medio_da_regiao == 152.97
    assert got["AC"].gap_medio_da_regiao == 144.2
    assert got["GO"].gap_medio_da_regiao == 137.93
    assert [got[u].desvio_vs_media_nacional for u in ("PI", "CE", "AC", "TO", "GO", "MA", "AM", "MG", "MT", "MS")] == [
        17.66, 11.86, 3.46, 1.16, -0.04, -3.64, -5.04, -6.24, -6.64, -12.54,
    ]


def test_yearly_trend(spark):
    rows = [(2021, 84.7, 123.2), (2022, 80.9, 118.6), (2023, 93.0, 128.6)]
    df = spark.createDataFrame(
        [(y, 10, 500.0, 500.0 + s, s, 450.0, 450.0 + i, i) for y, s, i in rows],
        "ano long, qtd_participantes long, nota_media_publica double, nota_media_privada double, "
        "gap_escola_privada_publica double, nota_media_renda_baixa double, nota_media_renda_alta double, "
        "gap_renda_alta_baixa double",
    )
    got = R.yearly_trend(df).collect()
    approx = lambda xs: [None if x is None else pytest.approx(x, abs=1e-9) for x in xs]
    assert [r.variacao_gap_escola_vs_ano_anterior for r in got] == approx([None, -3.8, 12.1])
    assert [r.variacao_gap_renda_vs_ano_anterior for r in got] == approx([None, -4.6, 10.0])
    assert [r.gap_escola_ano_base for r in got] == [84.7] * 3
    assert [r.variacao_acumulada_desde_ano_base for r in got] == approx([0.0, -3.8, 8.3])


def test_charts(spark):
    df = spark.createDataFrame(
        [(2021, 84.7, None), (2022, None, 118.6)],
        "ano long, gap_escola_privada_publica double, gap_renda_alta_baixa double",
    )
    got = [tuple(r) for r in R.gap_trend_chart(df).collect()]
    assert got == [(2021, "Gap Escola", 84.7), (2022, "Gap Escola", None), (2021, "Gap Renda", None), (2022, "Gap Renda", 118.6)]
