"""A hand-made 15-line delivery exercising every cleaning rule, with expected
Silver rows and Gold values worked out by hand. The candidates are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import model as M
from strata.plans import gold as G
from strata.plans.silver import silver_rejects, silver_transform
from strata.sources.raw import stack_layouts

HEADER = "seq,NU_INSCRICAO,NU_ANO,SG_UF_PROVA,TP_ESCOLA,Q006,NU_NOTA_CN,NU_NOTA_CH,NU_NOTA_LC,NU_NOTA_MT,NU_NOTA_REDACAO,TP_STATUS_REDACAO"
LINES = """1,001,2021,SP,2,A,400,410,420,430,440,1
2,002,2021,SP,3,Q,600,610,620,630,640,1
3,002,2021,SP,3,Q,100,100,100,100,100,1
4,003,2021,PI,2,D,450,460,470,nan,490,1
5,003,2021,PI,2,D,450,460,470,480,490,1.0
6,004,2021,PI,3,O,700,710,720,730,740,1
7,005,2021,RS,1,H,500,510,520,530,540,1
8,006,2021,XX,2,Z,300,310,320,330,340,1
9,007,2021,SP,2,B,500,500,500,500,500,4
10,008,2021,SP,2,B,abc,500,500,500,500,1
11,009,2021,SP,2,B,500,500,500,500,500,
12,010,2021,SP,2,B,500,,500,500,500,1
13,001,2022,SP,2,C,500,500,500,500.5,500,1
14,011,2022,AM,9,L,550,560,570,580,590,1
15,012,2022,CE,2,A,0,0,0,500.0,0,1"""


@pytest.fixture(scope="module")
def edge_lines(spark):
    names = HEADER.split(",")
    rows = []
    for line in LINES.splitlines():
        values = line.split(",")
        rec = {n: (v if v != "" else None) for n, v in zip(names, values)}
        # An empty essay status and an empty score stand for missing values.
        rows.append(
            tuple(rec[c] for c in M.RAW_COLUMNS)
            + ("edge.csv", int(rec["seq"]), dt.datetime(2022, 1, 10), int(rec["NU_ANO"]))
        )
    schema = ", ".join(f"{c} string" for c in M.RAW_COLUMNS) + ", source_file string, line_no long, delivered_at timestamp_ntz, batch_year int"
    df = spark.createDataFrame(rows, schema)
    return stack_layouts(df).select(*M.STACKED_COLUMNS, M.BATCH)


def test_silver_keeps_expected_lines(edge_lines):
    kept = sorted(r.line_no for r in silver_transform(edge_lines).collect())
    assert kept == [1, 2, 5, 6, 7, 8, 13, 14, 15]


def test_silver_leading_zeros_and_two_batches(edge_lines):
    rows = silver_transform(edge_lines).where(F.col(M.ID) == "001").collect()
    assert sorted(r[M.BATCH] for r in rows) == [2021, 2022]


def test_rejects_cover_the_rest(edge_lines):
    reasons = {r.line_no: r.motivo for r in silver_rejects(edge_lines).collect()}
    assert reasons == {
        3: "duplicate",
        4: "incomplete_scores",
        9: "invalid_essay_status",
        10: "incomplete_scores",
        11: "invalid_essay_status",
        12: "incomplete_scores",
    }


def test_gold_income(edge_lines):
    got = [tuple(r) for r in G.gold_income_scores(silver_transform(edge_lines)).collect()]
    assert got == [
        ("Baixa renda", 3, 300.0, 303.3, 306.7, 476.8, 313.3, 340.0),
        ("Média-baixa renda", 1, 450.0, 460.0, 470.0, 480.0, 490.0, 470.0),
        ("Média renda", 1, 500.0, 510.0, 520.0, 530.0, 540.0, 520.0),
        ("Média-alta renda", 1, 550.0, 560.0, 570.0, 580.0, 590.0, 570.0),
        ("Alta renda", 2, 650.0, 660.0, 670.0, 680.0, 690.0, 670.0),
        (None, 1, 300.0, 310.0, 320.0, 330.0, 340.0, 320.0),
    ]


def test_gold_school_gap(edge_lines):
    got = [tuple(r) for r in G.gold_school_gap(silver_transform(edge_lines)).collect()]
    assert got[:2] == [("PI", "Nordeste", None, 735.0, 485.0, 250.0), ("SP", "Sudeste", None, 635.0, 467.6, 167.4)]
    assert sorted(got[2:], key=lambda r: r[0]) == [
        ("CE", "Nordeste", None, None, 250.0, None),
        ("RS", "Sul", 535.0, None, None, None),
    ]


def test_gold_yearly_gaps(edge_lines):
    got = [tuple(r) for r in G.gold_yearly_gaps(silver_transform(edge_lines)).collect()]
    assert got == [
        (2021, 6, 413.3, 680.0, 266.7, 430.0, 680.0, 250.0),
        (2022, 3, 500.2, None, None, 500.2, None, None),
    ]
