"""Column functions: lenient casts, rounding rules, lookups, row means."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions import (
    category_ordinal,
    map_lookup,
    non_null_count,
    round_half_away,
    round_half_even,
    row_mean,
    to_double,
    to_whole_long,
)
from strata.plans.silver import income_band, income_description, school_type, state_region

TEXTS = [
    ("512.3", 512.3), (" 512.3", 512.3), ("512.3 ", 512.3), ("0", 0.0), ("-1", -1.0), ("+.5", 0.5),
    ("1.", 1.0), ("1e3", 1000.0), ("1E-1", 0.1), ("512,3", None), ("nan", None), ("NaN", None),
    ("inf", None), ("Infinity", None), ("", None), ("   ", None), ("-", None), ("*", None),
    ("N/A", None), ("1.2.3", None), ("abc", None), ("1d", None), ("0x10", None), ("\t5", None), (None, None),
]


def test_to_double(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXTS], "t string")
    got = [r[0] for r in df.select(to_double("t")).collect()]
    assert got == [v for _, v in TEXTS]


def test_to_whole_long(spark):
    cases = [("1", 1), ("1.0", 1), ("2022.0", 2022), (" 3", 3), ("1.5", None), ("", None), (None, None),
             ("abc", None), ("1e2", 100), ("9.3e18", None), ("-9.2e18", -9200000000000000000)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(to_whole_long("t")).collect()]
    assert got == [v for _, v in cases]


def test_rounding_examples(spark):
    df = spark.createDataFrame([(500.25,), (500.35,), (-0.04,), (0.125,), (2.675,)], "x double")
    even = [r[0] for r in df.select(round_half_even("x", 1)).collect()]
    assert even[:3] == [500.2, 500.4, 0.0]
    assert math.copysign(1.0, even[2]) == 1.0
    away = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert away[3] == 0.13
    assert away[2] == -0.04


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-100000, max_value=100000), min_size=1, max_size=40))
def test_rounding_matches_definition(spark, ints):
    xs = [i / 20.0 for i in ints]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select(round_half_even("x", 1), round_half_away("x", 2)).collect()
    for x, (e, a) in zip(xs, got):
        assert e == round(x * 10) / 10 + 0.0
        y = x * 100
        fl = math.floor(abs(y))
        away = fl + 1 if abs(y) - fl >= 0.5 else fl
        assert a == math.copysign(away, y) / 100 + 0.0


def test_lookups(spark):
    df = spark.createDataFrame([("A",), ("q",), ("Q",), (" ",), ("",), (None,), ("Z",)], "c string")
    got = [tuple(r) for r in df.select(income_band("c"), income_description("c")).collect()]
    assert got == [
        ("Baixa renda", "Nenhuma renda"), ("Não informado", None), ("Alta renda", "Mais de R$ 26.400,00"),
        ("Não informado", None), ("Não informado", None), ("Não informado", None), ("Não informado", None),
    ]
    states = spark.createDataFrame([("SP",), ("sp",), ("RJ ",), ("XX",), (None,), ("DF",)], "u string")
    assert [r[0] for r in states.select(state_region("u")).collect()] == ["Sudeste", None, None, None, None, "Centro-Oeste"]
    codes = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "c long")
    assert [r[0] for r in codes.select(school_type("c")).collect()] == ["Não informado", "Pública", "Privada", None, None]
    labels = spark.createDataFrame([("b",), ("a",), ("z",), (None,)], "l string")
    assert [r[0] for r in labels.select(category_ordinal("l", ["a", "b"])).collect()] == [2, 1, None, None]
    assert [r[0] for r in labels.select(map_lookup("l", {"a": "x"})).collect()] == [None, "x", None, None]


def test_row_mean(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None), (0.0, 0.0, 0.0)], "a double, b double, c double")
    got = [tuple(r) for r in df.select(row_mean(["a", "b", "c"]), non_null_count(["a", "b", "c"])).collect()]
    assert got == [(2.0, 2), (None, 0), (0.0, 3)]


_ALPHABET = st.sampled_from(list("0123456789+-.eE ,") + ["nan", "inf", "x", "\t", "1.5", "2022.0"])


def _python_double(text):
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def _python_whole(text):
    d = _python_double(text)
    if d is None or not math.isfinite(d) or d != math.floor(d) or not (-(2**63) <= d < 2**63):
        return None
    return int(d)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(_ALPHABET, max_size=8).map("".join), min_size=1, max_size=50))
def test_parsers_match_their_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(to_double("t"), to_whole_long("t")).collect()
    for t, (d, w) in zip(texts, got):
        assert d == _python_double(t)
        assert w == _python_whole(t)
