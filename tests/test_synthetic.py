"""Generated candidate lines: reproducible on any partitioning, with the stated distributions."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata import model as M
from strata.functions.numeric import clamp
from strata.functions.random import hashed_choice, hashed_uniform
from strata.sources import synthetic
from strata.sources.synthetic import SCORE_SHAPES, declared_lines, synthetic_candidates

N = 200_000


@pytest.fixture(scope="module")
def lines(spark):
    return synthetic_candidates(spark, {2022: N, 2023: N}).cache()


def test_same_rows_on_any_partitioning(spark, monkeypatch):
    def digest(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()

    few = synthetic_candidates(spark, {2021: 20_000})
    monkeypatch.setattr(synthetic, "LINES_PER_TASK", 100)
    many = synthetic_candidates(spark, {2021: 20_000})
    assert (few.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (4, 200)
    assert digest(few) == digest(many)
    assert digest(synthetic_candidates(spark, {2021: 20_000}, seed=43)) != digest(few)
    longer = synthetic_candidates(spark, {2021: 20_010})
    assert longer.exceptAll(few).count() == 10


def test_keys_and_types(lines):
    assert lines.dtypes == [
        ("NU_INSCRICAO", "string"), ("NU_ANO", "bigint"), ("SG_UF_PROVA", "string"), ("TP_ESCOLA", "bigint"), ("Q006", "string"),
        *[(c, "double") for c in M.RAW_SCORE_COLUMNS], ("TP_STATUS_REDACAO", "bigint"),
    ]
    assert lines.select("NU_INSCRICAO").distinct().count() == 2 * N
    first = lines.agg(F.min("NU_INSCRICAO"), F.max("NU_INSCRICAO")).first()
    assert tuple(first) == ("2022000000000000", f"2023{N - 1:012d}")


@pytest.mark.parametrize(
    "column,shares",
    [
        ("SG_UF_PROVA", {uf: 1 / 27 for uf in M.STATE_REGIONS}),
        ("Q006", {code: 1 / 17 for code in M.INCOME_DESCRIPTIONS}),
        ("TP_ESCOLA", {1: 0.15, 2: 0.75, 3: 0.10}),
        ("TP_STATUS_REDACAO", {1: 0.90, 2: 0.05, 3: 0.03, 4: 0.02}),
    ],
)
def test_shares_within_five_standard_errors(lines, column, shares):
    counts = {(r["NU_ANO"], r[column]): r["count"] for r in lines.groupBy("NU_ANO", column).count().collect()}
    assert {value for _, value in counts} == set(shares)
    for (_, value), n in counts.items():
        p = shares[value]
        assert abs(n / N - p) < 5 * math.sqrt(p * (1 - p) / N)


def test_scores_are_normal_and_columns_independent(lines):
    for c, (mean, deviation) in SCORE_SHAPES.items():
        for r in lines.groupBy("NU_ANO").agg(F.avg(c).alias("m"), F.stddev(c).alias("s"), F.min(c).alias("a"), F.max(c).alias("b")).collect():
            # Clamping at 1000 lowers the essay mean by about 0.2 points.
            assert abs(r.m - mean) < 5 * deviation / math.sqrt(N)
            assert abs(r.s / deviation - 1) < 0.01
            assert 0 <= r.a and r.b <= 1000
        assert lines.where(F.abs(F.col(c) * 10 - F.rint(F.col(c) * 10)) > 1e-6).isEmpty()
    columns = [*SCORE_SHAPES, "TP_ESCOLA", "TP_STATUS_REDACAO"]
    pairs = lines.agg(*[F.corr(a, b).alias(f"{a}/{b}") for a, b in combinations(columns, 2)]).first().asDict()
    assert {pair: r for pair, r in pairs.items() if abs(r) > 5 / math.sqrt(2 * N)} == {}


def test_large_line_numbers_stay_whole(spark):
    got = spark.range(1).select(synthetic.registration_number(2024, F.lit(12_345_678_901_234))).first()[0]
    assert got == "202412345678901234"


def test_clamp_keeps_missing_values(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (3.5,), (1e9,)], "x double")
    assert [r[0] for r in df.select(clamp("x", 0.0, 1000.0)).collect()] == [None, 0.0, 3.5, 1000.0]


def test_choice_ignores_zero_weights_and_rejects_bad_ones(spark):
    drawn = spark.range(2000).select(hashed_choice({"a": 0, "b": 2, "c": 0, "d": 1, "e": 0}, "x", F.col("id")).alias("v"))
    assert {r.v for r in drawn.distinct().collect()} == {"b", "d"}
    assert spark.range(5).select(hashed_choice({"only": 3}, F.col("id"))).distinct().count() == 1
    for weights in ({}, {"a": 0}, {"a": 2, "b": -1}):
        with pytest.raises(ValueError):
            hashed_choice(weights, 1)
    low, high = spark.range(100_000).select(hashed_uniform(F.col("id")).alias("u")).agg(F.min("u"), F.max("u")).first()
    assert 0 <= low < 1e-3 and 1 - 1e-3 < high < 1


def test_no_years(spark):
    assert synthetic_candidates(spark, {}).count() == 0
    assert declared_lines(spark.createDataFrame([], M.DELIVERIES_SCHEMA)) == {}
