"""Estimated school types: quality on held-out candidates, independence from their answers, odd inputs."""

import math

from pyspark.sql import functions as F

from strata import model as M
from strata.plans import jobs
from strata.plans.school_estimate import estimate_quality, school_type_estimate

TYPES = f"{M.BATCH} int, {M.ID} string, {M.SCHOOL} string, {M.BAND} string, " + ", ".join(f"{c} double" for c in M.SCORES)


def test_held_out_candidates(spark, data_dir):
    silver = jobs.silver_stored(spark, f"{data_dir}/sf0.01")
    estimates = school_type_estimate(silver)
    rows = estimates.collect()
    private = [r.prob_privada for r in rows if r[M.SCHOOL] == M.PRIVATE]
    public = [r.prob_privada for r in rows if r[M.SCHOOL] == M.PUBLIC]
    auc = sum((a > b) + (a == b) / 2 for a in private for b in public) / (len(private) * len(public))
    report = estimate_quality(estimates).first()
    assert report.qtd_participantes == len(private) + len(public)
    assert math.isclose(report.auc, auc, abs_tol=2e-3) and auc >= 0.67
    assert abs(report.prob_media - report.parte_privada) < 0.03

    # The held-out candidates' own answers change nothing, nor does the partitioning.
    turned = F.when(F.col(M.SCHOOL) == M.PUBLIC, M.PRIVATE).when(F.col(M.SCHOOL) == M.PRIVATE, M.PUBLIC).otherwise(F.col(M.SCHOOL))
    held_out = F.col(M.ID).rlike("[01]$")
    other = silver.withColumn(M.SCHOOL, F.when(held_out, turned).otherwise(F.col(M.SCHOOL))).repartition(13)
    again = {(r[M.BATCH], r[M.ID]): r.prob_privada for r in school_type_estimate(other).collect()}
    assert again == {(r[M.BATCH], r[M.ID]): r.prob_privada for r in rows}


def test_little_to_learn_from(spark):
    def row(number, school, band=M.LOW_INCOME, score=500.0):
        return (2023, number, school, band, *[score] * 5)

    unknown = [row("7", M.NOT_STATED), row("8", M.NOT_STATED, None, 1e300), row("9", None)]
    frame = spark.createDataFrame(unknown, TYPES)
    assert [r.prob_privada for r in school_type_estimate(frame).collect()] == [0.5, 0.5]
    assert estimate_quality(school_type_estimate(frame)).first().asDict() == {
        "qtd_participantes": 0,
        "parte_privada": None,
        "prob_media": None,
        "auc": None,
    }
    taught = [*unknown, row("2", M.PUBLIC), row("3", M.PRIVATE, M.HIGH_INCOME, 700.0), row("10", M.PRIVATE)]
    got = {r[M.ID]: r.prob_privada for r in school_type_estimate(spark.createDataFrame(taught, TYPES)).collect()}
    assert set(got) == {"7", "8", "10"} and all(0 <= p <= 1 for p in got.values())
    assert got["7"] < 0.5 < got["8"]
    assert school_type_estimate(frame.limit(0)).count() == 0
