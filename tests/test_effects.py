"""Effects of income, school type and region against a fit over every single candidate."""

import math

import numpy as np

from strata import model as M
from strata.plans import jobs
from strata.plans.effects import BASES, adjusted_gaps


def fit_by_candidate(rows) -> dict:
    """Effect and standard error by category from one design row per candidate."""
    free = sorted({(f, r[f]) for r in rows for f in BASES} - set(BASES.items()))
    design = np.array([[1.0, *(r[f] == label for f, label in free)] for r in rows])
    y = np.array([sum(r[c] for c in M.SCORES) / 5 for r in rows])
    found = np.linalg.lstsq(design, y, rcond=None)[0]
    variance = ((y - design @ found) ** 2).sum() / (len(y) - len(found))
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * variance)
    return dict.fromkeys(BASES.items(), (0.0, 0.0)) | dict(zip(free, zip(found[1:], errors[1:])))


def test_equals_fit_over_candidates(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = jobs.effects_by_year(spark, folder).collect()
    rows = jobs.silver_rows(spark, folder).collect()
    for year in {r[M.YEAR] for r in got}:
        own = [
            r
            for r in rows
            if r[M.YEAR] == year and r[M.REGION] and r[M.SCHOOL] in (M.PUBLIC, M.PRIVATE) and r[M.BAND] != M.NOT_STATED
        ]
        here = {(r.fator, r.categoria): r for r in got if r[M.YEAR] == year}
        assert {k: r.qtd_participantes for k, r in here.items()} == {
            (f, label): sum(r[f] == label for r in own) for f in BASES for label in {r[f] for r in own}
        }
        if any(r.efeito is None for r in here.values()):
            continue
        expected = fit_by_candidate(own)
        for k, r in here.items():
            assert math.isclose(r.efeito, expected[k][0], rel_tol=1e-7, abs_tol=1e-7), k
            assert math.isclose(r.erro_padrao, expected[k][1], rel_tol=1e-7, abs_tol=1e-7), k
    assert any(r.efeito for r in got)


def test_years_that_cannot_tell_effects_apart(spark):
    columns = [M.YEAR, M.BAND, M.SCHOOL, M.REGION, *M.SCORES]

    def row(year, band, school, region, score):
        return (year, band, school, region, *[float(score)] * 5)

    rows = [
        # Income and school type always change together.
        row(2021, M.LOW_INCOME, M.PUBLIC, "Sudeste", 500),
        row(2021, M.HIGH_INCOME, M.PRIVATE, "Sudeste", 600),
        # Nobody from the region that the others are measured from.
        row(2022, M.LOW_INCOME, M.PUBLIC, "Sul", 500),
        # As many candidates as coefficients.
        row(2023, M.LOW_INCOME, M.PUBLIC, "Sudeste", 500),
        row(2023, M.LOW_INCOME, M.PRIVATE, "Sudeste", 560),
        # Left out.
        row(None, M.LOW_INCOME, M.PUBLIC, "Sudeste", 1),
        row(2023, M.NOT_STATED, M.PUBLIC, "Sudeste", 1),
        row(2023, M.LOW_INCOME, None, "Sudeste", 1),
    ]
    types = f"{M.YEAR} long, " + ", ".join(f"{c} {'double' if c in M.SCORES else 'string'}" for c in columns[1:])
    silver = spark.createDataFrame(rows, types)
    got = {(r[M.YEAR], r.categoria): (r.efeito, r.erro_padrao) for r in adjusted_gaps(silver).collect()}
    assert {v for (year, _), v in got.items() if year in (2021, 2022)} == {(None, None)}
    effect, error = got[2023, M.PRIVATE]
    assert math.isclose(effect, 60) and error is None
    assert got[2023, M.PUBLIC] == (0.0, 0.0)
    assert adjusted_gaps(silver.limit(0)).count() == 0
