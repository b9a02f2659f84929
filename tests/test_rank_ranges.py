"""Ranges of the states' gaps and places against resamples of single candidates."""

import numpy as np
import pytest

from strata import model as M
from strata.plans.rank_ranges import state_rank_ranges

TYPES = f"{M.STATE} string, {M.REGION} string, {M.SCHOOL} string, {M.MATH} double, {M.ESSAY} double"


def some_candidates() -> list[tuple]:
    """Candidates made up for the test: four states of different spread, with repeated values."""
    draw = np.random.default_rng(5)
    rows = []
    for state, region, gap, n in (("SP", "Sudeste", 60, 400), ("RJ", "Sudeste", 50, 60), ("BA", "Nordeste", 45, 150), ("AC", "Norte", 20, 30)):
        for school, mean, size in ((M.PUBLIC, 500, n), (M.PRIVATE, 500 + gap, n // 3)):
            rows += [(state, region, school, float(x), float(20 * (x // 20))) for x in draw.normal(mean, 60, size).round()]
    return rows


def test_ranges_match_resampled_candidates(spark):
    rows = some_candidates()
    ignored = [("SE", "Nordeste", M.PUBLIC, 1.0, 1.0), ("SP", "Sudeste", M.NOT_STATED, 1.0, 1.0), ("XX", None, M.PRIVATE, 1.0, 1.0)]
    silver = spark.createDataFrame(rows + ignored, TYPES)
    ranges = state_rank_ranges(silver)
    assert [t for c, t in ranges.dtypes if c.startswith("posicao")] == ["bigint"] * 3
    got = {r[M.STATE]: r for r in ranges.collect()}

    states = sorted({r[0] for r in rows})
    value = {(s, t): np.array([(r[3] + r[4]) / 2 for r in rows if r[0] == s and r[2] == t]) for s in states for t in (M.PRIVATE, M.PUBLIC)}
    draw = np.random.default_rng(1)

    def resampled(x: np.ndarray) -> np.ndarray:
        return draw.choice(x, (20000, len(x))).mean(axis=1)

    gaps = np.stack([resampled(value[s, M.PRIVATE]) - resampled(value[s, M.PUBLIC]) for s in states])
    places = 1 + (gaps[None] > gaps[:, None]).sum(axis=1)
    true = {s: value[s, M.PRIVATE].mean() - value[s, M.PUBLIC].mean() for s in states}
    assert sorted(got) == states
    for i, s in enumerate(states):
        row = got[s]
        assert row.qtd_participantes == sum(r[0] == s for r in rows)
        assert row.gap == pytest.approx(true[s]) and row.posicao == 1 + sum(g > true[s] for g in true.values())
        for measure, drawn in (("gap", gaps[i]), ("posicao", places[i])):
            low, high = np.quantile(drawn, [0.01, 0.05], method="inverted_cdf"), np.quantile(drawn, [0.95, 0.99], method="inverted_cdf")
            assert low[0] <= row[f"{measure}_min"] <= low[1]
            assert high[0] <= row[f"{measure}_max"] <= high[1]


def test_equal_parameters_give_equal_rows(spark):
    silver = spark.createDataFrame(some_candidates(), TYPES)
    first, again, other = (
        sorted(state_rank_ranges(frame, resamples=300, seed=seed).collect())
        for frame, seed in ((silver, 3), (silver.repartition(7), 3), (silver, 4))
    )
    assert first == again != other
    assert state_rank_ranges(silver.limit(0)).count() == 0
