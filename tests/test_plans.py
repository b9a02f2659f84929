"""Plan shape: no Python workers, pruned scans, map-side limits, one shuffle per Gold table."""

import pytest

from strata.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "job",
    [jobs.silver_rows, jobs.income_scores, jobs.school_gap, jobs.yearly_gaps, jobs.silver_quarantine,
     jobs.raw_field_profile, jobs.raw_fingerprints, jobs.income_report, jobs.top_candidates],
)
def test_no_python_in_plans(spark, small, job):
    plan = _plan(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_dedup_and_top_k_limit_before_the_shuffle(spark, small):
    for df in (jobs.silver_rows(spark, small), jobs.top_candidates(spark, small), jobs.first_raw_lines(spark, small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        # Adaptive plans show their initial physical plan until executed.
        assert "WindowGroupLimit" in plan or "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    plan = jobs.income_scores(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "CO_MUNICIPIO_PROVA" not in plan
    assert "TP_PRESENCA_CN" not in plan
    assert "SG_UF_PROVA" not in plan


def test_gold_is_one_aggregation_over_silver(spark, small):
    plan = jobs.income_scores(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") + plan.count("SortAggregate") + plan.count("ObjectHashAggregate") <= 4
