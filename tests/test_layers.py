"""Stored layers, refresh, fingerprints and the approximate/statistical jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata import model as M
from strata.plans import jobs
from strata.plans.gold import gold_income_scores
from strata.plans.refresh import LayerStore, RawInput, layered_refresh
from strata.sources.layers import read_layer, write_partitioned
from strata.sources.raw import check_columns, read_layout


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_missing_required_column_is_named():
    with pytest.raises(ValueError, match="TP_ESCOLA, Q006"):
        check_columns(["NU_INSCRICAO", "NU_ANO"], ["NU_INSCRICAO", "TP_ESCOLA", "Q006"], "delivery")


def test_partition_overwrite_spares_other_years(spark, scratch):
    df = spark.createDataFrame([(1, 2021), (2, 2022), (3, 2023)], "v int, batch_year int")
    path = f"{scratch}/layer"
    write_partitioned(df, path)
    write_partitioned(spark.createDataFrame([(20, 2022)], "v int, batch_year int"), path, years=[2022])
    got = sorted(tuple(r) for r in read_layer(spark, path).collect())
    assert got == [(1, 2021), (3, 2023), (20, 2022)]
    assert dict(read_layer(spark, path).dtypes)["batch_year"] == "int"
    counts = write_partitioned(spark.createDataFrame([], "v int, batch_year int"), path, years=[2022])
    assert counts == {2022: 0}
    assert sorted(tuple(r) for r in read_layer(spark, path).collect()) == [(1, 2021), (3, 2023)]


def test_bronze_rewrite_replaces_one_year(spark, small):
    lines = jobs.raw_lines(spark, small)
    got = jobs.bronze_rewrite_year(spark, small)
    for y in (2021, 2023):
        assert got.where(F.col(M.BATCH) == y).count() == lines.where(F.col(M.BATCH) == y).count()
    cutoff = F.lit(jobs.REPLAY_CUTOFF).cast("timestamp_ntz")
    early = lines.where((F.col(M.BATCH) == 2022) & (F.col("delivered_at") < cutoff)).count()
    assert got.where(F.col(M.BATCH) == 2022).count() == early
    assert got.where((F.col(M.BATCH) == 2022) & (F.col("delivered_at") >= cutoff)).count() == 0


def test_layered_refresh_and_resume(spark, small, scratch):
    src = RawInput.in_folder(small)
    result = layered_refresh(spark, src, scratch)
    silver = result.silver
    expected = jobs.silver_transform(src.lines(spark, M.DEFAULT_YEARS))
    assert silver.count() == expected.count()
    assert set(M.AUDIT_COLUMNS) <= set(silver.columns)
    assert sum(result.written["silver"].values()) == silver.count()
    assert sum(result.written["bronze"].values()) == src.lines(spark, M.DEFAULT_YEARS).count()
    g1 = [tuple(r) for r in result.gold_income.collect()]
    assert g1 == [tuple(r) for r in gold_income_scores(silver).collect()]
    again = layered_refresh(spark, src, scratch, resume=True)
    assert again.redone == {}
    assert [tuple(r) for r in again.gold_income.collect()] == g1
    assert read_layer(spark, LayerStore(scratch).bronze).count() == src.lines(spark, M.DEFAULT_YEARS).count()


def test_approx_distinct_within_two_percent(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    got = {r[M.BATCH]: r for r in jobs.distinct_candidates_estimate(spark, path).collect()}
    exact = jobs.raw_lines(spark, path).groupBy(M.BATCH).agg(F.count("*").alias("n"), F.countDistinct("NU_INSCRICAO").alias("d"))
    for r in exact.collect():
        g = got[r[M.BATCH]]
        assert g.linhas == r.n
        assert abs(g.inscricoes_distintas - r.d) <= 0.02 * r.d
        assert g.inscricoes_distintas <= g.linhas


def test_quartiles_are_group_values_within_rank_error(spark, small):
    got = {r.faixa_renda: r for r in jobs.band_score_quartiles(spark, small).collect()}
    means = jobs.candidate_means(spark, small).join(
        jobs.silver_rows(spark, small).select(M.BATCH, M.ID, M.BAND), [M.BATCH, M.ID]
    )
    for band, rows in means.groupBy(M.BAND).agg(F.sort_array(F.collect_list("nota_media")).alias("v")).collect():
        values = rows
        n = len(values)
        g = got[band]
        assert g.qtd == n
        for q, v in ((0.25, g.p25), (0.5, g.p50), (0.75, g.p75)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
        assert g.p25 <= g.p50 <= g.p75


def test_regression_matches_numpy(spark, small):
    got = {r.ano: r for r in jobs.score_income_fit(spark, small).collect()}
    s = jobs.silver_rows(spark, small).select(M.YEAR, M.BAND, *M.SCORES).collect()
    order = {b: i + 1 for i, b in enumerate(M.BAND_LABELS)}
    for year in {r[M.YEAR] for r in s if r[M.YEAR] is not None}:
        pts = [(order[r[M.BAND]], sum(r[c] for c in M.SCORES) / 5.0) for r in s if r[M.YEAR] == year and r[M.BAND] in order]
        x = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts])
        b, a = np.polyfit(x, y, 1)
        resid = y - (a + b * x)
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        g = got[year]
        assert g.n == len(pts)
        assert g.inclinacao == pytest.approx(b, rel=1e-9)
        assert g.intercepto == pytest.approx(a, rel=1e-9)
        assert g.r2 == pytest.approx(r2, rel=1e-9)


def test_read_layout_keeps_table_order(spark, small):
    wide = read_layout(spark, f"{small}/exam_raw_wide.parquet", M.WIDE_LAYOUT)
    assert wide.columns[:3] == ["NU_INSCRICAO", "NU_ANO", "CO_MUNICIPIO_PROVA"]
    assert dict(wide.dtypes)["line_no"] == "bigint"


def test_merge_does_not_depend_on_cutoff(spark, small, scratch):
    from strata.plans.refresh import merge_corrections
    from strata.plans.silver import silver_transform

    lines = jobs.raw_lines(spark, small)
    results = []
    for i, cutoff in enumerate(["2023-01-01", "2023-06-01", "2024-02-01"]):
        path = f"{scratch}/silver{i}"
        t = F.lit(cutoff).cast("timestamp_ntz")
        write_partitioned(silver_transform(lines.where(F.col("delivered_at") < t), keep="last"), path)
        merged = merge_corrections(spark, path, lines.where(F.col("delivered_at") >= t))
        results.append(sorted((r[M.BATCH], r[M.ID], r.source_file, r.line_no) for r in merged.collect()))
    assert results[0] == results[1] == results[2]
    latest = silver_transform(lines, keep="last")
    assert results[0] == sorted((r[M.BATCH], r[M.ID], r.source_file, r.line_no) for r in latest.collect())


def test_reprocess_leaves_other_years(spark, small, scratch):
    from strata.plans.refresh import reprocess_year

    early = RawInput.in_folder(small, "2023-06-01")
    layered_refresh(spark, early, scratch)
    before = {
        y: sorted(tuple(r) for r in read_layer(spark, LayerStore(scratch).silver, [y]).drop("_ingested_at").collect())
        for y in (2021, 2022)
    }
    reprocess_year(spark, RawInput.in_folder(small), scratch, 2023)
    for y, rows in before.items():
        after = sorted(tuple(r) for r in read_layer(spark, LayerStore(scratch).silver, [y]).drop("_ingested_at").collect())
        assert after == rows
    full = jobs.silver_transform(RawInput.in_folder(small).lines(spark, [2023]))
    assert read_layer(spark, LayerStore(scratch).silver, [2023]).count() == full.count()


def test_resume_redoes_only_changed_years(spark, small, scratch):
    full = RawInput.in_folder(small)
    last = full.lines(spark, M.DEFAULT_YEARS).agg(F.max("delivered_at")).collect()[0][0]
    early = RawInput.in_folder(small, last.isoformat(sep=" "))
    layered_refresh(spark, early, scratch)

    def counts(src):
        rows = src.lines(spark, M.DEFAULT_YEARS).groupBy(M.BATCH).count().collect()
        return {r[M.BATCH]: r["count"] for r in rows}

    before, after = counts(early), counts(full)
    changed = sorted(y for y in M.DEFAULT_YEARS if before.get(y, 0) != after.get(y, 0))
    assert changed and len(changed) < 3
    result = layered_refresh(spark, full, scratch, resume=True)
    assert result.redone["bronze"] == changed
    assert result.redone["silver"] == changed
    assert result.silver.count() == jobs.silver_transform(full.lines(spark, M.DEFAULT_YEARS)).count()


def test_rejects_and_silver_partition_the_input(spark, small):
    lines = jobs.raw_lines(spark, small)
    from strata.plans.silver import silver_rejects, silver_transform

    def per_year(df):
        return {r[M.BATCH]: r["count"] for r in df.groupBy(M.BATCH).count().collect()}

    kept, dropped, total = per_year(silver_transform(lines)), per_year(silver_rejects(lines)), per_year(lines)
    assert {y: kept.get(y, 0) + dropped.get(y, 0) for y in total} == total


def test_delivery_check_flags_unlisted_and_missing(spark, scratch):
    import datetime as dt

    # Made-up delivery: one file listed and complete, one listed but absent, one unlisted.
    rows = [
        ("1", "2021", "SP", "2", "A", "1", "1", "1", "1", "1", "1", "a.csv", 2, dt.datetime(2022, 1, 1)),
        ("2", "2021", "SP", "2", "A", "1", "1", "1", "1", "1", "1", "a.csv", 2, dt.datetime(2022, 1, 1)),
        ("3", "2021", "SP", "2", "A", "1", "1", "1", "1", "1", "1", "z.csv", 2, dt.datetime(2022, 1, 1)),
    ]
    schema = ", ".join(f"{c} string" for c in M.RAW_COLUMNS) + ", source_file string, line_no long, delivered_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/exam_raw.parquet")
    wide = ", ".join(f"{c} string" for c in M.CANDIDATE_COLUMNS) + ", source_file string, line_no long, delivered_at timestamp_ntz"
    spark.createDataFrame([], wide).write.parquet(f"{scratch}/exam_raw_wide.parquet")
    spark.createDataFrame(
        [("a.csv", 2021, "base", dt.datetime(2022, 1, 1), 1), ("b.csv", 2021, "base", dt.datetime(2022, 2, 1), 5)],
        M.DELIVERIES_SCHEMA,
    ).write.parquet(f"{scratch}/exam_deliveries.parquet")
    got = {r.source_file: (r.linhas_recebidas, r.linhas_totais, r.situacao) for r in jobs.delivery_check(spark, scratch).collect()}
    assert got == {"a.csv": (1, 2, "ok"), "b.csv": (0, 0, "missing"), "z.csv": (1, 1, "unlisted")}
