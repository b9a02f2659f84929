"""Cases in which rows or digits could get lost without an error. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import model as M
from strata.functions.numeric import to_double
from strata.operators.aggregate import exact_mean, least_squares
from strata.operators.windows import share_of_total_rounded
from strata.plans.refresh import LayerStore, RawInput, layered_refresh, merge_corrections
from strata.plans.silver import silver_rejects, silver_transform
from strata.sources import csv as csv_source
from strata.sources.layers import read_layer, write_partitioned
from strata.sources.raw import conform, stack_layouts


def _lines(spark, rows):
    """Valid candidate lines from (registration number, line number, batch year, mathematics score)."""
    schema = ", ".join(f"{c} string" for c in M.RAW_COLUMNS) + ", source_file string, line_no long, delivered_at timestamp_ntz, batch_year int"
    values = {"NU_ANO": "2021", "SG_UF_PROVA": "SP", "TP_ESCOLA": "2", "Q006": "B", "TP_STATUS_REDACAO": "1"}
    made = [
        tuple({**values, "NU_INSCRICAO": i, "NU_NOTA_MT": mt}.get(c, "500") for c in M.RAW_COLUMNS)
        + ("late.csv", n, dt.datetime(2022, 1, n), year)
        for i, n, year, mt in rows
    ]
    return stack_layouts(spark.createDataFrame(made, schema)).select(*M.STACKED_COLUMNS, M.BATCH)


def test_merge_keeps_lines_of_unlisted_files(spark, scratch):
    first = _lines(spark, [("1", 1, 2021, "400"), ("2", 2, None, "410"), ("3", 3, 2022, "420")])
    write_partitioned(silver_transform(first), scratch)
    late = _lines(spark, [("1", 4, 2021, "500"), ("2", 5, None, "510"), ("4", 6, None, "520")])
    merged = merge_corrections(spark, scratch, late).collect()
    assert {(r[M.ID], r[M.BATCH]): r["nota_matematica"] for r in merged} == {
        ("1", 2021): 500.0,
        ("2", None): 510.0,
        ("3", 2022): 420.0,
        ("4", None): 520.0,
    }
    assert len(merged) == 4


def test_resume_redoes_a_year_whose_rerun_was_interrupted(spark, data_dir, scratch, monkeypatch):
    source = RawInput.in_folder(f"{data_dir}/sf0.001")
    whole = layered_refresh(spark, source, scratch).silver.count()
    silver = LayerStore(scratch).silver

    def cut_short(df, path, *args, **kwargs):
        if path == silver:
            write_partitioned(df.limit(5), path)
            raise KeyboardInterrupt
        return write_partitioned(df, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr("strata.plans.refresh.write_partitioned", cut_short)
        with pytest.raises(KeyboardInterrupt):
            layered_refresh(spark, source, scratch, years=[2022])
    assert layered_refresh(spark, source, scratch, resume=True).silver.count() == whole


def test_csv_errors_other_than_a_missing_file_are_raised(spark, scratch):
    manifest = spark.createDataFrame(
        [("a.csv", 2021, "base", dt.datetime(2022, 1, 1), 1)], M.DELIVERIES_SCHEMA
    )
    assert csv_source.read_csv_deliveries(spark, scratch, manifest, [2021]).count() == 0
    with open(f"{scratch}/a.csv", "w") as out:
        out.write("x\n")
    twice = T.StructType([*M.BASE_LAYOUT.fields, M.BASE_LAYOUT.fields[0]])
    with pytest.raises(AnalysisException):
        csv_source.read_csv_deliveries(spark, scratch, manifest, [2021], layouts={"base": twice})


def test_empty_layer_reads_back(spark, scratch):
    rejects = silver_rejects(_lines(spark, [("1", 1, 2021, "400")]))
    write_partitioned(rejects, scratch)
    assert read_layer(spark, scratch, schema=rejects.schema).count() == 0


def test_undeclared_columns_are_kept(spark):
    df = spark.createDataFrame([("1", "x")], "NU_INSCRICAO string, `new.column` string")
    assert conform(df, M.BASE_LAYOUT, "made up", ["NU_INSCRICAO"]).columns[:2] == ["NU_INSCRICAO", "new.column"]


def test_line_breaks_are_no_numbers(spark):
    df = spark.createDataFrame([("512.3",), ("512.3\n",), ("512.3\r",)], "v string")
    assert [r[0] for r in df.select(to_double("v")).collect()] == [512.3, None, None]


def test_means_keep_all_digits_and_groups_do_not_switch(spark):
    df = spark.createDataFrame([(1, 1.2345678), (2, 1e300), (3, None)], "k int, v double")
    got = dict(df.groupBy("k").agg(exact_mean("v")).collect())
    assert got == {1: pytest.approx(1.2345678, abs=1e-15), 2: 1e300, 3: None}


def test_regression_without_variation_is_null(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0), ("x", 1.0, 3.0), ("y", 1.0, 5.0), ("y", 2.0, 5.0)], "k string, x double, y double")
    got = {r.k: (r.n, r.intercepto, r.inclinacao, r.r2) for r in least_squares(df, "k", "x", "y").collect()}
    assert got == {"x": (2, None, None, None), "y": (2, 5.0, 0.0, None)}


def test_share_just_below_a_tie(spark):
    df = spark.createDataFrame([(3250,), (6496751,)], "n long")
    assert [r[0] for r in df.select(share_of_total_rounded("n")).orderBy(F.col("n")).collect()][0] == 0.0
