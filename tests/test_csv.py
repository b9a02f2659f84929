"""Delivered CSV files built by the test (made-up candidates): declared
all-text schema, exact line numbers across file splits, layouts by name."""

import datetime as dt

import pytest

from strata import model as M
from strata.sources.csv import CSV_LAYOUTS, read_csv_deliveries


def _write(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


@pytest.fixture()
def delivered(spark, scratch):
    base_cols = CSV_LAYOUTS["base"].fieldNames()
    wide_cols = CSV_LAYOUTS["wide"].fieldNames()
    base_rows = []
    for i in range(400):
        score = ["512.3", "nan", '"512,3"', " 498.0", "", "2022.0"][i % 6]
        base_rows.append([f"2021{i:012d}", "2021", "SP", "2", "B", score, "500", "500", "500", "500", "1"])
    _write(f"{scratch}/cand_2021_000_000.csv", base_cols, base_rows)
    fix_rows = [[f"2021{i:012d}", "2021", "RJ", "3", "Q", "700", "700", "700", "700", "700", "1"] for i in range(250)]
    _write(f"{scratch}/cand_2021_000_fix00.csv", base_cols, fix_rows)
    wide_rows = [[f"2022{i:012d}", "2022", "3550308", "SP", "1", "1", "1", "1", "3", "1", "600", "600", "600", "600", "600", "Q"] for i in range(30)]
    _write(f"{scratch}/cand_v2_2022_000_000.csv", wide_cols, wide_rows)
    manifest = spark.createDataFrame(
        [
            ("cand_2021_000_000.csv", 2021, "base", dt.datetime(2022, 1, 14), 400),
            ("cand_2021_000_fix00.csv", 2021, "base", dt.datetime(2022, 7, 1), 250),
            ("cand_v2_2022_000_000.csv", 2022, "wide", dt.datetime(2024, 1, 1), 30),
            ("cand_2023_000_000.csv", 2023, "base", dt.datetime(2024, 1, 10), 10),
        ],
        M.DELIVERIES_SCHEMA,
    )
    return scratch, manifest


def test_csv_lines_and_text(spark, delivered):
    folder, manifest = delivered
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_csv_deliveries(spark, folder, manifest)
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert df.columns == M.STACKED_COLUMNS + [M.BATCH]
    assert len(rows) == 680
    fix = sorted((r for r in rows if r.source_file == "cand_2021_000_fix00.csv"), key=lambda r: r.line_no)
    assert [r.line_no for r in fix] == list(range(2, 252))
    assert all(r.NU_INSCRICAO == f"2021{r.line_no - 2:012d}" and r.SG_UF_PROVA == "RJ" for r in fix)
    base = sorted((r for r in rows if r.source_file == "cand_2021_000_000.csv"), key=lambda r: r.line_no)
    assert [r.line_no for r in base] == list(range(2, 402))
    assert all(r.NU_INSCRICAO == f"2021{r.line_no - 2:012d}" for r in base)
    assert [r.NU_NOTA_CN for r in base[:6]] == ["512.3", "nan", "512,3", " 498.0", None, "2022.0"]
    assert {r[M.BATCH] for r in base} == {2021}
    wide = [r for r in rows if r.source_file == "cand_v2_2022_000_000.csv"]
    assert {(r.CO_MUNICIPIO_PROVA, r.TP_ESCOLA, r.Q006, r[M.BATCH]) for r in wide} == {("3550308", "3", "Q", 2022)}
    assert {r.delivered_at for r in wide} == {dt.datetime(2024, 1, 1)}


def test_csv_header_must_match_layout(spark, delivered):
    folder, manifest = delivered
    # A base-layout file delivered with two columns swapped in its header.
    cols = CSV_LAYOUTS["base"].fieldNames()
    swapped = [cols[1], cols[0]] + cols[2:]
    with open(f"{folder}/cand_2021_000_000.csv", "w") as f:
        f.write(",".join(swapped) + "\n2021,2021000000000001,SP,2,B,1,1,1,1,1,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_deliveries(spark, folder, manifest, years=[2021]).collect()


def test_files_read_one_at_a_time_give_the_same_lines(spark, delivered):
    folder, manifest = delivered
    whole = read_csv_deliveries(spark, folder, manifest)
    single = read_csv_deliveries(spark, folder, manifest, files_per_read=1)
    assert single.columns == whole.columns
    assert sorted(map(repr, single.collect())) == sorted(map(repr, whole.collect()))
