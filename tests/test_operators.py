"""Generic operators: bounded broadcast, parallelism guard, replication, keep-first, pivots."""

import datetime as dt

from pyspark.sql import functions as F

from strata import model as M
from strata.operators.aggregate import exact_mean, pivot_wide
from strata.operators.clean import keep_first, select_columns
from strata.operators.joins import broadcast_if_bounded, row_count_at_most
from strata.plans.silver import silver_rejects, silver_transform


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_broadcast_only_within_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert row_count_at_most(small, 10) and not row_count_at_most(small, 9)
    facts = spark.range(100000).withColumn("k", F.col("id") % 10)
    with_hint = facts.join(broadcast_if_bounded(small, max_rows=10), "k")
    without = facts.join(broadcast_if_bounded(big, max_rows=10), "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(with_hint)
        assert "BroadcastHashJoin" not in _plan(without)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_keep_first_and_last(spark):
    df = spark.createDataFrame(
        [("k", 3, "x"), ("k", 1, "y"), ("k", 2, "z"), ("j", 5, "w"), (None, 1, "n"), (None, 0, "m")],
        "key string, o int, v string",
    )
    first = {r.key: r.v for r in keep_first(df, ["key"], ["o"]).collect()}
    last = {r.key: r.v for r in keep_first(df, ["key"], ["o"], descending=True).collect()}
    assert first == {"k": "y", "j": "w", None: "m"}
    assert last == {"k": "x", "j": "w", None: "n"}


def test_select_columns_list_then_prefix(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "TP_A int, id int, TP_B int, x int")
    assert select_columns(df, ["id", "TP_B"], "TP_").columns == ["id", "TP_B", "TP_A"]


def test_pivot_has_fixed_columns_and_exact_mean(spark):
    df = spark.createDataFrame([("SP", "a", 1.0), ("RJ", "b", 2.0)], "uf string, t string, v double")
    wide = pivot_wide(df, ["uf"], "t", "v", {"a": "col_a", "b": "col_b", "c": "col_c"})
    assert wide.columns == ["uf", "col_a", "col_b", "col_c"]
    assert {r.uf: (r.col_a, r.col_b, r.col_c) for r in wide.collect()} == {"SP": (1.0, None, None), "RJ": (None, 2.0, None)}
    vals = spark.createDataFrame([(0.1,), (0.2,), (None,)], "x double")
    # A float sum gives 0.30000000000000004 / 2; the exact sum gives 0.15.
    assert vals.agg(exact_mean("x")).collect()[0][0] == 0.15
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(exact_mean("x")).collect()[0][0] is None


def test_rejects_with_a_line_repeated_many_times(spark):
    # Made-up delivery where one valid line was repeated 500 times by the loader.
    row = ("0001", "2021", "SP", "2", "B", "500", "500", "500", "500", "500", "1", "f.csv", 2, dt.datetime(2022, 1, 1), 2021)
    other = ("0001", "2021", "SP", "2", "B", "400", "400", "400", "400", "400", "1", "f.csv", 3, dt.datetime(2022, 1, 1), 2021)
    schema = ", ".join(f"{c} string" for c in M.RAW_COLUMNS) + ", source_file string, line_no long, delivered_at timestamp_ntz, batch_year int"
    from strata.sources.raw import stack_layouts

    df = stack_layouts(spark.createDataFrame([row] * 500 + [other], schema).repartition(5)).select(*M.STACKED_COLUMNS, M.BATCH)
    kept = silver_transform(df).collect()
    assert [(r.line_no, r.nota_matematica) for r in kept] == [(2, 500.0)]
    rejects = silver_rejects(df)
    assert rejects.count() == 500
    assert {r.motivo for r in rejects.collect()} == {"duplicate"}
    assert rejects.where(F.col("line_no") == 2).count() == 499
