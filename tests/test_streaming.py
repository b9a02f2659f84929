"""Streaming landing: files land in two rounds with a restart in between.
The candidate lines are made up for the test."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from strata import model as M
from strata.plans.silver import silver_transform
from strata.sources.raw import stack_layouts
from strata.streaming import bronze_stream, silver_stream, stateful_silver_stream

SCHEMA = ", ".join(f"{c} string" for c in M.RAW_COLUMNS) + ", source_file string, line_no long, delivered_at timestamp_ntz"


def _line(id_, mt, status, file, line, day):
    return (id_, "2021", "SP", "2", "B", "500", "500", "500", mt, "500", status, file, line, dt.datetime(2022, 1, day))


FILES = {
    "a.csv": [_line("1", "400", "1", "a.csv", 2, 10), _line("2", "nan", "1", "a.csv", 3, 10),
              _line("3", "300", "1", "a.csv", 4, 10), _line("3", "301", "1", "a.csv", 5, 10),
              _line("3", "300", "1", "a.csv", 4, 10)],
    "b.csv": [_line("1", "999", "1", "b.csv", 2, 20), _line("2", "450", "1", "b.csv", 3, 20),
              _line("4", "350", "2", "b.csv", 4, 20)],
    "c.csv": [_line("4", "360", "1", "c.csv", 2, 25), _line("5", "370", "1", "z.csv", 3, 25)],
}


def _land(spark, landing, name):
    rows = FILES[name]
    folder = f"{landing}/{name}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(folder)
    stamp = rows[0][-1].replace(tzinfo=dt.timezone.utc).timestamp()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        os.utime(f, (stamp, stamp))


def _deliveries(spark):
    return spark.createDataFrame(
        [("a.csv", 2021, "base", dt.datetime(2022, 1, 10), 4), ("b.csv", 2021, "base", dt.datetime(2022, 1, 20), 3),
         ("c.csv", 2021, "base", dt.datetime(2022, 1, 25), 1)],
        M.DELIVERIES_SCHEMA,
    )


def test_bronze_stream_lands_every_line_once(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    for round_ in (["a.csv", "b.csv"], ["c.csv"]):
        for name in round_:
            _land(spark, landing, name)
        bronze_stream(spark, landing, _deliveries(spark), bronze, ckpt).awaitTermination()
    bronze_stream(spark, landing, _deliveries(spark), bronze, ckpt).awaitTermination()
    got = spark.read.parquet(bronze)
    assert got.count() == sum(len(v) for v in FILES.values())
    # The line naming an unlisted file lands with no batch year.
    assert [r.source_file for r in got.where(F.col(M.BATCH).isNull()).collect()] == ["z.csv"]
    by_file = {r.source_file: r.t for r in got.groupBy("source_file").agg(F.max("_ingested_at").alias("t")).collect()}
    assert by_file["a.csv"] <= by_file["b.csv"] <= by_file["c.csv"]


def test_silver_stream_equals_batch_silver(spark, scratch):
    landing, silver, ckpt = f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/ckpt"
    for round_ in (["a.csv"], ["b.csv", "c.csv"]):
        for name in round_:
            _land(spark, landing, name)
        silver_stream(spark, landing, _deliveries(spark), silver, ckpt).awaitTermination()
    got = sorted((r[M.ID], r.source_file, r.line_no) for r in spark.read.parquet(silver).collect())
    every = spark.createDataFrame([r for v in FILES.values() for r in v], SCHEMA)
    lines = stack_layouts(every).join(
        _deliveries(spark).select("source_file", F.col("exam_year").alias(M.BATCH)), "source_file", "left"
    ).select(*M.STACKED_COLUMNS, M.BATCH)
    expected = sorted((r[M.ID], r.source_file, r.line_no) for r in silver_transform(lines).collect())
    assert got == expected
    assert ("1", "a.csv", 2) in got and ("3", "a.csv", 4) in got and ("4", "c.csv", 2) in got


def test_stateful_silver_stream_equals_batch_silver(spark, scratch):
    landing, silver, ckpt = f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/ckpt"
    for round_ in (["a.csv"], ["b.csv", "c.csv"]):
        for name in round_:
            _land(spark, landing, name)
        stateful_silver_stream(spark, landing, _deliveries(spark), silver, ckpt, files_per_trigger=2).awaitTermination()
    stored = spark.read.parquet(silver)
    got = sorted((r[M.ID], r.source_file, r.line_no, r[M.BATCH]) for r in stored.collect())
    every = spark.createDataFrame([r for v in FILES.values() for r in v], SCHEMA)
    lines = stack_layouts(every).join(
        _deliveries(spark).select("source_file", F.col("exam_year").alias(M.BATCH)), "source_file", "left"
    ).select(*M.STACKED_COLUMNS, M.BATCH)
    batch = silver_transform(lines)
    assert got == sorted((r[M.ID], r.source_file, r.line_no, r[M.BATCH]) for r in batch.collect())
    assert sorted(stored.columns) == sorted(batch.columns)


def _micro_batches(query):
    query.awaitTermination()
    return sum(p.numInputRows > 0 for p in query.recentProgress)


def test_small_files_land_in_one_micro_batch(spark, scratch):
    landing = f"{scratch}/landing"
    for name in FILES:
        _land(spark, landing, name)
    assert _micro_batches(bronze_stream(spark, landing, _deliveries(spark), f"{scratch}/bronze", f"{scratch}/ckpt")) == 1
    assert spark.read.parquet(f"{scratch}/bronze").count() == sum(len(v) for v in FILES.values())


def test_first_valid_lines_of_files_in_one_micro_batch(spark, scratch):
    landing, silver = f"{scratch}/landing", f"{scratch}/silver"
    for name in FILES:
        _land(spark, landing, name)
    assert _micro_batches(stateful_silver_stream(spark, landing, _deliveries(spark), silver, f"{scratch}/ckpt")) == 1
    kept = {(r[M.ID], r.source_file, r.line_no) for r in spark.read.parquet(silver).collect()}
    assert kept == {("1", "a.csv", 2), ("2", "b.csv", 3), ("3", "a.csv", 4), ("4", "c.csv", 2), ("5", "z.csv", 3)}
