"""Stored file fingerprints: equal to hashing everything, and only new files are hashed."""

import pytest
from pyspark.sql import functions as F
from strata.plans.refresh import RawInput, layered_refresh
from strata.sources.raw import read_raw_years

YEARS = [2021, 2022, 2023, 2030]


@pytest.mark.parametrize("year,rows", [(2022, True), (2030, False)])
def test_only_the_years_own_files_are_asked_for(spark, data_dir, scratch, year, rows):
    source = RawInput.in_folder(f"{data_dir}/sf0.001")
    lines = read_raw_years(spark, source.raw_path, source.wide_path, source.deliveries_path, [year])
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    for r in spark.read.parquet(source.deliveries_path).collect():
        assert (r.source_file in plan) == (r.exam_year == year)
    assert (lines.count() > 0) == rows


def test_resume_redoes_a_year_with_changed_delivery_times(spark, data_dir, scratch):
    folder = f"{scratch}/delivered"
    for name in ("exam_raw", "exam_raw_wide", "exam_deliveries"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    layered_refresh(spark, RawInput.in_folder(folder), f"{scratch}/layers")
    assert layered_refresh(spark, RawInput.in_folder(folder), f"{scratch}/layers", resume=True).redone == {}
    shifted = f"{scratch}/shifted"
    raw = spark.read.parquet(f"{folder}/exam_raw_wide.parquet")
    raw.withColumn("delivered_at", F.col("delivered_at") + F.expr("interval 1 day")).write.parquet(f"{shifted}/wide.parquet")
    source = RawInput(f"{folder}/exam_raw.parquet", f"{shifted}/wide.parquet", f"{folder}/exam_deliveries.parquet")
    assert layered_refresh(spark, source, f"{scratch}/layers", resume=True).redone["bronze"] == [2021, 2022, 2023]
