"""Versioned layers and the refresh that publishes only after its checks."""

import pytest
from pyspark.sql import functions as F

from strata import model as M
from strata.plans.gold import gold_income_scores, gold_yearly_gaps
from strata.plans.publish import BRONZE, SILVER, SUMMARY, checked_refresh
from strata.plans.quality import Thresholds
from strata.plans.refresh import RawInput
from strata.plans.silver import silver_transform
from strata.sources.versions import VersionedStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publishing_replaces_years_and_spares_the_rest(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/store")
    assert store.published() == []
    first = spark.createDataFrame([(1, 2021), (2, 2022), (3, 2023), (9, 2050)], "v int, batch_year int")
    store.publish(store.write_years(first, "layer", [2021, 2022, 2023]))
    assert rows(store.read("layer")) == [(1, 2021), (2, 2022), (3, 2023)]

    second = store.write_years(spark.createDataFrame([(20, "new", 2022)], "v int, w string, batch_year int"), "layer", [2022, 2023])
    assert rows(store.read("layer")) == [(1, 2021), (2, 2022), (3, 2023)]  # written, but not published
    store.publish(second)
    got = store.read("layer").select("v", "w", M.BATCH)
    assert sorted(map(tuple, got.collect())) == [(1, None, 2021), (20, "new", 2022)]  # 2023 is now empty
    assert rows(store.read("layer", [2021]).select("v")) == [(1,)]
    assert store.read("layer", [2023]).collect() == []
    assert dict(got.dtypes)[M.BATCH] == "int"

    store.publish([store.write_table(first.select("v"), "table")])
    assert rows(store.read("table")) == [(1,), (2,), (3,), (9,)]
    assert store.read("layer").count() == 2
    with pytest.raises(ValueError, match="other"):
        store.read("other")


def test_reading_one_year_opens_only_its_files(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/store")
    df = spark.createDataFrame([(1, 2021), (2, 2022)], "v int, batch_year int")
    store.publish(store.write_years(df, "layer", [2021, 2022]))
    files = store.read("layer", [2022]).inputFiles()
    assert files and all("batch_year=2022" in f for f in files)


def snapshot(store):
    names = {part.layer for part in store.published()}
    return {name: rows(store.read(name).select([F.col(c).cast("string") for c in store.read(name).columns]).na.fill("")) for name in names}


def test_failed_or_stopped_refresh_changes_nothing(spark, data_dir, scratch, monkeypatch):
    source = RawInput.in_folder(f"{data_dir}/sf0.001")
    early = RawInput.in_folder(f"{data_dir}/sf0.001", "2023-06-01")
    store = VersionedStore(spark, f"{scratch}/store")
    assert checked_refresh(spark, early, store).published is False  # no file of 2023 had arrived
    assert store.published() == []
    assert checked_refresh(spark, early, store, [2021, 2022]).published
    before = snapshot(store)
    assert set(before) == {BRONZE, SILVER, SUMMARY, M.GOLD_INCOME, M.GOLD_SCHOOL, M.GOLD_YEARLY}

    absent = checked_refresh(spark, source, store, [2022, 2030])
    assert not absent.published and list(absent.failed) == [2030] and "silver_rows" in absent.failed[2030]
    strict = checked_refresh(spark, source, store, [2022], thresholds=Thresholds(min_retention_pct=99.0))
    assert strict.failed == {2022: ["silver_retention"]}
    assert strict.checks.where("passed").count() == strict.checks.count() - 1

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedStore, "publish", stopped)
        with pytest.raises(RuntimeError):
            checked_refresh(spark, source, store, [2022])
    assert snapshot(store) == before

    assert checked_refresh(spark, source, store, [2022]).published
    silver = store.read(SILVER)
    expected = {2021: early, 2022: source}
    for year, lines in expected.items():
        assert silver.where(F.col(M.BATCH) == year).count() == silver_transform(lines.lines(spark, [year])).count()
    assert rows(store.read(M.GOLD_YEARLY)) == rows(gold_yearly_gaps(silver))
    assert store.read(M.GOLD_INCOME).collect() == gold_income_scores(silver).collect()
