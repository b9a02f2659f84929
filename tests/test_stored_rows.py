"""Stored tables must not pass through a single task, however the session is set. The rows are made up for the test."""

import pytest

from strata import model as M
from strata.plans import jobs
from strata.sources.layers import OPEN_YEARS, READ_BYTES, bounded_tasks, read_layer, write_partitioned

SPLIT, WRITERS = "spark.sql.files.maxPartitionBytes", "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("name", ["city_resources_stored", "open_results", "school_types_estimated"])
def test_every_task_writes_its_own_rows(spark, scratch, monkeypatch, name):
    silver = spark.range(400).selectExpr(
        "2021 AS batch_year", "CAST(id AS string) AS numero_inscricao", "CAST(id % 40 AS string) AS CO_MUNICIPIO_PROVA",
        "'SP' AS uf", "'Sudeste' AS regiao", "'Baixa renda' AS faixa_renda",
        "element_at(array('Pública', 'Privada', 'Não informado'), CAST(id % 3 AS int) + 1) AS tipo_escola",
        *[f"CAST(400 + id AS double) AS {score}" for score in M.SCORES],
    ).repartition(4)
    monkeypatch.setattr(jobs, "silver_rows", lambda *_: silver)
    monkeypatch.setattr(jobs, "silver_stored", lambda *_: silver)
    spark.range(3).selectExpr(
        "CAST(id AS string) AS CO_ENTIDADE", "2021 AS NU_ANO_CENSO", "CAST(id AS string) AS CO_MUNICIPIO", "10L AS QT_MAT_MED",
        "4 AS TP_DEPENDENCIA", "1 AS IN_LABORATORIO_CIENCIAS", "1 AS IN_INTERNET", "current_timestamp() AS updated_at",
    ).write.parquet(f"{scratch}/school_census.parquet")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")
    try:
        assert len(getattr(jobs, name)(spark, scratch).inputFiles()) > 1
    finally:
        spark.conf.unset(merged)


def test_tasks_are_bounded_while_writing_only(spark, scratch):
    before = {name: spark.conf.get(name) for name in (SPLIT, WRITERS)}
    spark.conf.set(WRITERS, "0")
    try:
        with bounded_tasks(spark):
            assert int(spark.conf.get(SPLIT)) == READ_BYTES and int(spark.conf.get(WRITERS)) == OPEN_YEARS
        assert spark.conf.get(SPLIT) == before[SPLIT] and spark.conf.get(WRITERS) == "0"
        rows = spark.range(40).selectExpr("id", f"CAST(2000 + id % 20 AS int) AS {M.BATCH}")
        assert write_partitioned(rows, f"{scratch}/layer", years=range(2000, 2021)) == {y: 2 * (y < 2020) for y in range(2000, 2021)}
        assert read_layer(spark, f"{scratch}/layer").count() == 40
    finally:
        spark.conf.set(WRITERS, before[WRITERS])
