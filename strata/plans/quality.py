"""Quality checks between the layers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import model as M


@dataclass(frozen=True)
class Thresholds:
    """Agreed minimums per batch year. Retention is a percentage of input rows."""

    min_silver_rows: int = 1
    min_retention_pct: float = 40.0
    min_known_region_share: float = 0.8


def _check(df: DataFrame, name: str, value, threshold: float, passed) -> DataFrame:
    return df.select(
        F.lit(name).alias("check"),
        F.col(M.BATCH).cast("int").alias(M.BATCH),
        value.cast("double").alias("value"),
        F.lit(float(threshold)).alias("threshold"),
        passed.alias("passed"),
    )


def layer_checks(
    raw: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    gold_income: DataFrame,
    thresholds: Thresholds = Thresholds(),
    years: Iterable[int] | None = None,
) -> DataFrame:
    """One row per check and batch year (NULL year for whole-table checks).

    With ``years`` each of them is checked, also if no line of it arrived;
    otherwise the years of ``raw`` are.

    * bronze_complete: Bronze holds exactly the input rows of the year.
    * silver_rows: Silver holds rows of the year.
    * silver_retention: percent of input rows kept by Silver.
    * silver_unique_keys: no registration number twice in a year.
    * silver_known_region: share of Silver rows with a known region.
    * gold_income_total: Gold income counts add up to Silver rows with an id.
    """
    raw_n = raw.groupBy(M.BATCH).agg(F.count(F.lit(1)).alias("n_raw"))
    if years is not None:
        requested = raw.sparkSession.createDataFrame([(int(year),) for year in years], f"{M.BATCH} int")
        raw_n = requested.join(raw_n, M.BATCH, "left").select(M.BATCH, F.coalesce("n_raw", F.lit(0)).alias("n_raw"))
    bronze_n = bronze.groupBy(F.col(M.BATCH).alias("_b")).agg(F.count(F.lit(1)).alias("n_bronze"))
    silver_stats = silver.groupBy(F.col(M.BATCH).alias("_s")).agg(
        F.count(F.lit(1)).alias("n_silver"),
        F.count(F.col(M.REGION)).alias("n_region"),
    )
    per_year = raw_n.join(bronze_n, raw_n[M.BATCH].eqNullSafe(bronze_n["_b"]), "left").join(
        silver_stats, raw_n[M.BATCH].eqNullSafe(silver_stats["_s"]), "left"
    )
    n_bronze = F.coalesce(F.col("n_bronze"), F.lit(0))
    n_silver = F.coalesce(F.col("n_silver"), F.lit(0))
    retention = F.coalesce(F.try_divide(F.lit(100.0) * n_silver, F.col("n_raw")), F.lit(0.0))
    known = F.try_divide(F.col("n_region").cast("double"), n_silver.cast("double"))
    dup_keys = (
        silver.groupBy(M.BATCH, M.ID).count().where(F.col("count") > 1).groupBy(F.col(M.BATCH).alias("_d")).count()
    )
    dups = raw_n.join(dup_keys, raw_n[M.BATCH].eqNullSafe(dup_keys["_d"]), "left").select(
        M.BATCH, F.coalesce(F.col("count"), F.lit(0)).alias("dups")
    )
    measures = gold_income.select(F.col("qtd_participantes").cast("long").alias("g"), F.lit(None).cast("string").alias("i"))
    measures = measures.unionByName(silver.select(F.lit(None).cast("long").alias("g"), F.col(M.ID).alias("i")))
    totals = measures.agg(
        F.lit(None).cast("int").alias(M.BATCH),
        F.coalesce(F.sum("g"), F.lit(0)).alias("g"),
        F.count("i").alias("s"),
    )
    checks = [
        _check(per_year, "bronze_complete", n_bronze, 0.0, n_bronze == F.col("n_raw")),
        _check(per_year, "silver_rows", n_silver, thresholds.min_silver_rows, n_silver >= thresholds.min_silver_rows),
        _check(per_year, "silver_retention", retention, thresholds.min_retention_pct, retention >= thresholds.min_retention_pct),
        _check(per_year, "silver_known_region", known, thresholds.min_known_region_share,
               F.coalesce(known >= thresholds.min_known_region_share, F.lit(True))),
        _check(dups, "silver_unique_keys", F.col("dups"), 0.0, F.col("dups") == 0),
        _check(totals, "gold_income_total", F.col("g"), 0.0, F.col("g") == F.col("s")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out

