"""Multi-year refresh of the stored layers.

Each layer is one Spark job over all requested years, ending in a write; the
next layer reads what was stored, pruned to those years. A refresh log records
every completed layer write with the content fingerprint of the year's input,
so a stopped refresh can be resumed (redoing only the years whose layers are
not complete for the current input) and a rerun after late deliveries knows
which years changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import model as M
from strata.operators.clean import keep_first
from strata.operators.ingest import ingestion_time
from strata.operators.joins import broadcast_if_bounded
from strata.plans.bronze import bronze_transform
from strata.plans.fingerprints import YearPrint, file_fingerprints, year_fingerprints
from strata.plans.silver import enrich, raw_complete, raw_status_valid, retention, silver_transform, type_raw
from strata.plans.summary import gold_tables, summarise
from strata.session import shared_root
from strata.sources.layers import read_layer, read_table, stored_at, write_partitioned, write_table
from strata.sources.raw import read_raw_years

LOG_SCHEMA = "layer string, batch_year int, fingerprint string, rows long, run_id string, finished_at string"


@dataclass(frozen=True)
class RawInput:
    """Where the delivered raw lines are, optionally as of a delivery cutoff."""

    raw_path: str
    wide_path: str
    deliveries_path: str
    delivered_before: str | None = None

    @classmethod
    def in_folder(cls, folder: str, delivered_before: str | None = None) -> "RawInput":
        folder = folder.rstrip("/")
        return cls(
            f"{folder}/exam_raw.parquet",
            f"{folder}/exam_raw_wide.parquet",
            f"{folder}/exam_deliveries.parquet",
            delivered_before,
        )

    def lines(self, spark: SparkSession, years: Iterable[int]) -> DataFrame:
        df = read_raw_years(spark, self.raw_path, self.wide_path, self.deliveries_path, years)
        return delivered_before(df, self.delivered_before)


def delivered_before(df: DataFrame, cutoff: str | None) -> DataFrame:
    """Lines delivered strictly before ``cutoff`` ('yyyy-MM-dd[ HH:mm:ss]'), or all."""
    if cutoff is None:
        return df
    return df.where(F.col("delivered_at") < F.lit(cutoff).cast("timestamp_ntz"))


@dataclass(frozen=True)
class LayerStore:
    """Folder layout of the stored layers under one base path."""

    base: str

    @property
    def bronze(self) -> str:
        return f"{self.base.rstrip('/')}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.base.rstrip('/')}/silver"

    @property
    def log(self) -> str:
        return f"{self.base.rstrip('/')}/_refresh_log"

    @property
    def retention(self) -> str:
        return f"{self.base.rstrip('/')}/retention"

    @property
    def quarantine(self) -> str:
        return f"{self.base.rstrip('/')}/quarantine"

    @property
    def prints(self) -> str:
        return f"{self.base.rstrip('/')}/_file_fingerprints"

    @property
    def erased(self) -> str:
        return f"{self.base.rstrip('/')}/_erased_candidates"

    @property
    def summary(self) -> str:
        return f"{self.base.rstrip('/')}/summary"

    def gold(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/gold/{name}"


@dataclass
class RefreshResult:
    """What a refresh stored and measured."""
    silver: DataFrame
    gold_income: DataFrame
    gold_school: DataFrame
    gold_yearly: DataFrame
    retention: DataFrame
    redone: dict[str, list[int]]
    written: dict[str, dict[int, int]] = field(default_factory=dict)


def _read_log(spark: SparkSession, store: LayerStore) -> list:
    # Appending no rows creates the log folder on a fresh base path, so the
    # read below never fails for a missing path.
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(store.log)
    return spark.read.schema(LOG_SCHEMA).parquet(store.log).collect()


def append_log(spark: SparkSession, store: LayerStore, layer: str, years: list[int], run_id: str, prints: dict[int, YearPrint]) -> None:
    """Log the end of a layer's write, or its start if there are no ``prints`` yet. Times are UTC, which no clock change turns back."""
    now = datetime.now(timezone.utc).isoformat()
    ended = {y: (prints[y].whole, prints[y].rows) if prints else ("", 0) for y in years}
    rows = [(layer, y, fp, n, run_id, now) for y, (fp, n) in ended.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(store.log)


def latest_log(spark: SparkSession, store: LayerStore) -> dict:
    """Latest log entry per layer and batch year. The log holds a few rows per run and year, so the driver reads it."""
    latest: dict = {}
    for r in _read_log(spark, store):
        key = (r["layer"], r[M.BATCH])
        if key not in latest or r["finished_at"] >= latest[key]["finished_at"]:
            latest[key] = r
    return latest


def completed_years(spark: SparkSession, store: LayerStore, prints: dict[int, YearPrint]) -> dict[str, set[int]]:
    """Years whose Bronze and Silver were completely written from the current input.

    A write is logged when it starts, without a fingerprint, and when it ends;
    a layer of a year is complete when its latest log entry carries the
    year's current fingerprint (of its lines and of how they were delivered);
    Silver also has to be newer than Bronze.
    """
    latest = latest_log(spark, store)
    done: dict[str, set[int]] = {"bronze": set(), "silver": set()}
    for y, fp in {y: year_print.whole for y, year_print in prints.items()}.items():
        b, s = latest.get(("bronze", y)), latest.get(("silver", y))
        if b is not None and b["fingerprint"] == fp:
            done["bronze"].add(y)
            if s is not None and s["fingerprint"] == fp and s["finished_at"] >= b["finished_at"]:
                done["silver"].add(y)
    return done


def without_erased(lines: DataFrame, store: LayerStore) -> DataFrame:
    """Raw ``lines`` without those of candidates who were erased from the store."""
    spark = lines.sparkSession
    if not stored_at(spark, store.erased):
        return lines
    erased = broadcast_if_bounded(read_table(spark, store.erased).distinct())
    return lines.join(erased, lines["NU_INSCRICAO"] == erased["erased_number"], "left_anti")


def write_gold(silver: DataFrame, store: LayerStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuild and replace the summary of ``silver`` and the three Gold tables; return these as stored.

    Silver is read once: all three tables come from the stored summary.
    """
    spark = silver.sparkSession
    write_table(summarise(silver), store.summary)
    tables = gold_tables(read_table(spark, store.summary))
    for name, df in tables.items():
        write_table(df, store.gold(name))
    return tuple(read_table(spark, store.gold(name)) for name in tables)


def layered_refresh(
    spark: SparkSession,
    source: RawInput,
    base_path: str,
    years: Iterable[int] = M.DEFAULT_YEARS,
    source_tag: str = "sintetico_dev",
    resume: bool = False,
    gold_over_stored: bool = False,
    after_layer: Callable[[str, list[int]], None] | None = None,
) -> RefreshResult:
    """Land, clean and aggregate the requested exam years, writing every layer.

    * Bronze: the years' raw lines with audit columns, one partition per year,
      without those of candidates erased from this store earlier.
    * Silver: built from stored Bronze of those years, one partition per year.
    * Gold: the three tables, from stored Silver of the requested years (or of
      all stored years with ``gold_over_stored``), replacing the old ones.

    With ``resume`` a year's layer is redone only if it is not complete for
    the current input, and a half-written partition is replaced. Any error
    stops the refresh and leaves earlier writes in place (``checked_refresh``
    replaces nothing before its checks have passed). Returns the stored Silver of the requested years, the stored Gold tables, retention, and the
    rows written per layer and year (counted while writing).
    """
    shared_root(spark)
    store = LayerStore(base_path)
    years = sorted({int(y) for y in years})
    run_id = uuid.uuid4().hex
    lines = source.lines(spark, years)
    prints = year_fingerprints(file_fingerprints(lines, store.prints), years)
    done = completed_years(spark, store, prints) if resume else {"bronze": set(), "silver": set()}
    redone: dict[str, list[int]] = {}
    written: dict[str, dict[int, int]] = {}

    bronze_todo = [y for y in years if y not in done["bronze"]]
    if bronze_todo:
        bronze = bronze_transform(
            without_erased(lines.where(F.col(M.BATCH).isin(bronze_todo)), store),
            source_tag,
            ingestion_time(),
            fingerprints={y: prints[y].content for y in bronze_todo},
        )
        append_log(spark, store, "bronze", bronze_todo, run_id, {})
        written["bronze"] = write_partitioned(bronze, store.bronze, years=bronze_todo)
        append_log(spark, store, "bronze", bronze_todo, run_id, prints)
        redone["bronze"] = bronze_todo
        if after_layer:
            after_layer("bronze", bronze_todo)

    silver_todo = [y for y in years if y not in done["silver"] or y in bronze_todo]
    if silver_todo:
        silver = silver_transform(read_layer(spark, store.bronze, silver_todo))
        append_log(spark, store, "silver", silver_todo, run_id, {})
        written["silver"] = write_partitioned(silver, store.silver, years=silver_todo)
        append_log(spark, store, "silver", silver_todo, run_id, prints)
        redone["silver"] = silver_todo
        if after_layer:
            after_layer("silver", silver_todo)

    stored_bronze = read_layer(spark, store.bronze, years)
    stored_silver = read_layer(spark, store.silver, years)
    write_table(retention(stored_bronze, stored_silver), store.retention)
    kept = read_table(spark, store.retention)
    gold_input = read_layer(spark, store.silver) if gold_over_stored else stored_silver
    g1, g2, g3 = write_gold(gold_input, store)
    if after_layer:
        after_layer("gold", years)
    return RefreshResult(stored_silver, g1, g2, g3, kept, redone, written)


def reprocess_year(spark: SparkSession, source: RawInput, base_path: str, year: int, source_tag: str = "sintetico_dev") -> RefreshResult:
    """Rerun one exam year from all its lines: replace only that year's Bronze
    and Silver partitions, then rebuild Gold from all stored Silver."""
    result = layered_refresh(spark, source, base_path, [year], source_tag, gold_over_stored=True)
    result.silver = read_layer(spark, LayerStore(base_path).silver)
    return result


def merge_corrections(spark: SparkSession, silver_path: str, new_lines: DataFrame) -> DataFrame:
    """Upsert later lines into stored Silver: each key holds its latest valid row.

    Only batch years that received lines are rewritten, the null year of
    unlisted files included. Invalid lines never replace or delete a stored
    row. Stored rows whose key received no line pass through without a shuffle
    as long as the new keys are few enough to broadcast. The merged years are
    checkpointed to the shared checkpoint folder before overwriting, since they
    read the very partitions they replace.
    """
    batches = [r[M.BATCH] for r in new_lines.select(M.BATCH).distinct().collect()]
    if not batches:
        return read_layer(spark, silver_path)
    years = [y for y in batches if y is not None]
    valid = type_raw(new_lines.where(raw_complete() & raw_status_valid()))
    incoming = enrich(keep_first(valid, [M.BATCH, M.ID], M.DELIVERY_ORDER, descending=True))
    stored = read_layer(spark, silver_path)
    touched = F.col(M.BATCH).isin(years)
    stored = stored.where(touched | F.col(M.BATCH).isNull() if None in batches else touched)
    incoming = incoming.select(*[c for c in stored.columns if c in incoming.columns]).checkpoint(eager=True)
    keys = broadcast_if_bounded(incoming.select(F.col(M.BATCH).alias("_batch"), F.col(M.ID).alias("_id")))
    same = stored[M.BATCH].eqNullSafe(F.col("_batch")) & stored[M.ID].eqNullSafe(F.col("_id"))
    met = stored.join(keys, same, "left_semi").unionByName(incoming, allowMissingColumns=True)
    latest = keep_first(met, [M.BATCH, M.ID], M.DELIVERY_ORDER, descending=True).select(*stored.columns)
    merged = stored.join(keys, same, "left_anti").unionByName(latest).checkpoint(eager=True)
    write_partitioned(merged, silver_path, years=years)
    return read_layer(spark, silver_path)
