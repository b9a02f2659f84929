"""Multi-year refresh that readers see only after its checks have passed."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import model as M
from strata.operators.ingest import ingestion_time
from strata.plans.bronze import bronze_transform
from strata.plans.fingerprints import file_fingerprints, year_fingerprints
from strata.plans.quality import Thresholds, layer_checks
from strata.plans.refresh import RawInput
from strata.plans.silver import silver_transform
from strata.plans.summary import gold_tables, summarise
from strata.session import shared_root
from strata.sources.versions import VersionedStore, replaced

BRONZE, SILVER, SUMMARY, CHECKS = "bronze", "silver", "summary", "checks"


@dataclass
class CheckedRefresh:
    """checks: every check with its value and threshold.

    failed: names of the failed checks per batch year (None: whole tables).
    published: whether readers now see the refresh, which is so if nothing failed.
    """

    checks: DataFrame
    failed: dict[int | None, list[str]]

    @property
    def published(self) -> bool:
        return not self.failed


def checked_refresh(
    spark: SparkSession,
    source: RawInput,
    store: VersionedStore,
    years: Iterable[int] = M.DEFAULT_YEARS,
    source_tag: str = M.DEFAULT_SOURCE_TAG,
    thresholds: Thresholds = Thresholds(),
) -> CheckedRefresh:
    """Land and clean the requested batch years, check them, and only then publish.

    If every check passes, Bronze and Silver of these years replace the
    published ones, and the three Gold tables are built anew from the summaries
    of all Silver then published; readers see all of it at once. If a check fails, or the run
    stops midway, every published layer stays as it was. The checks are stored
    in either case.
    """
    shared_root(spark)
    years = sorted({int(year) for year in years})
    lines = source.lines(spark, years)
    files = file_fingerprints(lines, f"{store.base}/_file_fingerprints")
    prints = {year: year_print.content for year, year_print in year_fingerprints(files, years).items()}
    landed = store.write_years(bronze_transform(lines, source_tag, ingestion_time(), prints), BRONZE, years)
    bronze = store.read_parts(landed, BRONZE)
    cleaned = store.write_years(silver_transform(bronze), SILVER, years)
    silver = store.read_parts(cleaned, SILVER)

    summed = store.write_years(summarise(silver), SUMMARY, years)
    income = gold_tables(store.read_parts(summed, SUMMARY))[M.GOLD_INCOME]
    results = store.write_table(layer_checks(lines, bronze, silver, income, thresholds, years), CHECKS)
    checks = store.read_parts([results], CHECKS)
    failed: dict[int | None, list[str]] = {}
    for row in checks.where(~F.col("passed")).orderBy(M.BATCH, "check").collect():
        failed.setdefault(row[M.BATCH], []).append(row["check"])
    if not failed:
        tables = gold_tables(store.read_parts(replaced(store.published(), summed), SUMMARY))
        store.publish([*landed, *cleaned, *summed, *[store.write_table(df, name) for name, df in tables.items()]])
    return CheckedRefresh(checks, failed)
