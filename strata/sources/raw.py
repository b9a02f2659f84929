"""Reading delivered raw candidate lines.

Every candidate field is read as text with a declared schema, never inferred.
The two delivered layouts are stacked by column name, never by position, and
each line gets its batch year from the delivery manifest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import model as M
from strata.operators.joins import DEFAULT_BROADCAST_ROWS, row_count_at_most


# Up to this many file names are pushed down to the scan of the raw tables.
PUSHED_FILES = 1000


def check_columns(available: Iterable[str], required: Iterable[str], what: str) -> None:
    """Fail before reading rows if a required column is absent, naming each one."""
    present = set(available)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def conform(df: DataFrame, layout: T.StructType, what: str, required=None) -> DataFrame:
    """Check required columns, then give every declared column its declared type.

    Columns keep the table's own order; declared columns the table lacks come
    last as NULL; undeclared columns are kept as delivered.
    """
    required = list(required) if required is not None else M.RAW_COLUMNS + M.PROVENANCE_COLUMNS
    check_columns(df.columns, required, what)
    by_name = {f.name: f for f in layout.fields}
    ordered = df.columns + [f.name for f in layout.fields if f.name not in df.columns]
    return df.select(
        *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(by_name[c].dataType).alias(c) if c in by_name else F.col(f"`{c}`")
            for c in ordered
        ]
    )


def read_layout(spark: SparkSession, path: str, layout: T.StructType, required=None) -> DataFrame:
    """Read one Parquet raw table and conform it to its declared layout.

    Parquet stores its own column types; the dataset is listed once, the
    required columns are checked from the footer schema before any row is
    read, and each column is cast to its declared type (a no-op for text).
    """
    return conform(spark.read.parquet(path), layout, path, required)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The delivery manifest, checked and conformed to its declared schema."""
    return conform(spark.read.parquet(path), M.DELIVERIES_SCHEMA, path, M.DELIVERIES_SCHEMA.fieldNames())


def stack_layouts(*frames: DataFrame) -> DataFrame:
    """Union all by column name; a column absent from a frame is NULL there.

    Output columns: candidate columns, then provenance, then any others.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    for c in M.STACKED_COLUMNS:
        if c not in out.columns:
            dtype = "string" if c in M.CANDIDATE_COLUMNS else None
            out = out.withColumn(c, F.lit(None).cast(dtype or "string"))
    rest = [c for c in out.columns if c not in M.STACKED_COLUMNS]
    return out.select(*M.STACKED_COLUMNS, *rest)


def file_years(deliveries: DataFrame) -> DataFrame:
    """source_file -> batch_year from the manifest (one row per file)."""
    return deliveries.select("source_file", F.col("exam_year").cast("int").alias(M.BATCH)).dropDuplicates(
        ["source_file"]
    )


def attach_batch_year(raw: DataFrame, deliveries: DataFrame, how: str = "left") -> DataFrame:
    """Add batch_year from the manifest; NULL for files it does not list.

    The manifest has one row per file, so it is broadcast when its size is
    proven small; otherwise a shuffle join with adaptive skew splitting copes
    with a file holding a large share of the lines.
    """
    years = file_years(deliveries)
    # Deduplicating only removes rows, so the raw manifest's count bounds it
    # (and needs no shuffle to check).
    if row_count_at_most(deliveries, DEFAULT_BROADCAST_ROWS):
        years = F.broadcast(years)
    joined = raw.join(years, on="source_file", how=how)
    return joined.select(*raw.columns, M.BATCH)


def stacked_raw(spark: SparkSession, raw_path: str, wide_path: str, deliveries_path: str) -> DataFrame:
    """Both layouts stacked by name with their batch year, every line kept."""
    base = read_layout(spark, raw_path, M.BASE_LAYOUT)
    wide = read_layout(spark, wide_path, M.WIDE_LAYOUT)
    deliveries = read_deliveries(spark, deliveries_path)
    return attach_batch_year(stack_layouts(base, wide), deliveries)


def read_raw_years(
    spark: SparkSession,
    raw_path: str,
    wide_path: str,
    deliveries_path: str,
    years: Iterable[int] = M.DEFAULT_YEARS,
) -> DataFrame:
    """Lines of the requested batch years only, from files the manifest lists.

    Each layout is read with its own declared schema and restricted to the
    requested years by an inner join with the manifest (lines of unlisted
    files are not read into the result); the layouts are stacked by name. The
    names of the years' files also go to the scan, so that stored data of other
    years is skipped unread where it lies apart.
    """
    years = [int(y) for y in years]
    deliveries = read_deliveries(spark, deliveries_path)
    listed = file_years(deliveries).where(F.col(M.BATCH).isin(years))
    if row_count_at_most(deliveries, DEFAULT_BROADCAST_ROWS):
        listed = F.broadcast(listed)
    frames = [read_layout(spark, raw_path, M.BASE_LAYOUT), read_layout(spark, wide_path, M.WIDE_LAYOUT)]
    names = [r["source_file"] for r in listed.select("source_file").limit(PUSHED_FILES + 1).collect()]
    if len(names) <= PUSHED_FILES:
        # Parquet skips row groups that hold none of these files.
        frames = [frame.where(F.col("source_file").isin(names)) for frame in frames]
    stacked = stack_layouts(*frames)
    stacked = stacked.join(listed, on="source_file", how="inner").select(*stacked.columns, M.BATCH)
    return stacked.select(*M.STACKED_COLUMNS, M.BATCH)
