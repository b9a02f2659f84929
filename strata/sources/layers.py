"""Stored layers: year-partitioned Parquet datasets and named Gold tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import model as M


#: Exam lines take many times their stored size once a task sorts them, so a task reads at most this much.
READ_BYTES = 16 * 1024 * 1024
#: Years for which a task keeps a file open; with more, it sorts its rows by year.
OPEN_YEARS = 16


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Writes started in here keep the memory of a task apart from the size of the tables."""
    split, writers = "spark.sql.files.maxPartitionBytes", "spark.sql.maxConcurrentOutputFileWriters"
    before = {name: spark.conf.get(name) for name in (split, writers)}
    session = spark._jsparkSession.sessionState().conf()
    spark.conf.set(split, str(min(session.filesMaxPartitionBytes(), READ_BYTES)))
    spark.conf.set(writers, str(max(session.maxConcurrentOutputFileWriters(), OPEN_YEARS)))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str = M.BATCH,
    years: Iterable[int] | None = None,
) -> dict[int, int]:
    """Replace only the partitions present in ``df``; leave the others untouched.

    ``years`` names the partitions this write is responsible for. A named year
    with no rows in ``df`` is replaced by an empty partition, so a rewrite from
    an empty batch clears that year instead of leaving stale rows behind.
    Returns the number of rows written per named year, counted while writing.
    """
    years = [int(y) for y in years] if years is not None else []
    observed = df
    obs = None
    if years:
        obs = Observation(f"rows_per_{partition_col}")
        observed = df.observe(
            obs,
            *[F.sum(F.when(F.col(partition_col) == y, 1).otherwise(0)).alias(str(y)) for y in years],
            F.count(F.lit(1)).alias("__all__"),
        )
    with bounded_tasks(df.sparkSession):
        (
            observed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    counts: dict[int, int] = {}
    if obs is not None:
        got = obs.get
        counts = {y: int(got.get(str(y)) or 0) for y in years}
        empty_schema = df.drop(partition_col).schema
        spark = df.sparkSession
        for y, n in counts.items():
            if n == 0:
                spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(
                    f"{path.rstrip('/')}/{partition_col}={y}"
                )
    return counts


def read_layer(
    spark: SparkSession,
    path: str,
    years: Iterable[int] | None = None,
    partition_col: str = M.BATCH,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A stored partitioned layer, pruned to ``years`` when given.

    With the ``schema`` it was written in, a layer without any rows reads as an empty table.
    """
    reader = spark.read.option("basePath", path)
    df = (reader.schema(schema) if schema is not None else reader).parquet(path)
    if years is not None:
        df = df.where(F.col(partition_col).isin([int(y) for y in years]))
    return df


def stored_at(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on whatever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a small unpartitioned table, kept in one file (most Gold tables are a few dozen rows)."""
    with bounded_tasks(df.sparkSession):
        df.coalesce(1).write.mode("overwrite").parquet(path)


def write_rows(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table that grows with its input: every task writes its own rows."""
    with bounded_tasks(df.sparkSession):
        df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored unpartitioned table."""
    return spark.read.parquet(path)


def scan_parquet_sql(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Query a stored Parquet table by its path from SQL, with no load step."""
    cols = ", ".join(f"`{c}`" for c in columns)
    escaped = path.replace("`", "``")
    return spark.sql(f"SELECT {cols} FROM (SELECT * FROM parquet.`{escaped}`) AS stored")
