"""Structured Streaming jobs over a folder where raw files are delivered.

Files are picked up oldest first (by modification time, i.e. in delivery
order), read with a declared all-text schema, and given their batch year from
the delivery manifest by a stream-static join.

A micro-batch takes as many files as make up ``BYTES_PER_TRIGGER``, so their
number grows with the delivered data, not with the number of files.

* Bronze appends through the Parquet file sink, whose commit log under the
  checkpoint makes every file land exactly once across stops and restarts.
* Silver is kept with ``foreachBatch``: each micro-batch is cleaned and
  deduplicated like batch Silver, and only keys not yet stored are appended
  (the stored Silver keys are the dedup state). Replaying a micro-batch after
  a crash therefore appends only what the interrupted attempt had not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata import model as M
from strata.plans.silver import silver_transform
from strata.operators.joins import broadcast_if_bounded
from strata.sources.raw import attach_batch_year

# Both layouts in one declared schema; base-layout files leave wide columns NULL.
STREAM_SCHEMA = M.WIDE_LAYOUT
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Delivered data in one micro-batch; a single larger file is taken whole.
BYTES_PER_TRIGGER = 128 * 1024 * 1024


def raw_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered Parquet files as a stream, oldest file first.

    A micro-batch takes files by their size, or ``files_per_trigger`` of them if given.
    """
    bound = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return (
        spark.readStream.schema(STREAM_SCHEMA)
        .option(*bound)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
        .select(*M.STACKED_COLUMNS)
    )


def bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    deliveries: DataFrame,
    bronze_path: str,
    checkpoint: str,
    source: str = M.DEFAULT_SOURCE_TAG,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every delivered line to Bronze, partitioned by batch year.

    ``_ingested_at`` is the micro-batch time, so it is equal on rows landed
    together and never decreases as later deliveries land.
    """
    lines = attach_batch_year(raw_file_stream(spark, landing_dir, files_per_trigger), deliveries)
    stamped = lines.select(
        *M.STACKED_COLUMNS,
        F.lit(source).alias("_source"),
        F.date_format(F.current_timestamp(), ISO_LOCAL).alias("_ingested_at"),
        M.BATCH,
    )
    writer = (
        stamped.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(M.BATCH)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(bronze_path)


def _stored_keys(spark: SparkSession, silver_path: str, schema, years: list) -> DataFrame:
    stored = spark.read.schema(schema).parquet(silver_path)
    known = [y for y in years if y is not None]
    cond = F.col(M.BATCH).isin(known) if known else F.lit(False)
    if None in years:
        cond = cond | F.col(M.BATCH).isNull()
    return stored.where(cond).select(F.col(M.BATCH).alias("_k_batch"), F.col(M.ID).alias("_k_id"))


def append_new_keys(batch: DataFrame, silver_path: str) -> None:
    """Clean one micro-batch and append the rows whose key Silver lacks.

    The micro-batch's keys (bounded by the files per trigger) are broadcast
    to pick the stored keys they collide with, so stored Silver is scanned
    and probed map-side, never shuffled; only that small colliding set is
    then used to drop already-kept keys.
    """
    spark = batch.sparkSession
    cleaned = silver_transform(batch).persist()
    try:
        years = [r[M.BATCH] for r in cleaned.select(M.BATCH).distinct().collect()]
        stored = _stored_keys(spark, silver_path, cleaned.schema, years)
        mine = cleaned.select(F.col(M.BATCH).alias("_m_batch"), F.col(M.ID).alias("_m_id"))
        hit = stored["_k_batch"].eqNullSafe(mine["_m_batch"]) & (stored["_k_id"] == mine["_m_id"])
        colliding = stored.join(broadcast_if_bounded(mine), hit, "left_semi")
        cond = cleaned[M.BATCH].eqNullSafe(colliding["_k_batch"]) & (cleaned[M.ID] == colliding["_k_id"])
        fresh = cleaned.join(broadcast_if_bounded(colliding), cond, "left_anti")
        fresh.write.mode("append").partitionBy(M.BATCH).parquet(silver_path)
    finally:
        cleaned.unpersist()


def silver_stream(
    spark: SparkSession,
    landing_dir: str,
    deliveries: DataFrame,
    silver_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep Silver up to date as files land: first valid row per year and key.

    The Silver folder is created empty with its schema before the stream
    starts, so every micro-batch can read the stored keys.
    """
    lines = attach_batch_year(raw_file_stream(spark, landing_dir, files_per_trigger), deliveries)
    schema = silver_transform(lines).schema
    spark.createDataFrame([], schema).write.mode("append").partitionBy(M.BATCH).parquet(silver_path)
    writer = lines.writeStream.foreachBatch(lambda df, _: append_new_keys(df, silver_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
