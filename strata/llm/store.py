"""Intermediate tables of multi-step text operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then neither repeat the work nor depend on the executors that
    did it: after a loss, tasks read the files again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame, limit: int = 4 << 20) -> DataFrame:
    """``df``, after bounding what one Arrow batch of this session holds to ``limit`` bytes.

    Texts can be long, and both Spark and Python keep whole batches in memory.
    A lower bound that the session has already stays; the bound is not lifted again.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    held = conf.get(name).removesuffix("b")
    if not held.isdigit() or int(held) > limit:
        conf.set(name, str(limit))
    return df
