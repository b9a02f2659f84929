"""Streaming Silver with keyed state instead of probing stored Silver.

Each (batch year, registration number) that was kept is held in streaming
state, persisted in the query's checkpoint, so a restart resumes with every key
it has seen and a micro-batch only touches its own keys. The kept rows go to the
Parquet file sink, which commits each micro-batch exactly once.

Validity is tested on the raw text before the state. Of a micro-batch's lines
only the first per key in delivery order reaches the state, which then drops
the keys it knows. The first lines are found on whole Arrow tables: per Arrow
batch before the shuffle, so that repeated copies of a line are cut down early,
and per partition after it. Typing and enrichment follow the state, on the kept
rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata import model as M
from strata.plans.silver import enrich, raw_complete, raw_status_valid, type_raw
from strata.sources.raw import attach_batch_year
from strata.streaming.landing import raw_file_stream

KEY = [M.BATCH, "NU_INSCRICAO"]
# The state of each key is stored on disk, as there are as many keys as candidates.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _first_lines(order: list[str], key: list[str]):
    """The two Arrow steps, as closures over plain values so that they are
    shipped to Python workers by value (workers need only pyarrow)."""

    def first_per_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        lines = pa.Table.from_batches(batches)
        lines = lines.sort_by([(c, "ascending") for c in order])
        places = lines.select(key).append_column("place", pa.array(range(lines.num_rows), pa.int64()))
        firsts = places.group_by(key, use_threads=False).aggregate([("place", "min")])
        return lines.take(firsts["place_min"]).combine_chunks().to_batches()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from first_per_key([batch])

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kept = [], 0
        for batch in batches:
            held.append(batch)
            # Reduced whenever it has doubled, so that copies do not pile up.
            if sum(b.num_rows for b in held) > 2 * kept + 100_000:
                held = first_per_key(held)
                kept = sum(b.num_rows for b in held)
        if held:
            yield from first_per_key(held)

    return of_batches, of_partition


def stateful_silver_stream(
    spark: SparkSession,
    landing_dir: str,
    deliveries: DataFrame,
    silver_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep Silver up to date as files land, with keyed streaming state."""
    lines = attach_batch_year(raw_file_stream(spark, landing_dir, files_per_trigger), deliveries)
    valid = lines.where(raw_complete() & raw_status_valid())
    of_batches, of_partition = _first_lines(list(M.DELIVERY_ORDER), list(KEY))
    first = valid.mapInArrow(of_batches, valid.schema).repartition(*KEY).mapInArrow(of_partition, valid.schema)
    typed = enrich(type_raw(first.dropDuplicates(KEY)))
    labels = [M.BAND, "renda_descricao", M.SCHOOL, M.REGION]
    rest = [c for c in typed.columns if c not in labels and c != M.BATCH]
    silver = typed.select(*rest, *labels, M.BATCH)
    writer = (
        silver.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(M.BATCH)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A query keeps the settings it was started with.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start(silver_path)
    finally:
        spark.conf.set(STATE_STORE, before)
