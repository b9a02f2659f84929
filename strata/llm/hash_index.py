"""Exact copies of whole texts, found with an extendible-hash index on shared files.

Every text has a 64-bit hash, its key. Keys with equal leading bits share a
bucket. A directory says how many leading bits each bucket stands for: while a
bucket holds too many keys the directory doubles and that bucket splits in
two, so buckets are ranges of keys of about the same size however keys are
spread. Each bucket has one owner task, which chains the different texts of a
key. Texts count as equal only if their bytes are.

All steps are DataFrame expressions. A text whose key occurs once is never
moved: only texts with repeated keys are sent to the owners, and copies of a
text are counted where they are read before that.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.store import stored
from strata.operators.joins import broadcast_if_bounded


@dataclass(frozen=True)
class IndexRule:
    """bucket_keys: a bucket with more keys than this splits.

    directory_bits: how often the directory can double; buckets that are still
    overfull then stay so.
    hash_bits: how many leading bits of the hash make up the key.
    broadcast_keys: a set of repeated keys up to this size (8 bytes each) is sent
    to every task; texts are shuffled to a larger one.
    """

    bucket_keys: int = 1000
    directory_bits: int = 20
    hash_bits: int = 64
    broadcast_keys: int = 1_000_000


def folded(text: str) -> Column:
    """The text column with A-Z as a-z and all else as it is; a missing text is empty."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return F.when(F.octet_length(whole) == F.char_length(whole), F.lower(whole)).otherwise(
        F.translate(whole, ascii_uppercase, ascii_lowercase)
    )


def directory(keys: DataFrame, rule: IndexRule) -> DataFrame:
    """``slot`` and ``bucket`` for every slot with keys; ``keys`` has each ``key`` once.

    A slot is a key's first ``directory_bits`` bits; a bucket is named by its first slot.
    """
    slot = F.shiftrightunsigned("key", 64 - rule.directory_bits).alias("slot")
    slots = stored(keys.groupBy(slot).agg(F.count("*").alias("n")).withColumn("bucket", F.lit(0).cast("long")), "slots")
    for bit in reversed(range(rule.directory_bits)):
        sizes = slots.groupBy("bucket").agg(F.sum("n").alias("size"))
        overfull = stored(sizes.where(F.col("size") > rule.bucket_keys), "overfull")
        if overfull.isEmpty():
            break
        upper_half = F.when(F.col("size").isNotNull(), F.col("slot").bitwiseAND(F.lit(1 << bit))).otherwise(0)
        slots = slots.join(overfull, "bucket", "left").select("slot", "n", (F.col("bucket") + upper_half).alias("bucket"))
    return stored(slots.select("slot", "bucket"), "directory")


def text_index(texts: DataFrame, rule: IndexRule) -> DataFrame:
    """The index of ``texts`` (``doc_id``, ``key``, ``text``), stored bucket by bucket.

    One row per different text: ``bucket``, ``key``, ``text`` (only where the key
    is repeated), ``size`` (rows with that text), ``last_id`` (their largest
    doc_id) and ``chain`` (different texts under the key).
    """
    keys = stored(texts.groupBy("key").agg(F.count("*").alias("size"), F.max("doc_id").alias("last_id")), "keys")
    repeated = broadcast_if_bounded(keys.where("size > 1").select("key"), rule.broadcast_keys)
    compared = texts.join(repeated, "key", "left_semi").groupBy("key", "text")
    entries = compared.agg(F.count("*").alias("size"), F.max("doc_id").alias("last_id")).unionByName(
        keys.where("size = 1").withColumn("text", F.lit(None).cast("string"))
    )
    slot = F.shiftrightunsigned("key", 64 - rule.directory_bits)
    owned = entries.withColumn("slot", slot).join(directory(keys, rule), "slot").drop("slot").repartition("bucket")
    chain = F.count("*").over(Window.partitionBy("bucket", "key")).alias("chain")
    return stored(owned.select("bucket", "key", "text", "size", "last_id", chain), "index")


def exact_copies(docs: DataFrame, rule: IndexRule = IndexRule()) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z.

    One row per row of ``docs``: ``doc_id``; ``keep_id``, the largest doc_id of
    the group; ``group_size``; ``kept``, whether this is the document that stays;
    ``text_sha256`` of the text with A-Z lower-cased.

    Null texts equal empty ones. Rows that repeat a doc_id count as documents of
    their own, and all that carry ``keep_id`` are kept. Rows without a doc_id
    are kept only if their whole group has none. Other columns are ignored, and
    no rows give no rows.
    """
    text = folded("text")
    mask = -1 << (64 - rule.hash_bits)
    texts = docs.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("text").bitwiseAND(F.lit(mask)))
    rows = stored(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text_keys")
    index = text_index(texts, rule)

    alone = broadcast_if_bounded(index.where("chain = 1 and size > 1").select("key", "size", "last_id"), rule.broadcast_keys)
    found = rows
    collided = index.where("chain > 1")
    if not collided.isEmpty():
        found = rows.join(collided.select("key").distinct(), "key", "left_anti")
    found = found.join(alone, "key", "left").select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("last_id")).alias("keep_id"), "size", "text_sha256"
    )
    if not collided.isEmpty():
        by_text = texts.join(collided.select("key", "text", "size", "last_id"), ["key", "text"])
        found = found.unionByName(by_text.select("doc_id", F.col("last_id").alias("keep_id"), "size", F.sha2("text", 256).alias("text_sha256")))
    return found.select(
        "doc_id",
        "keep_id",
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
