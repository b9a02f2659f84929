"""Runnable jobs: each takes a session and the folder that holds the tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from strata.llm.decontaminate import find_leaks
from strata.llm.fill_middle import fill_middle, restored
from strata.llm.hash_index import exact_copies
from strata.llm.language import predict_language
from strata.llm.licenses import find_licenses
from strata.llm.quality import quality_scores
from strata.llm.secrets import find_secrets
from strata.llm.shingle_join import shingle_classes
from strata.llm.site_style import extract_main_text
from strata.llm.url_rules import AddressRule, judge_addresses
from strata.llm.vector_links import vector_groups

#: Rules for page addresses that hold before any mined rule.
ADDRESS_RULES = (
    AddressRule("block", "net/"),
    AddressRule("allow", "example.net/en/"),
    AddressRule("block", "example.com/de/"),
    AddressRule("allow", "org/fr/"),
)
#: Secrets of these kinds are counted one by one.
COUNTED_SECRETS = ("assign", "access", "hex")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """Stable pseudo-random part of a document, from the checksum of its id; null ids are in none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with the share of it that does."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    scores = quality_scores(
        table(spark, folder, "documents"),
        table(spark, folder, "labels"),
        training="crc32(cast(cast(doc_id as string) as binary)) % 5 != 0",
    )
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices of every document, as counts, places and labels.

    score is 1 where a whole notice was recognised, 0.5 where only a name was, else 0.
    """
    found = find_licenses(table(spark, folder, "documents"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its address."""
    return judge_addresses(table(spark, folder, "pages"), ADDRESS_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the common kinds, a digest of their places, and all places."""
    found = find_secrets(table(spark, folder, "documents"))
    counted = F.filter("secrets", lambda s: s["kind"].isin(*COUNTED_SECRETS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, COUNTED_SECRETS),
        F.sha2(listed(counted).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_groups(table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    The vocabulary is read from the folder named by the environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return decode_ids(encode_texts(table(spark, folder, "documents"), ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    predicted = predict_language(docs, docs.where(F.coalesce(_remainder(4) != 2, F.lit(True))))
    return predicted.select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose word shingles are nearly the same."""
    return shingle_classes(table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_copies(table(spark, folder, "documents"))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document as rearranged for infilling, with digests of the output and of the text restored from it."""
    filled = fill_middle(table(spark, folder, "documents"))
    return filled.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
