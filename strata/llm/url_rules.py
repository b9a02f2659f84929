"""Allow or block pages by their address: given rules first, mined association rules for the rest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import stored


@dataclass(frozen=True)
class AddressRule:
    """verdict (allow or block) for a host with its subdomains, under a path prefix; pattern is host and path."""

    verdict: str
    pattern: str


def address_parts(url: F.Column | str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def longest_rule(rules: Sequence[AddressRule], host: F.Column, path: F.Column) -> F.Column:
    """The fitting rule's verdict and pattern as a struct, or null; the longest pattern wins."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        own_host, _, rest = rule.pattern.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("rule"))).otherwise(found)
    return found


def address_tokens(host: F.Column, path: F.Column) -> F.Column:
    """Distinct tokens of an address: host labels divided at hyphens, and path segments without digits."""
    words = F.transform(F.filter(F.split(host, "[.-]"), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    segments = F.filter(F.split(path, "/"), lambda x: (x != "") & ~x.rlike("[0-9]"))
    return F.array_distinct(F.concat(words, F.transform(segments, lambda x: F.concat(F.lit("path:"), x))))


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Rules ``tokens``, ``verdict``, ``confidence`` and ``support`` mined from ``tokens`` and ``verdict``.

    FP-growth finds the combinations; rules below either threshold go, and so do
    rules for which a part of their tokens already implies the verdict as surely.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (
        model.associationRules.where("consequent[0] like 'verdict=%'")
        .select(
            F.array_sort("antecedent").alias("tokens"),
            F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
            "confidence",
            "support",
        )
    )
    rules = stored(rules, "address-rules")
    parts = rules.select(
        "verdict",
        F.col("confidence").alias("least"),
        F.col("tokens").alias("part"),
        F.explode("tokens").alias("token"),
    )
    implied = (
        rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
        .join(parts, ["token", "verdict"])
        .where("size(part) < size(tokens) and least >= confidence and size(array_except(part, tokens)) = 0")
        .select("tokens", "verdict")
        .distinct()
    )
    return rules.join(implied, ["tokens", "verdict"], "left_anti")


def judge_addresses(pages: DataFrame, rules: Sequence[AddressRule], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``confidence`` for each page.

    ``rule`` is the longest given rule that fits, which also decides the verdict.
    The pages so judged are the labels from which association rules between
    address tokens and verdicts are mined; these judge the pages that no given
    rule fits. Among several the most certain one counts, then the best
    supported, then block. Where none applies the verdict is ``otherwise``
    with confidence 0. A null address has an empty host and path.

    Mined rules are found by an inverted index: each is listed under its
    least common token, and only pages with that token are compared with it.
    Distinct token combinations are judged once, however many pages share them.
    """
    host, path = address_parts("url")
    judged = pages.select(F.col("page_id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumns(
        {"given": longest_rule(rules, F.col("host"), F.col("path")), "tokens": F.array_sort(address_tokens(F.col("host"), F.col("path")))}
    )
    judged = stored(judged, "addresses")
    mined = mine_rules(judged.where("given is not null").select("tokens", F.col("given.verdict").alias("verdict")))

    combinations = judged.where("given is null").select("tokens").distinct()
    common = judged.select(F.explode("tokens").alias("token")).groupBy("token").count()
    index = (
        mined.select("*", F.explode("tokens").alias("token"))
        .join(common, "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
        .withColumnRenamed("tokens", "needed")
    )
    best = (
        combinations.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where("size(array_except(needed, tokens)) = 0")
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
    )
    return judged.join(best, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "best.verdict", F.lit(otherwise)).alias("verdict"),
        F.when(F.col("given").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))).alias("confidence"),
    )
