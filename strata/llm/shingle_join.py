"""Exact similarity join of documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, smallest_connected
from strata.llm.store import small_batches, stored
from strata.llm.text import SPACED, WordRule, byte_slices, find_words, mix, shingle_keys, text_column
from strata.operators.joins import broadcast_if_bounded

_CLASS_BITS = np.uint64(0xFF << 56)
#: Most shingles, of eight bytes each, that are broadcast.
_MOST_COMMON = 2_000_000
_SECOND_ORDER = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class ShingleRule:
    """size: words in a shingle; percent: least similarity, as a percentage of the union.

    frequent: how many of the most frequent shingles, and words, are told apart from
    the rest when shingles are put in order. block: documents of a large cluster
    compared at once. Both change the work, never the result.
    """

    size: int = 4
    percent: int = 85
    words: WordRule = SPACED
    frequent: int = 500_000
    block: int = 300

    def prefix(self, n: int) -> int:
        """Shingles of a set of n among which, in any order, a similar set has one too.

        Similar sets have at least ceil(percent * n / 100) of the n in common.
        """
        return n - -(-self.percent * n // 100) + 1 if n else 0


class _ShingleOrder:
    """A global order of shingles, rare ones first, written into their keys.

    The top byte of an ordered key is a rank of frequency, the rest the
    shingle's hash; equal shingles get equal keys. Shingles met often rank last,
    by their count. The others rank by how common their words are, which tells
    chance repetitions from wording that only copies share. Ranks are kept in
    tables of fixed size, where two keys may meet: that moves a shingle in the
    order, and changes no result.
    """

    SLOTS = np.uint64((1 << 22) - 1)

    def __init__(self, shingles: pa.Table, words: pa.Table) -> None:
        self.shingles = self._ranks(shingles, 192)
        self.words = self._ranks(words, 1)

    def _ranks(self, counts: pa.Table, base: int) -> np.ndarray:
        ranks = np.zeros(int(self.SLOTS) + 1, dtype=np.uint8)
        keys = counts["key"].to_numpy().astype(np.int64).view(np.uint64)
        np.maximum.at(ranks, keys & self.SLOTS, (np.log2(counts["n"].to_numpy().astype(float)) + base).astype(np.uint8))
        return ranks

    def apply(self, shingles: np.ndarray, words: np.ndarray) -> np.ndarray:
        """``shingles`` in order, given the keys of all words that they are made of."""
        ranks, own = self.shingles[shingles & self.SLOTS], self.words[words & self.SLOTS]
        size = len(words) - len(shingles) + 1
        common = sum(own[i : i + len(shingles)].astype(np.uint16) for i in range(size))
        ranks = np.maximum(ranks, np.minimum(common, 191))
        return (shingles >> np.uint64(8)) | (ranks.astype(np.uint64) << np.uint64(56))


def _sets(texts: pa.Array, rule: ShingleRule, order: _ShingleOrder) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, in order; without words, none."""
    for _, data, offsets in byte_slices(texts):
        words = find_words(data, offsets, rule.words)
        shingles = shingle_keys(words.keys, rule.size)
        if len(shingles):
            shingles = order.apply(shingles, words.keys)
        bounds = words.bounds.tolist()
        for first, last in zip(bounds, bounds[1:]):
            if last - first >= rule.size:
                own = np.sort(shingles[first : last - rule.size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif last > first:
                own = words.keys[first:last]
                yield order.apply(shingle_keys(own, len(own)), own)
            else:
                yield np.zeros(0, dtype=np.uint64)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _local_counts(rule: ShingleRule, held: int = 1_000_000) -> Callable:
    """Count words and shingles within runs of about `held` words; those met once are not worth a row."""

    def counted(kind: int, keys: np.ndarray) -> pa.RecordBatch:
        keys.sort()
        same = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
        first = np.flatnonzero(same[1:] & ~same[:-1])
        last = np.flatnonzero(same[:-1] & ~same[1:])
        return pa.record_batch(
            {
                "kind": pa.array(np.full(len(first), kind, dtype=np.int32)),
                "key": pa.array(keys[first].view(np.int64)),
                "n": pa.array(last - first + 1),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in batches:
            for _, data, offsets in byte_slices(text_column(batch, "text")):
                if len(words := find_words(data, offsets, rule.words).keys):
                    parts.append(words)
                if sum(map(len, parts)) >= held:
                    yield counted(1, np.concatenate(parts))
                    yield counted(rule.size, np.concatenate([shingle_keys(p, rule.size) for p in parts]))
                    parts = []
        if parts:
            yield counted(1, np.concatenate(parts))
            yield counted(rule.size, np.concatenate([shingle_keys(p, rule.size) for p in parts]))

    return run


def _shingle_order(texts: DataFrame, rule: ShingleRule) -> _ShingleOrder:
    counts = small_batches(texts).select("text").mapInArrow(_local_counts(rule), "kind int, key long, n long")
    counts = stored(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "frequent")

    def top(kind: int) -> pa.Table:
        return counts.where(F.col("kind") == kind).orderBy(F.desc("n"), "key").limit(rule.frequent).toArrow()

    return _ShingleOrder(top(rule.size), top(1))


def _signatures(rule: ShingleRule, order: _ShingleOrder) -> Callable:
    """Per document: set size, a 128-bit print of the set, and its prefix in the first order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, others, first = [], [], [], []
            for own in _sets(text_column(batch, "text"), rule, order):
                again = mix(own)
                sizes.append(len(own))
                prints.append(int(again.sum()))
                others.append(int((again * again).sum()))
                first.append(own[: rule.prefix(len(own))])
            yield pa.record_batch(
                {
                    "doc_id": batch.column(batch.schema.get_field_index("doc_id")),
                    "n_shingles": pa.array(sizes, type=pa.int64()),
                    "print": pa.array(np.array(prints, dtype=np.uint64).view(np.int64)),
                    "other": pa.array(np.array(others, dtype=np.uint64).view(np.int64)),
                    "first": _lists(first),
                }
            )

    return run


def _second_prefix(own: np.ndarray, rule: ShingleRule) -> np.ndarray:
    """The prefix of a set under another order, which also has rare shingles first."""
    p = rule.prefix(len(own))
    again = (mix(own ^ _SECOND_ORDER) >> np.uint64(8)) | (own & _CLASS_BITS)
    return np.partition(again, p - 1)[:p] if p else again


def _similar(pairs: DataFrame, texts: DataFrame, rule: ShingleRule, order: _ShingleOrder) -> DataFrame:
    """The pairs (a, b) that are similar enough.

    Pairs must pass the second order's filter before their sets are compared.
    """
    pairs = stored(pairs, "candidates")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(_sets(text_column(batch, "text"), rule, order))
            ids = batch.column(batch.schema.get_field_index("doc_id"))
            second = _lists([_second_prefix(s, rule) for s in own])
            yield pa.record_batch({"doc_id": ids, "second": second, "shingles": _lists(own)})

    wanted = texts.join(broadcast_if_bounded(ids), "doc_id", "left_semi")
    own = stored(small_batches(wanted).mapInArrow(sets, "doc_id long, second array<long>, shingles array<long>"), "sets")
    second = own.select("doc_id", "second")
    pairs = (
        pairs.join(second.toDF("a", "second_a"), "a")
        .join(second.toDF("b", "second_b"), "b")
        .where(F.arrays_overlap("second_a", "second_b"))
        .select("a", "b")
    )
    own = own.select("doc_id", "shingles")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(own.toDF("a", "set_a"), "a")
        .join(own.toDF("b", "set_b"), "b")
        .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
        .where(F.expr(f"100L * common >= {rule.percent}L * (sizes - common)"))
        .select("a", "b")
    )


def _hopeful(rule: ShingleRule) -> str:
    """Condition on pairs with set sizes n_a, n_b and a number of common prefix shingles.

    Common shingles outside the prefixes are at most as many as one of the sets
    has there, so the prefixes must make up for what is missing to similarity.
    """
    p = rule.percent
    return (
        f"100L * least(n_a, n_b) >= {p}L * greatest(n_a, n_b) and "
        f"common >= ceil({p}L * (n_a + n_b) / {100 + p}) - ceil({p}L * greatest(n_a, n_b) / 100) + 1"
    )


def _across(members: DataFrame, rule: ShingleRule) -> DataFrame:
    """Hopeful pairs of documents of different classes and clusters, by their common prefix shingles.

    Clusters meet first, so that a shingle all of a cluster has makes no pairs within it.
    """
    sides = members.select("shingle", "cluster").distinct()
    meeting = sides.toDF("shingle", "one").join(sides.toDF("shingle", "two"), "shingle").where("one < two")
    own = members.select("shingle", "cluster", "doc_id", "n", "class")
    return (
        meeting.join(own.toDF("shingle", "one", "a", "n_a", "class_a"), ["shingle", "one"])
        .join(own.toDF("shingle", "two", "b", "n_b", "class_b"), ["shingle", "two"])
        .where("class_a != class_b")
        .where(f"100L * least(n_a, n_b) >= {rule.percent}L * greatest(n_a, n_b)")
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.count("*").alias("common"))
        .where(_hopeful(rule))
        .select("a", "b")
    )


def _within(placed: DataFrame, texts: DataFrame, rule: ShingleRule, order: _ShingleOrder) -> DataFrame:
    """Links within large clusters that are not yet one class, as a forest per pair of blocks.

    Each cluster is cut into blocks; two blocks are compared at once by the
    product of their tables of documents and shingles.
    """
    large = placed.where(F.col("size") > rule.block).withColumn("cluster", F.col("cluster.id"))
    mixed = large.groupBy("cluster").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    large = large.join(mixed.select("cluster"), "cluster", "left_semi").select(
        "doc_id", "cluster", F.ceil(F.col("size") / rule.block).cast("int").alias("parts")
    )
    large = stored(large, "large-clusters")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _lists(list(_sets(text_column(batch, "text"), rule, order)))
            yield pa.record_batch([*batch.columns[:1], *batch.columns[2:], own], names=["doc_id", "cluster", "parts", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.select(["doc_id", "shingles"]).combine_chunks()
        ids, lists = group["doc_id"].to_numpy(), group["shingles"].chunk(0)
        offsets = lists.offsets.to_numpy()
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, column, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        column, owner = column[times[column] > 1], owner[times[column] > 1]
        common = np.zeros((len(ids), len(ids)), dtype=np.float32)
        by_column = np.argsort(column, kind="stable")
        column, owner = column[by_column], owner[by_column]
        starts = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))[::4096] if len(column) else []
        for first, last in zip(starts, [*starts[1:], len(column)]):
            _, place = np.unique(column[first:last], return_inverse=True)
            held = np.zeros((len(ids), 4096), dtype=np.float32)
            held[owner[first:last], place] = 1
            common += held @ held.T
        union = sizes[:, None] + sizes - common
        near = 100 * common.astype(np.int64) >= rule.percent * union.astype(np.int64)
        roots = smallest_connected(near)
        linked = roots != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[roots[linked]]), "b": pa.array(ids[linked])})

    own = texts.join(broadcast_if_bounded(large), "doc_id").select("doc_id", "text", "cluster", "parts")
    own = small_batches(own).mapInArrow(sets, "doc_id long, cluster long, parts int, shingles array<long>")
    spread = (
        own.withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("doc_id", "cluster", "shingles", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"))
    )
    return spread.groupBy("cluster", "left", "right").applyInArrow(compare, "a long, b long")


def shingle_classes(docs: DataFrame, rule: ShingleRule = ShingleRule()) -> DataFrame:
    """Classes of documents joined by links of shingle similarity.

    A document's set holds its distinct shingles of ``rule.size`` words; a
    shorter text has its whole word sequence as the one shingle; a text that is
    null or without words has none and links with nothing. Two documents link
    when their common shingles are at least ``rule.percent`` per cent of the
    union, compared in whole numbers. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.
    Rows that share a doc_id count as one document; a row without a doc_id gets
    the class of equal texts, or null. Other columns are ignored.

    Equal sets are first reduced to one. The others become candidates only if
    they share prefix shingles under two global orders, both with the rarest
    shingles first, so a passage common to many documents leads to no pairs.
    Pairs are formed in two steps that together miss none: each document with
    the one that most of its prefix shingles lead to, then, among those still in
    different classes, all that share enough of them. A group of many near copies is thus
    joined by few pairs.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = _shingle_order(texts, rule)
    schema = "doc_id long, n_shingles long, print long, other long, first array<long>"
    signatures = stored(small_batches(texts).mapInArrow(_signatures(rule, order), schema), "signatures")
    key = ["n_shingles", "print", "other"]
    equal = signatures.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("least"))
    equal = stored(equal, "equal-sets")
    copies = signatures.select("doc_id", *key).join(equal, key).where("doc_id > least").select("doc_id").distinct()

    # Shingles in the prefix of one document only are dropped early; those are nearly all.
    chosen = signatures.where("doc_id is not null").join(broadcast_if_bounded(copies), "doc_id", "left_anti")
    postings = chosen.select("doc_id", F.explode("first").alias("shingle"))
    common = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    common = broadcast_if_bounded(stored(common, "common-shingles"), _MOST_COMMON)
    shared = stored(postings.join(common, "shingle", "left_semi"), "postings")
    shared = shared.join(chosen.select("doc_id", F.col("n_shingles").alias("n")), "doc_id")

    pivots = (
        shared.join(shared.groupBy("shingle").agg(F.min(F.struct(F.col("doc_id").alias("a"), F.col("n").alias("n_a"))).alias("low")), "shingle")
        .groupBy("low.a", "low.n_a", F.col("doc_id").alias("b"), F.col("n").alias("n_b"))
        .agg(F.count("*").alias("common"))
        .groupBy("b", "n_b")
        .agg(F.max_by(F.struct("a", "n_a", "common"), F.struct("common", "a")).alias("top"))
        .select("top.*", "b", "n_b")
    )
    pivots = stored(pivots, "pivots")
    links = stored(_similar(pivots.where("a < b").where(_hopeful(rule)).select("a", "b"), texts, rule, order), "links")

    found = connected_components(links).withColumnRenamed("node", "b")
    sizes = pivots.groupBy("a").agg(F.count("*").alias("size"))
    placed = (
        pivots.join(found, "b", "left")
        .join(sizes, "a")
        .select(
            F.col("b").alias("doc_id"),
            F.coalesce("component", "b").alias("class"),
            # A single document may be the pivot of a large cluster, whose key must differ from its own.
            F.struct(
                (F.col("size") > rule.block).alias("large"),
                F.when(F.col("size") > rule.block, F.col("a")).otherwise(F.col("b")).alias("id"),
            ).alias("cluster"),
            "size",
        )
    )
    placed = stored(placed, "placed")
    near = stored(_across(shared.join(placed, "doc_id"), rule), "near")
    links = links.union(_similar(near, texts, rule, order)).union(_within(placed, texts, rule, order))

    classes = connected_components(links).select(F.col("node").alias("least"), "component")
    equal = equal.join(classes, "least", "left").select(*key, F.coalesce("component", "least").alias("component_id"))
    return (
        signatures.select("doc_id", *key)
        .join(equal, key, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def one_per_class(docs: DataFrame, rule: ShingleRule = ShingleRule()) -> DataFrame:
    """The rows of ``docs``, unchanged, that stand for their class: those with its smallest doc_id.

    Of repeated rows (equal doc_id and text) one stays. A row without a doc_id
    stays only if no row of its class has one. Texts without words all stay,
    save for repeated rows.
    """
    key = "doc_key"
    while key in docs.columns:
        key += "_"
    # Rows without an id get one from their text, above all real ones.
    own = F.xxhash64("text").bitwiseAND(F.lit((1 << 61) - 1)) + F.lit(1 << 62)
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), own))
    classes = stored(shingle_classes(keyed.select(F.col(key).alias("doc_id"), "text"), rule), "classes")
    others = classes.where("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct()
    repeated = classes.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(key))
    kept = keyed.join(broadcast_if_bounded(others), key, "left_anti")
    repeated = broadcast_if_bounded(repeated)
    once = kept.join(repeated, key, "left_anti")
    again = kept.join(repeated, key, "left_semi").dropDuplicates([key, "text"])
    return once.union(again.select(once.columns)).select(*docs.columns)
