"""Merkle manifest of a table of documents: one root digest for all rows, and a proof for each.

The rows of a source are the leaves of a tree in which every run of three
consecutive nodes has one parent; the sources' roots are the leaves of one
more tree, whose root stands for the table. A row is proved by its siblings
on the way up: hashed together with them, level by level, it must give the root.

Trees are climbed in blocks. A block of 3^7 consecutive nodes is dealt to a
task once, which then works out seven levels; only one node per block goes on
to the next shuffle, and the blocks' own proofs come back to their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.store import stored

FANOUT = 3
LEVELS = 7
SPAN = FANOUT**LEVELS
#: What is hashed of a document, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows read alike; ``-`` for null."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``place``, their number from 0 in their ``tree`` by ``order``, and ``n``, the tree's nodes.

    Rows are sorted into files of about equal size, wherever trees begin and end.
    The numbers within a file need no shuffle; where each file starts follows
    from counts per file and tree.
    """
    in_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = stored(in_order.withColumn("at", F.monotonically_increasing_id()), "in_order")
    laid = laid.withColumn("file", F.shiftright("at", 33))
    parts = laid.groupBy("tree", "file").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("file")) - F.col("size")
    parts = parts.select("tree", "file", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return laid.join(parts, ["tree", "file"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "file", "shift")


def _within_blocks(nodes: DataFrame) -> DataFrame:
    """Climb up to seven levels: ``digest`` becomes that of the block, ``path`` holds the siblings met.

    A parent's children are spread over one column per slot. All columns joined
    give the parent's digest; without the node's own they are its siblings.
    """
    above = {f"parent{level}": F.expr(f"place div {FANOUT**level}") for level in range(LEVELS - 1, 0, -1)}
    dealt = nodes.withColumns({"block": F.expr(f"place div {SPAN}"), **above}).repartition("tree", "block")
    keys = ["tree", "block", *above]
    for level in range(LEVELS):
        # Rows are sorted once, by all their ancestors; that order serves every level.
        siblings = Window.partitionBy(*keys[: len(keys) - level])
        own = F.expr(f"place div {FANOUT**level} % {FANOUT}")
        dealt = dealt.withColumns({f"slot{s}": F.max(F.when(own == s, F.col("digest"))).over(siblings) for s in range(FANOUT)})
        slots = [F.coalesce(f"slot{s}", F.lit("")) for s in range(FANOUT)]
        step = F.struct(
            F.concat(*[F.when(own > s, slots[s]).otherwise("") for s in range(FANOUT)]).alias("before"),
            F.concat(*[F.when(own < s, slots[s]).otherwise("") for s in range(FANOUT)]).alias("after"),
        )
        climbs = F.col("n") > FANOUT**level
        dealt = dealt.withColumns(
            {
                "digest": F.when(climbs, F.sha2(F.concat(*slots), 256)).otherwise(F.col("digest")),
                f"step{level}": F.when(climbs, step),
            }
        )
    path = F.array_compact(F.array(*[f"step{level}" for level in range(LEVELS)]))
    return dealt.select(*nodes.columns, "block", path.alias("path"))


def _heads(blocks: DataFrame) -> DataFrame:
    """One node per block, numbered by the blocks' places."""
    first = blocks.where(f"place % {SPAN} = 0")
    return stored(first.select("tree", F.col("block").alias("place"), F.expr(f"(n - 1) div {SPAN} + 1").alias("n"), "digest"), "heads")


def _climbed(nodes: DataFrame) -> DataFrame:
    """``tree`` and ``place`` of all nodes, their whole ``path`` and the ``top`` it leads to."""
    if nodes.where("n > 1").isEmpty():
        return nodes.select("tree", "place", F.expr(_NO_PATH).alias("path"), F.col("digest").alias("top"))
    blocks = _within_blocks(nodes)
    above = _climbed(_heads(blocks)).select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), "top")
    return blocks.join(above, ["tree", "block"]).select("tree", "place", F.concat("path", "rest").alias("path"), "top")


def with_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``source``, ``doc_id``, ``leaf`` and others) with ``subroot``, ``root`` and ``path``.

    Leaves stand in the order of their source (null first), then doc_id. Rows that
    repeat a doc_id stand in the order of their digests. ``path`` holds, from the
    leaf up, the digests ``before`` and ``after`` the node among its siblings.
    """
    # A source's tree is named so that null comes first and differs from every text.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    nodes = leaves.withColumns({"tree": tree, "digest": F.col("leaf")})
    blocks = _within_blocks(_numbered(nodes, "doc_id", "leaf"))
    sources = stored(_climbed(_heads(blocks)), "sources")

    subroots = sources.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("top").alias("digest"))
    ordered = stored(_numbered(subroots, "source_tree"), "subroots")
    roots = ordered.join(_climbed(ordered).select("place", "path", "top"), "place")
    roots = roots.select(F.col("source_tree").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root"))
    above = sources.join(roots, "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "last").alias("rest"), F.col("top").alias("subroot"), "root"
    )
    proved = blocks.join(above, ["tree", "block"])
    return proved.select(*leaves.columns, "subroot", "root", F.concat("path", "rest").alias("path"))


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def check_copies(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check a delivered copy of every document against the manifest of the originals.

    ``docs`` holds the documents as they were sealed and, in the column named by
    ``received``, each text as it arrived. One row per row of ``docs``: ``doc_id``,
    ``leaf``, ``subroot`` of its source, ``root``, ``proof_sha256`` (digest of the
    siblings on its path), ``folded_root`` (where the received text leads with
    these siblings) and ``verified`` (whether that is the root).

    Nulls are values of their own: they differ from empty text. Very long texts
    are only hashed. A table without rows has no root and gives no rows.
    """
    before = [F.col(name) for name in FIELDS]
    after = [F.col(received if name == "text" else name) for name in FIELDS]
    leaves = docs.select("doc_id", "source", row_digest(before).alias("leaf"), row_digest(after).alias("received_leaf"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    checked = with_proofs(stored(leaves, "leaves")).withColumn("folded_root", folded("received_leaf"))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
