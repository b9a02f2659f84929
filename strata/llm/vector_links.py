"""Near-duplicate embeddings: links by cosine similarity and the groups they form."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, smallest_connected
from strata.llm.store import small_batches, stored


@dataclass(frozen=True)
class CosineRule:
    """cosine: least similarity of a link. recall: chance that a pair just as similar is found.

    bucket: mean number of vectors per bucket; it sets the number of hyperplanes
    per table, and recall then sets the number of tables.
    block: a larger bucket is compared in blocks of about this many vectors.
    """

    cosine: float = 0.9
    recall: float = 0.997
    bucket: int = 32
    block: int = 1000
    seed: int = 7

    def shape(self, count: int) -> tuple[int, int]:
        """Tables, and bits per table, for so many vectors."""
        bits = max(6, math.ceil(math.log2(max(count, 1) / self.bucket)))
        together = (1 - math.acos(self.cosine) / math.pi) ** bits
        return math.ceil(math.log(1 - self.recall) / math.log(1 - together)), bits

    def most_parting(self, planes: int) -> int:
        """How many of these hyperplanes part a linked pair at most: six standard deviations above the mean."""
        share = math.acos(self.cosine) / math.pi
        return min(planes, math.ceil(planes * share + 6 * math.sqrt(planes * share * (1 - share))))


def _unit(vector: np.ndarray) -> np.ndarray:
    """Scaled by the largest component first, so that no square overflows or vanishes."""
    x = vector.astype(np.float64)
    x = x / np.abs(x).max()
    return x / np.sqrt(x @ x)


def _hashed(tables: int, bits: int, seed: int) -> Callable:
    """Vectors with a print of their direction, the sides of all hyperplanes they lie on, and their bucket in every table.

    The last three are null for vectors that cannot link.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            prints, signs, buckets = [], [], []
            for vector in batch.column(1):
                usable = vector.is_valid and len(vector.values) and not vector.values.null_count
                x = vector.values.to_numpy() if usable else np.zeros(1)
                if not np.isfinite(x).all() or not x.any():
                    for column in (prints, signs, buckets):
                        column.append(None)
                    continue
                x = _unit(x)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(seed).standard_normal((len(x), tables * bits))
                sides = x @ planes[len(x)] > 0
                prints.append(hashlib.blake2b(x.tobytes(), digest_size=16).digest())
                signs.append(np.packbits(sides).tobytes())
                buckets.append(_buckets(sides[None], tables)[0])
            yield pa.record_batch(
                {
                    "vec_id": batch.column(0),
                    "embedding": batch.column(1),
                    "print": pa.array(prints, type=pa.binary()),
                    "signs": pa.array(signs, type=pa.binary()),
                    "buckets": pa.array(buckets, type=pa.list_(pa.int32())),
                }
            )

    return run


def _buckets(sides: np.ndarray, tables: int) -> np.ndarray:
    """Bucket in every table (columns) of each vector (rows)."""
    sides = sides.reshape(len(sides), tables, -1)
    return (sides @ (1 << np.arange(sides.shape[2]))).astype(np.int32)


class _Group:
    """Vectors that share a table and a range of its buckets, sorted by bucket.

    A pair counts in the first table where it meets, and nowhere else. In a
    group of two parts only pairs across them count.
    """

    def __init__(self, rows: pa.Table, tables: int, bits: int) -> None:
        self.table = rows["table"][0].as_py()
        self.crossed = rows["left"][0].as_py() != rows["right"][0].as_py()
        self.rows = rows.sort_by([("bucket", "ascending"), ("print", "ascending")])
        packed = np.frombuffer(b"".join(self.rows["signs"].to_pylist()), dtype=np.uint8)
        self.sides = np.unpackbits(packed.reshape(len(rows), -1), axis=1, count=tables * bits)
        self.codes = _buckets(self.sides, tables)
        self.part = self.rows["part"].to_numpy()

    def buckets(self) -> Iterator[np.ndarray]:
        """Row numbers of each bucket with two vectors or more."""
        bucket = self.rows["bucket"].to_numpy()
        borders = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        return (np.arange(a, b) for a, b in zip(borders, borders[1:]) if b - a > 1)

    def pairs(self, rows: np.ndarray, close: Callable[[slice], np.ndarray]) -> np.ndarray:
        """Which of these rows pair up; close: for a slice of them, whether each is close to each of all."""
        codes, part = self.codes[rows], self.part[rows]
        near = np.zeros((len(rows), len(rows)), dtype=bool)
        for at in range(0, len(rows), 256):
            some = slice(at, at + 256)
            near[some] = close(some)
            if self.crossed:
                near[some] &= part[some, None] != part
            if near[some].any():
                for earlier in range(self.table):
                    near[some] &= codes[some, earlier, None] != codes[:, earlier]
        np.fill_diagonal(near, False)
        return near


_PLACE = ["print", "table", "bucket", "part", "cell", "left", "right"]
_PLACE_TYPES = "print binary, table int, bucket int, part int, cell int, left int, right int"


def _hopeful(tables: int, bits: int, most: int) -> Callable:
    """Vectors of one group with a partner in their bucket from which at most so many hyperplanes part them."""

    def run(rows: pa.Table) -> pa.Table:
        group = _Group(rows, tables, bits)
        found = [np.zeros(0, dtype=np.int64)]
        for bucket in group.buckets():
            sides = group.sides[bucket].astype(np.float32) * 2 - 1
            near = group.pairs(bucket, lambda some: sides[some] @ sides.T >= tables * bits - 2 * most)
            found.append(bucket[near.any(axis=1)])
        return group.rows.select(_PLACE).take(pa.array(np.concatenate(found)))

    return run


def _compared(tables: int, bits: int, cosine: float) -> Callable:
    """Links within the buckets of one group: their number per vector, and a forest that spans them."""

    def run(rows: pa.Table) -> pa.Table:
        group = _Group(rows, tables, bits)
        ids, weight = group.rows["vec_id"].to_numpy(), group.rows["weight"].to_numpy()
        vectors = group.rows["embedding"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        out = []
        for bucket in group.buckets():
            for length in np.unique(lengths[bucket]):
                alike = bucket[lengths[bucket] == length]
                x = vectors.take(pa.array(alike)).flatten().to_numpy().reshape(-1, length).astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                near = group.pairs(alike, lambda some: x[some] @ x.T >= cosine)
                linked = np.flatnonzero(near.any(axis=1))
                if len(linked):
                    near, alike = near[np.ix_(linked, linked)], alike[linked]
                    out.append((ids[alike], near @ weight[alike], ids[alike][smallest_connected(near)]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("vec_id", "n", "root"), map(pa.array, columns))))

    return run


def vector_groups(vectors: DataFrame, rule: CosineRule = CosineRule()) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two vectors link when their cosine, in double precision, is at least
    ``rule.cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable by links, and ``kept``
    marks the vectors that are their own component's smallest. A vector that is
    null, empty, zero or holds a null or non-finite component links with nothing,
    nor do vectors of different lengths. One row per input row; equal rows count
    as one vector, and rows that share a vec_id share a component. Other
    columns are ignored.

    Random hyperplanes put vectors into buckets, in several tables; only vectors
    of one bucket are compared. Vectors of equal direction are reduced to one
    that carries their number. To every table goes only a vector's side of each
    hyperplane, a few dozen bytes. The vectors themselves follow where these
    sides show a likely partner that no earlier table has. A bucket with many
    vectors is cut into parts, and each pair of parts is a group of its own, so
    no task holds a whole bucket.
    """
    element = vectors.schema["embedding"].dataType.elementType.simpleString()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    tables, bits = rule.shape(rows.count())
    schema = f"vec_id long, embedding array<{element}>, print binary, signs binary, buckets array<int>"
    hashed = stored(small_batches(rows).mapInArrow(_hashed(tables, bits, rule.seed), schema), "hashed-vectors")

    usable = hashed.where("print is not null and vec_id is not null")
    equal = usable.select("print", "vec_id").distinct()
    equal = stored(equal.groupBy("print").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")), "equal-vectors")
    # Equal prints mean equal sides, so any row of a print stands for all.
    spread = usable.select("print", "signs", "buckets").dropDuplicates(["print"]).select(
        "print", "signs", F.posexplode("buckets").alias("table", "bucket")
    )
    large = (
        spread.groupBy("table", "bucket")
        .count()
        .where(F.col("count") > rule.block)
        .select("table", "bucket", F.ceil(F.col("count") / rule.block).cast("int").alias("parts"))
    )
    spread = (
        spread.join(large, ["table", "bucket"], "left")
        .withColumn("part", F.coalesce(F.expr("pmod(xxhash64(print), parts)").cast("int"), F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts") - 1, F.lit(0)))))
        .withColumns({"left": F.least("part", "other"), "right": F.greatest("part", "other")})
        # Small neighbouring buckets share a group; a large one stands alone.
        .withColumn("cell", F.when(F.col("parts").isNull(), F.shiftright("bucket", 6)).otherwise(-1 - F.col("bucket")))
        .drop("parts", "other")
    )
    group = ["table", "cell", "left", "right"]
    hopeful = spread.groupBy(*group).applyInArrow(_hopeful(tables, bits, rule.most_parting(tables * bits)), _PLACE_TYPES)
    hopeful = stored(hopeful, "likely-links")
    needed = (
        usable.drop("buckets")
        .join(hopeful.select("print").distinct(), "print", "left_semi")
        .join(equal, ["print", "vec_id"])
        .dropDuplicates(["print"])
    )
    found = hopeful.join(needed, "print").groupBy(*group).applyInArrow(
        _compared(tables, bits, rule.cosine), "vec_id long, n long, root long"
    )
    found = stored(found, "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    classes = connected_components(found.select("vec_id", "root"))
    joined = (
        equal.join(counts, "vec_id", "left")
        .join(classes.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "print",
            (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return (
        hashed.select("vec_id", "print")
        .join(joined, "print", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
        )
    )
