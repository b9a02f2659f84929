"""Benchmark items that occur inside documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import small_batches
from strata.llm.text import FOLDED, WordRule, byte_slices, find_words, mix, shingle_keys, text_column


@dataclass(frozen=True)
class LeakRule:
    """size: words in a shingle; containment: least share of an item's shingles that the document holds.

    An item with fewer words than ``size`` has its whole word sequence as its one shingle.
    hashes: MinHash functions tried per window; block: shingles in the smallest
    window step, up to which an item is looked up by its shingles instead; item_bytes: most benchmark text compared in one pass over the documents.
    """

    size: int = 5
    containment: float = 0.8
    words: WordRule = FOLDED
    hashes: int = 48
    block: int = 16
    item_bytes: int = 16 << 20


class _ShortItems:
    """Items of few shingles, all of ``size`` words, by the shingles of which a document must hold one.

    A document that holds enough of an item's n shingles misses at most n - enough
    of them, so one of any n - enough + 1 is there. The rarest among the items are taken.
    """

    def __init__(self, size: int, members: list[int], sets: list[np.ndarray], containment: float) -> None:
        self.size = size
        kinds, place, times = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True, return_counts=True)
        keys, items, at = [], [], 0
        for m in members:
            n = len(sets[m])
            own = place[at : at + n]
            rare = own[np.argsort(times[own], kind="stable")][: n - int(np.ceil(containment * n)) + 1]
            keys.append(kinds[rare])
            items += [m] * len(rare)
            at += n
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], np.array(items)[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def candidates(self, shingles: np.ndarray, first: np.ndarray, last: np.ndarray) -> set[tuple[int, int]]:
        """Text and item, for texts with the shingles first[i] to last[i]."""
        at = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        text = np.searchsorted(first, at, side="right") - 1
        inside = at < last[text]
        at, text = at[inside], text[inside]
        low = np.searchsorted(self.keys, shingles[at])
        times = np.searchsorted(self.keys, shingles[at], side="right") - low
        item = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return set(zip(np.repeat(text, times).tolist(), self.items[item].tolist()))


class _Items:
    """Shingles of the items and, per size class and hash function, the MinHash values of longer ones."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        texts = items["text"].combine_chunks()
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        ids = items["item_id"].to_pylist()
        self.factors = mix(np.arange(1, rule.hashes + 1, dtype=np.uint64)) | np.uint64(1)
        self.ids: list[int | None] = []
        self.sets: list[np.ndarray] = []
        self.words: list[int] = []
        sizes: dict[int, list[int]] = {}
        short: dict[int, list[int]] = {}
        for at, data, offsets in byte_slices(texts):
            words = find_words(data, offsets, rule.words)
            for i in range(len(offsets) - 1):
                keys = words.keys[words.bounds[i] : words.bounds[i + 1]]
                if len(keys):
                    size = min(rule.size, len(keys))
                    own = np.unique(shingle_keys(keys, size))
                    if len(own) <= rule.block:
                        short.setdefault(size, []).append(len(self.ids))
                    else:
                        steps = 1 << int(np.ceil(np.log2(len(own) / rule.block)))
                        sizes.setdefault(steps, []).append(len(self.ids))
                    self.words.append(size)
                    self.ids.append(ids[at + i])
                    self.sets.append(own)
        self.short = [_ShortItems(size, members, self.sets, rule.containment) for size, members in sorted(short.items())]
        #: (blocks that an item of the class can span, its items, their values by hash function)
        self.classes = []
        for steps, members in sorted(sizes.items()):
            values = np.array([[(self.sets[m] * f).min() for m in members] for f in self.factors])
            self.classes.append((steps, np.array(members), values))


def _window_minima(least: np.ndarray, steps: int) -> np.ndarray:
    """Minima of each run of steps + 1 blocks (fewer at the end); steps is a power of two."""
    run, length = least.copy(), 1
    while length < steps:
        run[:-length] = np.minimum(run[:-length], run[length:].copy())
        length *= 2
    run[:-length] = np.minimum(run[:-length], least[length:])
    return run


def _search(items: _Items, rule: LeakRule) -> Callable:
    lookup = []
    for steps, members, values in items.classes:
        maybe = np.zeros((len(values), 1 << 16), dtype=bool)
        for row, own in zip(maybe, values):
            row[mix(own) >> np.uint64(48)] = True
        lookup.append((steps, members, values, maybe))

    def candidates(shingles: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        found = set()
        for k, factor in enumerate(items.factors):
            least = np.minimum.reduceat(shingles * factor, starts)
            for steps, members, values, maybe in lookup:
                windows = _window_minima(least, steps)
                for at in np.flatnonzero(maybe[k][mix(windows) >> np.uint64(48)]):
                    for item in members[values[k] == windows[at]]:
                        # The minimum may lie in the next text's blocks, which also belong to this window.
                        for text in {owner[at], owner[min(at + steps, len(owner) - 1)]}:
                            found.add((int(text), int(item)))
        return found

    def leaks(batch: pa.RecordBatch) -> Iterator[tuple[int, int | None, int, int]]:
        """Row in the batch, item id, shared shingles and the item's shingles."""
        for at, data, offsets in byte_slices(text_column(batch, "text")):
            words = find_words(data, offsets, rule.words)
            first = words.bounds[:-1]
            shingles = {n: shingle_keys(words.keys, n) for n in {rule.size, *(short.size for short in items.short)}}
            last = {n: np.maximum(words.bounds[1:] - n + 1, first) for n in shingles}
            found = set()
            for short in items.short:
                found |= short.candidates(shingles[short.size], first, last[short.size])
            blocks = -(-(last[rule.size] - first) // rule.block)
            owner = np.repeat(np.arange(len(first)), blocks)
            if lookup and len(owner):
                starts = first[owner] + rule.block * (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
                found |= candidates(shingles[rule.size], starts, owner)
            for text, item in sorted(found):
                own, n = items.sets[item], items.words[item]
                shared = int(np.isin(own, shingles[n][first[text] : last[n][text]]).sum())
                if shared >= rule.containment * len(own):
                    yield at + text, items.ids[item], shared, len(own)

    return leaks


def _item_parts(benchmark: DataFrame, rule: LeakRule) -> Iterator[_Items]:
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // rule.item_bytes) or 1
    for part in range(parts):
        yield _Items(items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(parts)) == part).toArrow(), rule)


def find_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared``, ``n_item``, ``containment`` of each benchmark item found in a document.

    An item is found when the document holds at least ``rule.containment`` of
    its distinct shingles, in any place. Items of few shingles are looked up by
    these. Candidates for the others come from a MinHash search:
    items are grouped by size, and each group is looked up in windows of the
    document only a little longer than its items, so that a short item stands out
    in a document of any length. Every candidate is then checked exactly.

    An item of a few words is found wherever they stand together, so one-word
    answers are in many documents. Items without words are never found; nor is
    anything in a null or empty text. Repeated rows on either side give repeated results.
    The benchmark is compared in parts of bounded size, each in one pass.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, n_shared long, n_item long"
    found = reduce(DataFrame.union, (small_batches(texts).mapInArrow(_listed(_search(i, rule)), schema) for i in _item_parts(benchmark, rule)))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_item"))


def _listed(leaks: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, *columns = zip(*found) if (found := list(leaks(batch))) else ((), (), (), ())
            ids = batch.column(0).take(pa.array(rows, type=pa.int64()))
            columns = [pa.array(c, type=pa.int64()) for c in columns]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "item_id", "n_shared", "n_item"])

    return run


def drop_leaking(docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """The rows of ``docs``, unchanged, in whose text ``find_leaks`` finds no benchmark item."""

    def without(leaks: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                clean[[row for row, *_ in leaks(batch)]] = False
                yield batch.filter(pa.array(clean))

        return run

    for items in _item_parts(benchmark, rule):
        docs = small_batches(docs).mapInArrow(without(_search(items, rule)), docs.schema)
    return docs
