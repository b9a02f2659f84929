"""Fill-in-the-middle form of texts: a passage is cut out and moved behind the rest.

Cuts lie between units (a word with the white space before it), so each needs
the code points in front of a unit of a given rank. A skip list gives them:
its links say how many units and how many code points they pass over, and
each express lane above skips about four links of the lane below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.store import small_batches
from strata.llm.text import SPACED, byte_slices, mix, text_column

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = re.compile("<[PSM]>")
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class MiddleRule:
    """seed: with the doc_id it fixes the cuts and the form of a document.

    changed: percentage of documents to rearrange; the others stay plain.
    suffix_first: percentage of those that start with the suffix (``spm``), not the prefix (``psm``).
    """

    seed: int = 42
    changed: int = 50
    suffix_first: int = 80


def unit_widths(data: np.ndarray) -> np.ndarray:
    """Code points of each unit of a text, given as its UTF-8 bytes.

    A unit is a word with the white space before it, or white space that ends the text.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    word = SPACED.inside[data]
    ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    starts = np.concatenate([[0], ends])
    return np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)


class SkipList:
    """Units of one text, to be found by rank in logarithmic time.

    Each lane holds, per link, the units and the code points it passes over, and
    where its first node stands in the lane below. A node's height follows from a
    hash of its rank, so the list is the same in every run.
    """

    def __init__(self, widths: np.ndarray) -> None:
        ranks, chars = np.arange(len(widths)), widths
        height = mix(ranks.astype(np.uint64) + np.uint64(1))
        self.lanes = [(np.ones(len(widths), dtype=np.int64), chars, ranks)]
        level = 1
        while len(ranks) > 4:
            tall = height[ranks] % np.uint64(4**level) == 0
            tall[0] = True
            below = np.flatnonzero(tall)
            if len(below) == len(ranks):
                break
            units, chars, _ = self.lanes[-1]
            self.lanes.append((np.add.reduceat(units, below), np.add.reduceat(chars, below), below))
            ranks = ranks[below]
            level += 1

    def chars_before(self, rank: int) -> int:
        """Code points in front of the unit with this rank; all of them for a rank past the last unit."""
        passed = chars = at = 0
        for units, widths, below in reversed(self.lanes):
            while at < len(units) and passed + units[at] <= rank:
                passed += int(units[at])
                chars += int(widths[at])
                at += 1
            if passed == rank or at == len(units):
                break
            at = int(below[at])
        return chars


def fill_middle(docs: DataFrame, rule: MiddleRule = MiddleRule()) -> DataFrame:
    """Each document with its middle moved to the end.

    One row per row of ``docs``: ``doc_id``; ``n``, the units of its text; ``form``;
    ``prefix_chars`` and ``middle_chars`` in code points; ``output``. Forms are
    ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` (``<S>`` suffix
    ``<P>`` prefix ``<M>`` middle) and ``plain``, the text as it is, without lengths.

    Null texts count as empty. Empty texts and texts that hold a mark stay plain.
    Equal doc_ids get equal draws, a missing doc_id those of an empty one. Parts can be empty;
    long texts are cut like all others. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def rearranged(text: str, widths: np.ndarray, cut: int, other: int, change: int, order: int) -> tuple:
        n = len(widths)
        if not text or change % 100 >= rule.changed or _MARKS.search(text):
            return n, "plain", None, None, text
        units = SkipList(widths)
        first, last = (units.chars_before(rank) for rank in sorted((cut % (n + 1), other % (n + 1))))
        prefix, middle, suffix = text[:first], text[first:last], text[last:]
        if order % 100 < rule.suffix_first:
            return n, "spm", first, last - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return n, "psm", first, last - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            texts = text_column(batch, "text")
            for at, data, offsets in byte_slices(texts, _BATCH_BYTES):
                part = batch.slice(at, len(offsets) - 1)
                widths = [unit_widths(data[a:b]) for a, b in zip(offsets, offsets[1:])]
                values = [part.column(f"draw{i}").to_pylist() for i in range(4)]
                rows = map(rearranged, texts.slice(at, len(part)).to_pylist(), widths, *values)
                columns = [pa.array(column, type=kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    rows = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *draws)
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )
