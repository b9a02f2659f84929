"""Byte-level BPE token ids of whole texts, and the texts back from their ids."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import small_batches
from strata.llm.text import byte_slices, text_column

#: The split pattern published with the vocabulary: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_SPACE = regex.compile(r"\s")
_LONG_SPACE = regex.compile(r"(?<!\s)\s{10000,}")
_BATCH_BYTES = 4 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 token and rank per line.

    The vocabulary has a fixed size of about one megabyte; it is read by the
    driver and travels with the tasks.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_points(text: str, chunk: int, overlap: int) -> list[int]:
    """Where a text can be cut so that its pieces encode as the whole does.

    Chunks of ``chunk`` characters, each reading on for ``overlap`` more, are
    divided into pre-tokens independently of each other. A chunk that starts
    inside a pre-token soon falls in step with the one before, and is cut off at
    the first border that both agree on, or where a word ends before white
    space, which is a border from wherever one starts to read. Borders after
    white space are passed over, since the pattern looks ahead past them, and
    so is the end of a chunk's view. A chunk without such a border stays
    joined to the one before. Every chunk is read once.
    """

    def borders(start: int) -> list[int]:
        stop = min(start + chunk + overlap, len(text))
        return [m.end() for m in _PRE_TOKEN.finditer(text, start, stop) if m.end() < stop and not text[m.end() - 1].isspace()]

    cuts, known = [0], set(borders(0))
    for start in range(chunk, len(text), chunk):
        following = borders(start)
        cut = next((b for b in following if b in known or _SPACE.match(text, b)), None)
        if cut is not None:
            cuts.append(cut)
            known = {b for b in following if b >= cut}
    return [*cuts, len(text)]


def encoder(ranks: dict[bytes, int], chunk: int = 1 << 12, overlap: int = 1 << 7) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, without special tokens.

    Very long white space is encoded apart: it is one pre-token, up to its last
    character if a word follows, but too long for the tokenizer's own pattern.
    """
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cache
    def undivided() -> tiktoken.Encoding:
        # Each tokenizer holds the whole vocabulary, and few texts need this one.
        return tiktoken.Encoding("undivided", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def pieces(text: str) -> Iterator[np.ndarray]:
        cuts = split_points(text, chunk, overlap)
        for start, end in zip(cuts, cuts[1:]):
            yield encoding.encode_to_numpy(text[start:end], disallowed_special=())

    def encode(text: str) -> np.ndarray:
        ids, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids += pieces(text[at : space.start()])
            ids.append(undivided().encode_to_numpy(text[space.start() : end], disallowed_special=()))
            at = end
        ids += pieces(text[at:])
        return np.concatenate(ids)

    return encode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids as packed little-endian unsigned 32-bit integers.

    One row per input row; a null or empty text has no ids. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for batch in batches:
            texts = text_column(batch, "text")
            for at, _, offsets in byte_slices(texts, _BATCH_BYTES):
                part = texts.slice(at, len(offsets) - 1).to_pylist()
                ids = pa.array([encode(text).astype("<u4").tobytes() for text in part], type=pa.binary())
                yield pa.record_batch({"doc_id": batch.column(0).slice(at, len(part)), "ids": ids})

    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids binary"
    )


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the joined bytes of each row's ids (null or no ids: no bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in ranks.items()}.__getitem__
        for batch in batches:
            packed = batch.column(batch.schema.get_field_index("ids"))
            step = max(1, len(batch) * _BATCH_BYTES // max(packed.nbytes, 1))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                decoded = [
                    b"".join(map(token, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in packed.slice(at, step)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, type=pa.binary())], names=[*part.schema.names, "decoded"]
                )

    kept = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(kept).schema.add("decoded", "binary")
    return small_batches(encoded).select(kept).mapInArrow(run, schema)
