"""Chunked encoding against the tokenizer's own, for texts made up to be hard to divide."""

import os
import random

import numpy as np
import pytest
import tiktoken

from strata.llm.byte_pairs import SPLIT_PATTERN, encode_texts, decode_ids, encoder, read_ranks, split_points

PARTS = ["word", "Wörter", " ", "  ", "\n", "\n\n ", "\t", "don't", "'ll", "'", "12345", "…", "!!", "日本語", "é", "\x1c", "\x00", " ", "😀", "x" * 70, " " * 50, "!" * 60]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("chunk,overlap", [(1, 1), (7, 3), (64, 16), (1 << 12, 1 << 7)])
def test_any_chunks_give_the_ids_of_the_whole(ranks, chunk, overlap):
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode, rng = encoder(ranks, chunk, overlap), random.Random(chunk)
    for length in [0, 1, 2, 5, 20, 100, 100, 100, 2000]:
        text = "".join(rng.choice(PARTS) for _ in range(length))
        assert encode(text).tolist() == whole.encode_ordinary(text)


def test_chunks_are_cut_off_soon():
    text = "some ordinary words, and more of them. " * 1000
    cuts = split_points(text, 4096, 128)
    assert max(b - a for a, b in zip(cuts, cuts[1:])) < 4096 + 128


@pytest.mark.parametrize("text", [" " * 3_000_000, "\n" * 1_000_000 + "end", "a" + " " * 1_000_000 + "b c", "a" * 3_000_000, "!" * 1_000_000 + "a" * 1_000_000])
def test_endless_tokens_survive_the_round_trip(spark, ranks, text):
    got = decode_ids(encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks), ranks).first()
    assert bytes(got.decoded).decode() == text
    assert len(np.frombuffer(got.ids, "<u4")) > len(text) / 100


def test_long_white_space_keeps_its_borders(ranks):
    # Short enough for the tokenizer's own pattern, long enough to be encoded apart.
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = encoder(ranks)
    for text in (" " * 20_000, "a" + " " * 20_000 + "b", "\n" * 20_000 + "b", "a " + "\t" * 20_000 + "\n'll", " " * 10_000 + " x"):
        assert encode(text).tolist() == whole.encode_ordinary(text)
