"""Rearranged texts against plain slicing, and back again. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from strata.llm.fill_middle import MiddleRule, SkipList, fill_middle, restored, unit_widths

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n string, form string, output string, draw0 string"
TEXTS = [None, "", " ", " \n\t", "word", " two  words ", "é ü　ñ 😀 x", "has <P> mark", "<S>", "ends with <", "< S> < M> a b <", "a\x00b c"]


def expected(i, text, rule):
    text = text or ""
    units = UNIT.findall(text)
    drawn = hashlib.sha256(f"{rule.seed}:{'' if i is None else i}".encode()).hexdigest()
    cut, other, change, order = (int(drawn[k : k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((cut % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or change % 100 >= rule.changed:
        return i, len(units), "plain", None, None, text, text
    if order % 100 < rule.suffix_first:
        return i, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return i, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


@pytest.mark.parametrize("rule", [MiddleRule(), MiddleRule(seed=7, changed=100, suffix_first=50), MiddleRule(changed=0)])
def test_forms_as_with_slices(spark, rule):
    rng = random.Random(3)
    long = "".join(rng.choice(["é", "word", " ", "\n", "  ", "😀"]) for _ in range(200_000))
    rows = [(i, t) for i, t in enumerate(TEXTS * 8)] + [(i, long) for i in range(200, 206)] + [(3, "same id"), (3, "same id"), (None, "a b c d")]
    docs = spark.createDataFrame([(i, t, "n", "f", "o", "d") for i, t in rows], SCHEMA).repartition(3)
    got = fill_middle(docs, rule).withColumn("back", restored()).collect()
    assert sorted(map(tuple, got), key=str) == sorted((expected(i, t, rule) for i, t in rows), key=str)


def test_no_rows(spark):
    assert fill_middle(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("n", [1, 4, 5, 300, 20_000])
def test_every_rank_is_found(n):
    widths = np.random.default_rng(n).integers(1, 30, n)
    units, before = SkipList(widths), np.concatenate([[0], np.cumsum(widths)])
    for rank in {0, 1, n // 2, n - 1, n, *range(0, n, 97)}:
        assert units.chars_before(rank) == before[rank]


def test_units_of_a_text():
    for text in filter(None, TEXTS):
        assert unit_widths(np.frombuffer(text.encode(), np.uint8)).tolist() == [len(u) for u in UNIT.findall(text)]
