"""Exact copies against a grouping in Python. All texts are made up for the tests."""

import hashlib
from string import ascii_lowercase, ascii_uppercase

import pytest

from strata.llm.hash_index import IndexRule, exact_copies

SCHEMA = "doc_id long, text string, key string, size string, bucket string"
TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(TO_LOWER), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def found(spark, rows, rule):
    docs = spark.createDataFrame([(i, t, "k", "s", "b") for i, t in rows], SCHEMA).repartition(5)
    return sorted(map(tuple, exact_copies(docs, rule).collect()), key=str)


ODD = [(1, None), (2, ""), (3, "Äpfel UND Birnen"), (4, "Äpfel und birnen"), (5, "äpfel und birnen"), (6, "x" * 300_000)]
ODD += [(7, "X" * 300_000), (8, "one"), (8, "one"), (None, "One"), (None, "no id"), (None, "no id"), (9, " one"), (10, "İ")]
MANY = [(100 + i, "very common line") for i in range(400)] + [(1000 + i, f"text {i % 170}") for i in range(300)]


@pytest.mark.parametrize(
    "rule",
    [
        IndexRule(),
        IndexRule(bucket_keys=5),  # many buckets
        IndexRule(bucket_keys=5, hash_bits=3),  # eight keys: different texts chained under each
        IndexRule(bucket_keys=1, directory_bits=2, broadcast_keys=0),  # full directory, nothing broadcast
    ],
)
def test_groups_as_in_python(spark, rule):
    assert found(spark, ODD + MANY, rule) == expected(ODD + MANY)


def test_no_rows(spark):
    assert found(spark, [], IndexRule()) == []
