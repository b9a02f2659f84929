"""Merkle manifest against trees built in Python. All texts are made up for the tests."""

import hashlib

import pytest

from strata.llm.merkle import check_copies

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, place string, leaf string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of the tree over ``nodes``, and for each node its siblings before and after, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i // 3 * 3
            paths[leaf].append((nodes[first:i], nodes[i + 1 : first + 3]))
            at[leaf] = i // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row_digest(*row[:5]), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for leaves in sources.values():
        leaves.sort(key=lambda leaf: (leaf[1][0] is not None, leaf[1][0] or 0, leaf[0]))
    trees = {name: climb([leaf for leaf, _ in sources[name]]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        for (leaf, row), path in zip(sources[name], trees[name][1]):
            path, node = path + top, row_digest(*row[:4], row[5])
            for before, after in path:
                node = digest("".join(before) + node + "".join(after))
            siblings = digest("".join("".join(before + after) for before, after in path))
            out.append((row[0], leaf, trees[name][0], root, siblings, node, node == root))
    return sorted(out, key=str)


def checked(spark, rows):
    docs = spark.createDataFrame([(*row, "p", "l") for row in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, check_copies(docs).collect()), key=str)


def rows_of(source, n, start=0):
    """Every fifth text arrives without its line break."""
    texts = [f"{source}\ntext {i}" for i in range(start, start + n)]
    return [(start + i, source, "en", len(t), t, t.replace("\n", "") if i % 5 == 0 else t) for i, t in enumerate(texts)]


ODD = [(1, None, None, None, None, None), (2, None, "en", 0, "", None), (3, "", "é", 1, "é", "é"), (None, "b", "en", 1, "x", "x")]
ODD += [(5, "b", "en", 1, "x", "y"), (5, "b", "en", 1, "x", "y"), (5, "b", "en", 1, "z", "z"), (6, "B", "en", 200_000, "long " * 40_000, "long " * 40_000)]


@pytest.mark.parametrize(
    "rows",
    [
        ODD,
        rows_of("only", 1),
        rows_of("a", 3) + rows_of("b", 4, 10) + rows_of("é", 28, 50),
        rows_of("large", 2500) + rows_of("small", 2, 9000) + ODD,  # more than one block of nodes
    ],
)
def test_proofs_as_in_python(spark, rows):
    assert checked(spark, rows) == expected(rows)


def test_no_rows(spark):
    assert checked(spark, []) == []
