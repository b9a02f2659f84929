import numpy as np

from strata.llm.vector_links import CosineRule, vector_groups


def _clusters(seed: int, sizes: list[int], noise: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.normal(size=32) + noise * rng.normal(size=(n, 32)) for n in sizes])


def test_links_equal_those_of_all_pairs(spark):
    """Clusters both smaller and larger than a block, vectors without a partner, and other columns of like names."""
    x = _clusters(3, [300, 40, 7, 2, *[1] * 200], 0.2)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist(), "a", 1, 2) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, print string, weight int, `table` int")
    got = {r.vec_id: r for r in vector_groups(vectors, CosineRule(block=50)).collect()}
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.99 * near.sum() > 0
    assert [got[i].component_id for i in range(349)] == [0] * 300 + [300] * 40 + [340] * 7 + [347] * 2
    assert all(got[i].kept for i in range(349, len(x)))


def test_likely_pairs_keep_the_links():
    """Few linked pairs lie on different sides of more hyperplanes than allowed."""
    rng = np.random.default_rng(5)
    rule = CosineRule()
    tables, bits = rule.shape(50_000)
    a = rng.normal(size=(400, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    planes = rng.normal(size=(32, tables * bits))
    parted = ((a @ planes > 0) != (b @ planes > 0)).sum(axis=1)
    assert parted.max() <= rule.most_parting(tables * bits) < tables * bits / 2.5
