"""Benchmark items of few words are found in long documents, each as often as it is there."""

import random

import numpy as np
import pyarrow as pa

from strata.llm.decontaminate import LeakRule, _Items, _search


def test_short_items_match_brute_force():
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(n)) for n in (4000, 0, 3, 900, 2500, 1, 5)] + [None]
    items = [None, "", "nowhere at all", "w1", "w1 w1"]
    for _ in range(400):
        words = rng.choice([t for t in texts if t]).split()
        at, n = rng.randrange(len(words)), rng.randrange(1, 26)
        part = words[at : at + n]
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = "changed"
        items.append(" ".join(part))

    def cut(text, size):
        words = (text or "").split()
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    want = []
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            size = min(5, len((item or "").split()))
            own = cut(item, size) if size else set()
            if own and len(own & cut(text, size)) >= 0.8 * len(own):
                want.append((t, i, len(own & cut(text, size)), len(own)))
    table = pa.table({"item_id": np.arange(len(items)), "text": pa.array(items, type=pa.string())})
    batch = pa.record_batch({"text": pa.array(texts, type=pa.string())})
    assert sorted(_search(_Items(table, LeakRule()), LeakRule())(batch)) == sorted(want)
