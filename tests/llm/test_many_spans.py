"""Many credentials in one text are placed in linear time. All credentials are made up for the test."""

import time

from strata.llm.secrets import code_points_before


def test_code_points_before_any_place():
    text = "é a 😀 b ü" * 50
    data, starts = text.encode(), {len(text[:i].encode()): i for i in range(len(text) + 1)}
    assert code_points_before(data, set(starts)) == starts
    assert code_points_before(b"", set()) == {}


def test_time_grows_with_length():
    def seconds(n):
        data = ("é token=0123456789abcdef " * n).encode()
        start = time.perf_counter()
        code_points_before(data, set(range(3, len(data) - 26, 26)))
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(80_000) < 8 * max(seconds(20_000), 0.02)
