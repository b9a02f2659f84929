"""All credentials here are made up for the test."""

import random
import re
import time

from strata.llm import secrets


def test_every_rule_matches_like_its_regex():
    rules = tuple(secrets.SecretRule(r.kind, r.pattern, r.least) for r in secrets.RULES)
    scanner = secrets._scanner(rules)()
    pieces = [
        "token", "PASSWD", "apikey", "=", "==", ":", "  ", "'", "abcdef012345", "0123456789abcdef", "AKIA", "ABCDEFGHIJKLMN", "ghp_", "xoxb-",
        "AIza", "Ab1" * 12, "-----BEGIN ", "RSA ", "PRIVATE KEY", " BLOCK", "-----", "é", "\n",
    ]
    rng = random.Random(8)
    for _ in range(5000):
        data = "".join(rng.choice(pieces) for _ in range(rng.randrange(14))).encode()
        want = sorted(
            (m.start(), k, m.end()) for k, r in enumerate(rules) for m in re.finditer(r.pattern, data) if len(m[m.re.groups]) >= r.least
        )
        assert scanner.spans(data) == [(a, b, rules[k].kind) for a, k, b in want]


def test_long_runs_take_linear_time():
    scan = secrets._scanner(secrets.RULES)().spans
    began = time.monotonic()
    assert scan(b"0123456789abcdef" * 60_000) == [(0, 960_000, "hex")]
    assert scan(b"token" + b" " * 500_000 + b"= 0123456789ab") == [(0, 500_019, "assign")]
    assert len(scan(b"0123456789abcde " * 30_000 + b"token=0123456789ab")) == 1
    assert time.monotonic() - began < 20


def test_no_rules_find_nothing():
    assert secrets._scanner(())().spans(b"token=0123456789abcdef") == []
