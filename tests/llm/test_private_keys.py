"""Private keys are found whole. All keys are made up for the tests: random bytes, not keys of anything."""

import base64
import random

import pytest

from strata.llm import secrets

LINES = [base64.b64encode(random.Random(i).randbytes(48)).decode() for i in range(12)] + ["q83vEg=="]
HEAD, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
SCANNER = secrets._scanner(secrets.RULES)()


def _masked(text):
    data, at, parts = text.encode(), 0, []
    for start, end, _ in SCANNER.spans(data):
        if start >= at:
            parts += [data[at:start], b"*"]
        at = max(at, end)
    return b"".join([*parts, data[at:]]).decode()


@pytest.mark.parametrize("gap", ["\n", "\r\n", "\\n", " ", "\n> ", '" +\n    "'])
@pytest.mark.parametrize("fields", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF"]])
def test_nothing_of_a_key_is_left(gap, fields):
    assert _masked("é before " + gap.join([HEAD, *fields, *LINES, END]) + "\nafter it") == "é before *\nafter it"
    if gap != " ":
        cut = gap.join([HEAD, *fields, *LINES])
        assert _masked(f"before {cut}\nAfter it, more - text") == "before *\nAfter it, more - text"
        assert _masked(f"{cut}\n\n{cut}{gap}{END}.") == "*\n\n*."


def test_text_behind_a_lone_header_stays():
    assert _masked(f"Files begin with {HEAD} and then\nthe key - see below.") == "Files begin with * and then\nthe key - see below."
    block = "\n".join(["-----BEGIN PGP PRIVATE KEY BLOCK-----", "Version: 1", "", *LINES, "=aB3d", "-----END PGP PRIVATE KEY BLOCK-----"])
    assert _masked(f"a {block} b") == "a * b"
