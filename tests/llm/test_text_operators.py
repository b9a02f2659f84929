"""Text operators against brute force. All texts, credentials and pages are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import byte_pairs, language, licenses, secrets
from strata.llm.components import connected_components
from strata.llm.decontaminate import drop_leaking, find_leaks
from strata.llm.language import predict_language
from strata.llm.quality import drop_poor, quality_scores
from strata.llm.shingle_join import ShingleRule, one_per_class, shingle_classes
from strata.llm.site_style import extract_main_text, main_text, read_page
from strata.llm.url_rules import AddressRule, judge_addresses
from strata.llm.vector_links import vector_groups

SCHEMA = "doc_id long, text string, lang string, quality int, n int, score string, shingle string, ids string"
WORDS = [a + b for a in ("ba", "co", "di", "fu", "gé") for b in ("n", "ra", "sta", "l", "mo", "ti", "vu")]


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, repeated rows and ids, nulls, empty, short and long texts, and columns with names used inside."""
    base = _text(1, 120)
    texts = {
        1: base, 2: base, 3: base.replace(" ", "  ").upper(), 4: base + " one more", 5: " ".join(base.split()[8:]),
        6: " ".join(base.split()[16:]) + " x y z", 7: None, 8: "", 9: " \n\t", 10: "two words", 11: "TWO words",
        12: _text(2, 30_000), 13: _text(3, 60), 14: "éé" * 2000,
    }
    rows = [(i, t) for i, t in texts.items()]
    rows += [(13, texts[13]), (13, "same id but another text"), (None, base), (None, "text without an id at all")]
    return spark.createDataFrame([(i, t, "xx", 1, 2, "s", "h", "i") for i, t in rows], SCHEMA).repartition(3).cache()


def _rows(df):
    return [(r[0], r[1]) for r in df.select("doc_id", "text").collect()]


def _key(row):
    return tuple((v is None, v) if v is not None else (True, 0) for v in row)


def _shingles(text, size):
    words = [w for w in re.split(r"[\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _linked_classes(rows, rule):
    """Each row's doc_id, set size and smallest linked doc_id, from all pairs."""
    nodes = {}
    for i, text in rows:
        nodes.setdefault(i, []).append(_shingles(text, rule.size))
    label = {i: i for i in nodes}
    for _ in nodes:
        before = dict(label)
        for a in nodes:
            for b in nodes:
                if any(x and y and 100 * len(x & y) >= rule.percent * len(x | y) for x in nodes[a] for y in nodes[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return sorted((i, len(_shingles(t, rule.size)), label[i]) for i, t in rows)


@pytest.mark.parametrize("rule", [ShingleRule(), ShingleRule(size=5, percent=80), ShingleRule(block=2)])
def test_shingle_classes(docs, rule):
    got = shingle_classes(docs, rule).where("doc_id is not null").collect()
    assert sorted(map(tuple, got)) == _linked_classes(_rows(docs.where("doc_id is not null")), rule)


def test_shingle_classes_around_a_document_with_an_excerpt(spark):
    """Variants of document 2 are like it, but not like each other; most rare shingles of 2 are in its excerpt."""
    whole = [f"w{i}" for i in range(1003)]
    rows = [(1, " ".join(whole[:620])), (2, " ".join(whole))]
    rows += [(i, " ".join([*whole[:300], *(f"v{i}x{k}" for k in range(57)), *whole[357:]])) for i in range(3, 15)]
    rule = ShingleRule(block=5)
    want = _linked_classes(rows, rule)
    assert [label for _, _, label in want] == [1] + [2] * 13
    assert sorted(map(tuple, shingle_classes(spark.createDataFrame(rows, "doc_id long, text string"), rule).collect())) == want


def test_one_per_class(docs):
    kept = one_per_class(docs)
    assert kept.columns == docs.columns
    ids = [r[0] for r in kept.select("doc_id").collect()]
    assert sorted(i for i in ids if i is not None) == [1, 3, 7, 8, 9, 10, 12, 13, 13, 14]
    assert ids.count(None) == 1


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "x long, y long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_leaks(spark, docs):
    base = _text(1, 120).split()
    items = [(1, " ".join(base[20:45])), (2, " ".join(base[30:60]) + " and a tail"), (3, "a b"), (4, None), (5, _text(9, 30)),
             (6, " ".join(_text(2, 30_000).split()[29_900:29_920])), (7, " ".join(base[:20] + base[60:80]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def cut(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = [
        (d, i, len(cut(item) & cut(text)))
        for d, text in _rows(docs) for i, item in items if cut(item) and len(cut(item) & cut(text)) >= 0.8 * len(cut(item))
    ]
    got = [tuple(r) for r in find_leaks(docs, benchmark).select("doc_id", "item_id", "n_shared").collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key) and {i for _, i, _ in want} == {1, 2, 6, 7}
    clean = drop_leaking(docs, benchmark)
    leaking = [any(len(cut(i) & cut(t)) >= 0.8 * len(cut(i)) for _, i in items if cut(i)) for _, t in _rows(docs)]
    assert clean.columns == docs.columns and clean.count() == docs.count() - sum(leaking)


def test_quality_learns_held_out_labels(spark):
    rows = [(i, _text(i, 80) if i % 3 else _text(i, 80).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    got = {r.doc_id: r.score for r in quality_scores(docs, docs.where("doc_id < 150")).collect()}
    assert len(got) == 302 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.3) == bool(label) for i, _, label in rows if i >= 150)
    assert drop_poor(docs, docs.select("doc_id", "quality")).where("doc_id < 300").count() == 200
    assert {r.score for r in quality_scores(docs, docs.where("quality = 1")).collect()} == {0.5}


def test_secrets_match_plain_regexes():
    rules = [r for r in secrets.RULES if r.kind in ("assign", "access", "hex")]
    scanner = secrets._scanner(tuple(rules))()
    pieces = ["token", "Secret=", "=", ":", " ", '"', "abcdef012345", "0123456789abcdef", "AKIA", "ABCDEFGHIJKLMN", "é", "api_key", "\n"]
    rng = random.Random(4)
    for _ in range(3000):
        data = "".join(rng.choice(pieces) for _ in range(rng.randrange(12))).encode()
        want = sorted(
            (m.start(), k, m.end()) for k, r in enumerate(rules) for m in re.finditer(r.pattern, data) if len(m[m.re.groups]) >= r.least
        )
        assert scanner.spans(data) == [(a, b, rules[k].kind) for a, k, b in want]


def test_secrets_are_located_and_masked(spark):
    text = 'é password = "abcdefabcdef1234" end'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(text[s.start : s.end], s.kind) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: [('password = "abcdefabcdef1234', "assign"), ("abcdefabcdef1234", "hex")], 2: [], 3: []}
    assert dict(secrets.mask_secrets(docs).collect()) == {1: 'é [secret]" end', 2: None, 3: ""}


def test_token_ids_and_round_trip(docs):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = byte_pairs.encoder(ranks, chunk=40, overlap=10)
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choice(["a", "é", " ", "  ", "\n", "'s", "12", "!", "x" * 25, " " * 9]) for _ in range(rng.randrange(100)))
        assert encode(text).tolist() == plain.encode_ordinary(text)
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    want = [(i, np.array(plain.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in _rows(docs)]
    digest = lambda rows: sorted(hashlib.sha256(repr((i, bytes(a), bytes(b))).encode()).digest() for i, a, b in rows)
    assert digest(got) == digest(want)


def test_license_phrases_and_templates(spark):
    text = "MIT License. Licensed under the terms of the GNU General Public License, version 3. (c) CC-BY"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "mit")], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [(p.label, p.start) for p in got[1].phrases] == [("gpl", 8), ("cc-by", 15), ("mit", 0)]
    assert [(n.label, n.start, n.end) for n in got[1].notices] == [("gpl-3.0", 2, 14)]
    assert (got[2].n_words, got[2].phrases, got[3].n_words, got[3].phrases) == (0, [], 1, [])
    automaton = licenses.TokenAutomaton.compile("by <<var 1-2>> for <<optional>>all<<end>> use")
    ends = [automaton.match(np.array(licenses._word_keys(t), dtype=np.uint64), 0) for t in
            ("by me for use", "by us two for all use", "by for use", "by a b c for use", "by me for no use")]
    assert ends == [4, 6, None, None, None]


def test_page_text(spark):
    page = read_page(
        "<title>t</title><nav><li>menu</nav><article><h1>A &amp; B</h1><p><b>one<br>two<p>three&nbsp; four</p><div class='reader comments'>no</div>"
        "<script>'</p>'</script></article><footer>end"
    )
    assert main_text(page) == "A & B\none two\nthree four"
    assert main_text(read_page("<div>plain <i>te</i>xt</div>< 3")) == "plain text\n< 3"
    rows = [(i, f"http://site.org/{i}", f"<section><p>{_text(i, 20)}</p><div>Read this first</div></section>") for i in range(30)]
    rows += [(90, None, None), (91, "no address", "<p>alone</p>")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: _text(i, 20) for i in range(30)}, 90: "", 91: "alone"}


def test_addresses(spark):
    urls = ["http://A.good.org/x/1", "http://b.good.org/x/2", "http://bad.net/y", "http://c.bad.net/y/3", "http://other.com/y", None, "none"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = (AddressRule("allow", "org/x/"), AddressRule("block", "net/"), AddressRule("allow", "org/"))
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_addresses(pages, rules).collect()}
    assert got[0] == ("a.good.org", "org/x/", "allow") and got[2] == ("bad.net", "net/", "block")
    assert got[4] == ("other.com", None, "block")  # learned: addresses with the segment y are blocked
    assert got[5] == got[6] == ("", None, "allow")


def test_vector_groups(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(5, 16))
    rows = [(i, (base[i % 5] + 0.12 * rng.normal(size=16)).tolist()) for i in range(60)]
    rows += [(60, rows[3][1]), (61, None), (62, [0.0] * 16), (63, [float("nan")] * 16), (64, [1.0, None]), (65, []), (66, [1.0])]
    usable = [(i, np.array(v)) for i, v in rows if i <= 60]
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    near = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i in range(61)) >= 0.97 * (near.sum() - 61)
    assert all(got[i].n_links <= near[i].sum() - 1 and near[i, got[i].component_id] | (got[i].component_id < i) | got[i].kept for i in range(61))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(61, 67))


def test_language_network_gradients_and_accuracy(spark):
    net = language.ByteNetwork(["a", "b"], 3, 0)
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}
    data, truth = np.frombuffer(b"abcdbcda", dtype=np.uint8).reshape(4, 2), np.array([0, 1])
    loss = lambda: -np.log(net.label(data)[:, np.arange(2), truth]).mean()
    for name, gradient in net.gradients(data, truth).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = net.weights[name][place]
        sides = []
        for step in (1e-2, -1e-2):
            net.weights[name][place] = before + step
            sides.append(loss())
        net.weights[name][place] = before
        assert (sides[0] - sides[1]) / 2e-2 == pytest.approx(gradient[place], rel=0.05, abs=1e-4)
    vowels = {"x": "aeiou", "y": "äöüß"}
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("bdg" + vowels[name], k=200)), name) for i in range(80) for name in vowels]
    docs = spark.createDataFrame([*rows, (90, None, None), (91, "12 !", None)], "doc_id long, text string, lang string")
    rule = language.LanguageRule(steps=150, batch=64)
    found = {r.doc_id: r.lang_pred for r in predict_language(docs.where("lang = 'x' or lang is null"), docs.where("doc_id < 40"), rule).collect()}
    assert all(found[i] == "x" for i in range(40, 80)) and found[90] == found[91] == "und"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        shingle_classes(docs), one_per_class(docs), find_leaks(docs, items), quality_scores(docs, docs), secrets.find_secrets(docs),
        licenses.find_licenses(docs), extract_main_text(pages), judge_addresses(pages, ()), vector_groups(vectors), predict_language(docs, docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)
