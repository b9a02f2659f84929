"""Standard headers and whole license texts are recognised; altered ones are not."""

import pyarrow as pa
import pytest

from strata.llm import licenses

SCAN = licenses._scan(licenses.PHRASES, licenses.TEMPLATES)


def _labels(text):
    batch = pa.record_batch({"doc_id": pa.array([1]), "text": pa.array([text])})
    return {n["label"] for n in next(SCAN([batch]))["notices"][0].as_py()}


@pytest.mark.parametrize("name, version, label", [("", "3", "gpl-3.0"), ("", "2", "gpl-2.0"), ("Lesser ", "2.1", "lgpl-2.1"), ("Affero ", "3", "agpl-3.0")])
def test_standard_headers(name, version, label):
    assert _labels(
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General Public License "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    ) == {label}


@pytest.mark.parametrize("label", [name for name in licenses.TEMPLATES if name.endswith("-text")])
def test_whole_and_altered_texts(label):
    text = licenses.re.sub(r"<<var \d+-\d+>>", "someone", licenses.TEMPLATES[label]).replace("<<optional>>", "").replace("<<end>>", "")
    words = text.split()
    half = len(words) // 2
    assert label in _labels("Copyright 2020. " + text + " And more.")
    assert label not in _labels(" ".join([*words[:half], "never", *words[half:]]))
    assert label not in _labels(" ".join(words[:half]))


def test_typographic_marks_are_no_wording():
    text = licenses.re.sub(r"<<var \d+-\d+>>", "someone", licenses.TEMPLATES["mit-text"]).replace("<<optional>>", "").replace("<<end>>", "")
    quoted = " ".join(f"\u201c{word}\u201d" if word.lower().startswith("software") else word for word in text.split())
    batch = pa.record_batch({"doc_id": pa.array([1, 2]), "text": pa.array(["é \u2014 one\u2014two " + quoted + " \u2018end\u2019", "\u201c"])})
    found = next(SCAN([batch]))
    (notice,) = [n for n in found["notices"][0].as_py() if n["label"] == "mit-text"]
    # The document's own words: three before the notice (a dash is one) and one after it.
    assert "\u201c" in quoted and found["n_words"].to_pylist()[0] == notice["end"] + 1
    assert notice["start"] == 3 and found["notices"][1].as_py() == []
