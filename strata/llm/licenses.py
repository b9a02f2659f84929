"""License names and notices in texts, by phrases and by templates with optional and replaceable wording."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import small_batches
from strata.llm.text import ALPHANUMERIC, byte_slices, find_words, text_column

#: Names that mark a license wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Every phrase and template holds one of these words.
KEYWORDS = ("license", "reserved", "permission", "redistribution", "cc", "unencumbered")

#: Notices by label. <<optional>> to <<end>> may be missing; <<var 0-3>> stands for any 0 to 3 words.
TEMPLATES = {
    "gpl-3.0": "licensed under the <<optional>>terms of the<<end>> gnu general public license "
    "<<optional>>as published by the free software foundation either<<end>> <<optional>>version<<end>> 3",
    "gpl-2.0": "licensed under the <<optional>>terms of the<<end>> gnu general public license "
    "<<optional>>as published by the free software foundation either<<end>> <<optional>>version<<end>> 2",
    "apache-2.0": "licensed under the apache license version 2 0",
    "mit": "released under the <<optional>>terms of the<<end>> mit license",
    "cc-by-4.0": "licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by 4 0",
    "cc-by-sa-4.0": "licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by sa 4 0",
    "cc-by-nc-4.0": "licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by nc 4 0",
    "all-rights-reserved": "<<optional>>copyright <<var 0-8>><<end>> all rights reserved",
}


#: Standard headers; what follows a slash tells templates of one label apart.
for _name, _version, _label in (
    ("general", "2", "gpl-2.0"),
    ("general", "3", "gpl-3.0"),
    ("lesser general", "2 1", "lgpl-2.1"),
    ("lesser general", "3", "lgpl-3.0"),
    ("affero general", "3", "agpl-3.0"),
):
    TEMPLATES[f"{_label}/header"] = (
        f"redistribute it and or modify it under the terms of the gnu {_name} public license "
        "<<optional>>as published by the free software foundation<<end>> <<optional>>either<<end>> "
        f"version {_version} <<optional>>of the license<<end>> <<optional>>or at your option any later version<<end>>"
    )
TEMPLATES["mpl-2.0"] = "subject to the terms of the mozilla public license <<optional>>v<<end>> <<optional>>version<<end>> 2 0"

_NO_WARRANTY = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <<var 1-12>> be "
    "liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of "
    "or in connection with the software or the use or other dealings in the software"
)
_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met <<var 0-1>> redistributions of source code must retain the above copyright notice this "
    "list of conditions and the following disclaimer <<var 0-1>> redistributions in binary form must reproduce the above "
    "copyright notice this list of conditions and the following disclaimer in the documentation and or other materials "
    "provided with the distribution {}this software is provided by <<var 1-12>> as is and any express or implied warranties "
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed in no event shall <<var 1-12>> be liable for any direct indirect incidental special exemplary or "
    "consequential damages including but not limited to procurement of substitute goods or services loss of use data or "
    "profits or business interruption however caused and on any theory of liability whether in contract strict liability or "
    "tort including negligence or otherwise arising in any way out of the use of this software even if advised of the "
    "possibility of such damage"
)
#: Whole license texts, from their first to their last mandatory word.
TEMPLATES |= {
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without limitation "
    "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice and "
    "this permission notice <<optional>>including the next paragraph<<end>> shall be included in all copies or substantial "
    "portions of the software " + _NO_WARRANTY,
    "isc-text": "permission to use copy modify and <<optional>>or<<end>> distribute this software for any purpose "
    "with or without fee is hereby granted provided that the above copyright notice and this permission notice "
    "appear in all copies the software is provided as is and <<var 1-12>> disclaims all warranties with regard to this "
    "software including all implied warranties of merchantability and fitness in no event shall <<var 1-12>> be liable for "
    "any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or "
    "profits whether in an action of contract negligence or other tortious action arising out of or in connection with the "
    "use or performance of this software",
    "bsd-2-clause-text": _BSD.format(""),
    "bsd-3-clause-text": _BSD.format(
        "<<var 0-1>> neither the name of <<var 1-15>> nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission "
    ),
    "unlicense-text": "this is free and unencumbered software released into the public domain anyone is free to copy modify "
    "publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose "
    "commercial or non commercial and by any means in jurisdictions that recognize copyright laws the author or authors of "
    "this software dedicate any and all copyright interest in the software to the public domain we make this dedication for "
    "the benefit of the public at large and to the detriment of our heirs and successors we intend this dedication to be an "
    "overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law "
    + _NO_WARRANTY,
}
for _label in ("apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "mpl-2.0", "cc0-1.0"):
    TEMPLATES[f"{_label}-text"] = (files(__package__) / "license_texts" / f"{_label}.txt").read_text("utf-8")


def _word_keys(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return find_words(data, np.array([0, len(data)]), ALPHANUMERIC).keys.tolist()


@dataclass
class TokenAutomaton:
    """States with moves on word keys, free moves, and states that take any word."""

    moves: list[dict[int, int]]
    free: list[list[int]]
    any_word: list[int | None]
    needed: frozenset[int]

    @classmethod
    def compile(cls, template: str) -> TokenAutomaton:
        auto = cls([{}], [[]], [None], frozenset())
        at, opened, needed = 0, [], set()
        for markup, low, high, word in re.findall(r"<<(optional|end|var (\d+)-(\d+))>>|([^\s<]+)", template):
            if markup == "optional":
                opened.append(at)
            elif markup == "end":
                begun = opened.pop()
                after = auto._state()
                auto.free[at].append(after)
                auto.free[begun].append(after)
                at = after
            elif markup:
                end = auto._state()
                for i in range(int(high) + 1):
                    if i >= int(low):
                        auto.free[at].append(end)
                    if i < int(high):
                        auto.any_word[at] = after = auto._state()
                        at = after
                at = end
            else:
                for key in _word_keys(word):
                    after = auto._state()
                    auto.moves[at][key] = after
                    at = after
                    if not opened:
                        needed.add(key)
        auto.needed = frozenset(needed)
        return auto

    def _state(self) -> int:
        self.moves.append({})
        self.free.append([])
        self.any_word.append(None)
        return len(self.moves) - 1

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def first_words(self) -> list[int]:
        return [key for s in self._reach({0}) for key in self.moves[s]]

    def match(self, keys: np.ndarray, at: int) -> int | None:
        """End of the longest match that starts at word ``at``; the last state made accepts."""
        states, end, final = self._reach({0}), None, len(self.moves) - 1
        for i in range(at, len(keys)):
            key = int(keys[i])
            ahead = {self.moves[s][key] for s in states if key in self.moves[s]}
            ahead |= {s for s in (self.any_word[s] for s in states) if s is not None}
            states = self._reach(ahead)
            if not states:
                break
            if final in states:
                end = i + 1
        return end


def _plain_marks(data: np.ndarray) -> np.ndarray:
    """The bytes with typographic quotes and dashes (U+2010 to U+201F) as spaces, which part words as their ASCII forms do."""
    at = np.flatnonzero(data[:-2] == 0xE2)
    at = at[(data[at + 1] == 0x80) & (data[at + 2] >= 0x90) & (data[at + 2] <= 0x9F)]
    if not len(at):
        return data
    plain = data.copy()
    for i in range(3):
        plain[at + i] = 0x20
    return plain


def _scan(phrases: dict[str, str], templates: dict[str, str]) -> Callable:
    named = [(label, np.array(_word_keys(phrase), dtype=np.uint64)) for phrase, label in phrases.items()]
    automata = [(label.split("/")[0], TokenAutomaton.compile(template)) for label, template in templates.items()]
    first_words = [np.array(a.first_words(), dtype=np.uint64) for _, a in automata]
    needed = [np.array(sorted(a.needed), dtype=np.uint64) for _, a in automata]

    def phrase_places(keys: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(keys == phrase[-1]) - len(phrase) + 1
        at = at[at >= 0]
        for i, key in enumerate(phrase[:-1]):
            at = at[keys[at + i] == key]
        return at

    def notices(keys: np.ndarray) -> Iterator[tuple[str, int, int]]:
        for (label, automaton), firsts, all_of in zip(automata, first_words, needed):
            if len(all_of) <= len(keys) and np.isin(all_of, keys).all():
                last = 0
                for at in np.flatnonzero(np.isin(keys, firsts)):
                    if at >= last and (end := automaton.match(keys, int(at))):
                        yield label, int(at), end
                        last = end

    # Every phrase and template has one of these words; texts without them are passed over.
    keywords = np.array(_word_keys(" ".join(KEYWORDS)), dtype=np.uint64)
    known = [{int(k) for k in phrase} for _, phrase in named] + [set(a.needed) for _, a in automata]
    if not all(words & set(keywords.tolist()) for words in known):
        raise ValueError(f"each template needs one of these words outside its optional parts: {KEYWORDS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, matched = [], [], []
            for at, data, offsets in byte_slices(text_column(batch, "text")):
                words = find_words(data, offsets, ALPHANUMERIC)
                plain = _plain_marks(data)
                wording = words if plain is data else find_words(plain, offsets, ALPHANUMERIC)
                sizes += np.diff(words.bounds).tolist()
                begin = len(found)
                found += [[] for _ in range(len(offsets) - 1)]
                matched += [[] for _ in range(len(offsets) - 1)]
                hits = np.flatnonzero(np.logical_or.reduce([wording.keys == k for k in keywords]))
                for text in np.unique(np.searchsorted(wording.bounds, hits, side="right") - 1).tolist():
                    keys = words.keys[words.bounds[text] : words.bounds[text + 1]]
                    for label, phrase in named:
                        found[begin + text] += [{"label": label, "start": int(p)} for p in phrase_places(keys, phrase)]
                    first, last = wording.bounds[text : text + 2]
                    for label, start, end in notices(wording.keys[first:last]):
                        # Places count the words of the text itself.
                        ends = wording.starts[[first + start, first + end - 1]]
                        start, end = (np.searchsorted(words.starts, ends, side="right") - 1 - words.bounds[text]).tolist()
                        matched[begin + text].append({"label": label, "start": start, "end": end + 1})
            place = [("label", pa.string()), ("start", pa.int64())]
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_words": pa.array(sizes, type=pa.int64()),
                    "phrases": pa.array(found, type=pa.list_(pa.struct(place))),
                    "notices": pa.array(matched, type=pa.list_(pa.struct([*place, ("end", pa.int64())]))),
                }
            )

    return run


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` (label, start) and ``notices`` (label, start, end) of each document.

    Words are runs of ASCII letters and digits or other non-ASCII characters,
    compared without regard to the case of A-Z and counted from 0. ``phrases``
    are all places of the names in ``PHRASES``. ``notices`` are texts that match
    a template: each template is compiled into an automaton over words, which
    accepts only its exact mandatory wording, with or without the optional parts
    and with any words in the replaceable ones; typographic quotes and dashes are no wording. One row per input row; a null
    or empty text has nothing. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return small_batches(texts).mapInArrow(
        _scan(PHRASES, templates),
        "doc_id long, n_words long, phrases array<struct<label:string,start:long>>, "
        "notices array<struct<label:string,start:long,end:long>>",
    )
