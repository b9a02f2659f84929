"""A text that fills most of a language does not fill its training sample. All texts are made up for the test."""

import random

from strata.llm import language
from strata.llm.language import LanguageRule, predict_language


def test_copies_count_once(spark, monkeypatch):
    rng = random.Random(1)
    words = {"aa": ["bala", "cala", "dala"], "bb": ["moso", "noso", "poso"]}
    rows = [(lang, " ".join(rng.choices(words[lang], k=30)) + f" {i}") for lang in words for i in range(400)]
    rows += [("aa", "bala " * 40)] * 3000 + [("aa", None), (None, "text"), ("bb", "123")]
    seen = {}
    train = language.train

    def watched(texts, langs, rule):
        seen.update(texts=texts, langs=langs)
        return train(texts, langs, rule)

    monkeypatch.setattr(language, "train", watched)
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string")
    rule = LanguageRule(texts=50)
    predicted = predict_language(docs, docs, rule).join(docs, "doc_id").where("lang is not null and text rlike 'a|o'")
    assert {lang: seen["langs"].count(lang) for lang in words} == {"aa": 50, "bb": 50}
    assert len(set(seen["texts"])) == 100
    assert predicted.where("lang = lang_pred").count() > 0.95 * predicted.count()
