"""Test language identification on synthetic languages."""

import math
from collections import Counter

import pytest

from payloom.llm.language import LanguageModel, LanguageSettings
from tests.llm.corpora import (
    TextGenerator,
    index_by_id,
    make_documents,
    with_edge_cases,
)

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to",
    "bb": "ak ol im un ep ar is ot",
    "cc": "жа ло ми ну пе ра си то",
}


def test_classifies_held_out_texts_and_marks_non_alphabetic_texts_undetermined(spark):
    generators = {
        lang: TextGenerator(9, syllables) for lang, syllables in SYLLABLES.items()
    }
    langs = dict(enumerate([*SYLLABLES] * 20))
    train_texts = {doc_id: generators[lang].text(80) for doc_id, lang in langs.items()}
    train_texts |= {100: None, 101: "no language given"}
    model = LanguageModel.fit(
        with_edge_cases(make_documents(spark, train_texts, langs | {100: "dd"}))
    )
    assert model.languages == list(SYLLABLES)

    texts = {doc_id: generators[lang].text(6).upper() for doc_id, lang in langs.items()}
    texts[0] = f"{generators['bb'].text(500)} {generators['aa'].text(100_000)}"
    non_alphabetic = dict(enumerate([None, "", " \n", "12 + 3 🐕"], start=100))
    predicted = index_by_id(
        model.predict(
            with_edge_cases(make_documents(spark, texts | non_alphabetic))
        ).distinct()
    )
    assert {doc_id: predicted[doc_id][0] for doc_id in langs} == langs
    assert [predicted[doc_id] for doc_id in non_alphabetic] == [("und", 0.0)] * 4


def test_score_equals_naive_bayes_posterior(spark):
    train_texts = ["aab", "abb", "bbb"]
    langs = {0: "x", 1: "y", 2: "y"}
    model = LanguageModel.fit(
        make_documents(spark, train_texts, langs), LanguageSettings(1, smoothing=1)
    )
    counts = {"x": Counter(" aab"), "y": Counter(" abb bbb")}
    joint_probs = [
        prior
        * math.prod(
            (counts[lang][ngram] + 1) / (counts[lang].total() + 3) for ngram in " aa"
        )
        for lang, prior in (("x", 1 / 3), ("y", 2 / 3))
    ]
    predicted = index_by_id(model.predict(make_documents(spark, ["aaz"])))
    assert predicted == {0: ("x", pytest.approx(joint_probs[0] / sum(joint_probs)))}


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    docs = make_documents(spark, ["same", "same"], {0: "zz", 1: "yy"})
    assert index_by_id(LanguageModel.fit(docs).predict(docs))[0] == ("yy", 0.5)
    untrained = LanguageModel.fit(make_documents(spark, []))
    assert index_by_id(untrained.predict(docs))[0] == ("und", 0.0)
    assert untrained.predict(make_documents(spark, [])).collect() == []
