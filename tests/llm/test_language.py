"""Tests for language identification: the forward algorithm and held-out texts in synthetic languages."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.helpers import make_documents, collect_by_key, collect_rows
from tickflow.llm import language
from tickflow.llm.queries import LANGUAGE_VOCABULARY, tokenizer_file

SYLLABLES = {
    "aa": ["ka", "ri", "mo", "tu", "na", "shi"],
    "bb": ["sch", "ung", "ei", "ber", "na", "ü"],
    "cc": ["при", "ст", "ов", "ни", "ка"],
}


def random_sentence(rng, lang, num_words=12):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def identify_languages(spark, model, texts):
    predictions = collect_by_key(
        language.identify(make_documents(spark, enumerate(texts)), model)
    )
    return [predictions[i] for i in range(len(texts))]


@pytest.fixture(scope="module")
def vocabulary():
    return language.Vocabulary.from_rank_file(tokenizer_file(LANGUAGE_VOCABULARY))


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rng = random.Random(1)
    langs = ["aa"] * 400 + ["bb"] * 30 + ["cc"] * 5
    rows = [(i, random_sentence(rng, lang), lang) for i, lang in enumerate(langs)]
    rows += [(None, None, "aa"), (-1, "", "bb"), (-2, "no label", None), rows[0]]
    return language.train(
        make_documents(spark, rows, "lang"), vocabulary, documents_per_language=40
    )


def test_forward_algorithm_sums_over_all_segmentations():
    tokens = [b" ", b"a", b"b", b"ab", b"ba", b" a", b"aba", b"bbbb", "é".encode()]
    vocabulary = language.Vocabulary.of(tokens)
    tokens += [bytes([byte]) for byte in range(256) if bytes([byte]) not in tokens]
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(tokens)), 2).T

    def likelihood(suffix, lang_index):
        matches = [
            (i, token) for i, token in enumerate(tokens) if suffix.startswith(token)
        ]
        terms = (
            probabilities[i, lang_index] * likelihood(suffix[len(token) :], lang_index)
            for i, token in matches
        )
        return sum(terms) if suffix else 1

    words = ["a", "ababa", "bbbbbab", "aébz", "bbb"]
    expected = [
        [math.log(likelihood(f" {word}".encode(), lang_index)) for lang_index in (0, 1)]
        for word in words
    ]
    actual = language.log_likelihoods(vocabulary, probabilities, pa.array(words))
    assert actual == pytest.approx(np.array(expected))


def test_likelihood_increases_with_training_passes(spark, vocabulary):
    text = random_sentence(random.Random(2), "aa", 300)
    docs = make_documents(spark, [(1, text, "aa")], "lang")
    words = pa.array(text.split())
    models = [language.train(docs, vocabulary, passes=passes) for passes in (0, 1, 3)]
    scores = [
        language.log_likelihoods(vocabulary, m.probabilities, words).sum()
        for m in models
    ]
    assert scores[0] < scores[1] < scores[2] and models[
        2
    ].probabilities.sum() == pytest.approx(1)


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(3)
    langs = list(SYLLABLES) * 50
    predictions = identify_languages(
        spark,
        model,
        [f"«{random_sentence(rng, lang, 3).upper()}» 42!" for lang in langs],
    )
    assert [lang for lang, _ in predictions] == langs and all(
        0.9 < score <= 1 for _, score in predictions
    )


def test_long_texts_are_not_truncated(spark, model):
    rng = random.Random(4)
    texts = [
        f"{random_sentence(rng, 'aa', 20_000)} {random_sentence(rng, 'bb', 60_000)}",
        "karimo" * 200_000,
    ]
    assert identify_languages(spark, model, texts) == [("bb", 1), ("aa", 1)]


def test_texts_without_letters_and_unknown_languages_are_rejected(spark, model):
    assert (
        identify_languages(spark, model, [None, "", "12 ?! \u0301😀"])
        == [("und", 0)] * 3
    )
    rows = [
        (1, None),
        (2, "42"),
        (3, "这是另一种语言的句子"),
        (4, "karimo"),
        (4, "karimo"),
    ]
    docs = make_documents(spark, [*rows, (None, "berung")])
    filtered_df = language.filter_identified(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(collect_rows(filtered_df, "text")) == [
        ("berung",),
        ("karimo",),
        ("karimo",),
    ]


def test_ties_resolve_to_first_language_alphabetically(spark, vocabulary):
    docs = make_documents(spark, [(1, "same", "y"), (2, "same", "x")], "lang")
    ((lang, score),) = identify_languages(
        spark, language.train(docs, vocabulary), ["same"]
    )
    assert lang == "x" and score == pytest.approx(0.5, abs=0.001)


def test_empty_input_and_too_many_languages(spark, vocabulary):
    empty_model = language.train(make_documents(spark, [], "lang"), vocabulary)
    assert identify_languages(spark, empty_model, ["words"]) == [("und", 0)]
    assert identify_languages(spark, empty_model, []) == []
    docs = make_documents(spark, [(1, "a", "x"), (2, "b", "y")], "lang")
    with pytest.raises(ValueError, match="more than 1"):
        language.train(docs, vocabulary, max_languages=1)
