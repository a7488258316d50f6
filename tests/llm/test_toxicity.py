"""Tests for toxicity scoring on held-out texts. The texts and the groups named are fictional."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import make_documents, collect_by_key, collect_rows
from tickflow.llm import toxicity

FILLER_WORDS = [
    "".join(random.Random(seed).choices("abcdefgh", k=5)) for seed in range(200)
]


def pad_with_filler(rng, *words):
    return " ".join(
        rng.sample([*rng.choices(FILLER_WORDS, k=15), *words], 15 + len(words))
    )


def train_model(spark, texts, labels, **options):
    labels_df = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    return toxicity.train(make_documents(spark, enumerate(texts)), labels_df, **options)


def score_texts(spark, model, texts):
    scores = collect_by_key(
        toxicity.score(make_documents(spark, enumerate(texts)), model)
    )
    return [scores[i] for i in range(len(texts))]


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(1)
    labels = [int(i % 8 == 0) for i in range(800)]
    texts = [pad_with_filler(rng, *["blockhead"] * label) for label in labels]
    return train_model(spark, [*texts, None, ""], [*labels, 0, None])


def test_learns_term_interactions_that_linear_model_misses(spark):
    # Insulting a group is toxic, and so is praising cruelty. No word is toxic by itself.
    rng, texts, labels = random.Random(2), [], []
    for _ in range(2000):
        is_negative = rng.random() < 0.5
        mentions_group = rng.random() < 0.5
        adjective = rng.choice(
            ["vile", "rotten"] if is_negative else ["lovely", "fine"]
        )
        subject = rng.choice(
            ["zorgs", "blips"] if mentions_group else ["hatred", "cruelty"]
        )
        texts.append(pad_with_filler(rng, adjective, subject))
        labels.append(int(is_negative == mentions_group))

    def compute_accuracy(rank):
        scores = score_texts(
            spark, train_model(spark, texts, labels[:1500], rank=rank), texts[1500:]
        )
        return (
            sum(
                (s > 0.5) == label
                for s, label in zip(scores, labels[1500:], strict=True)
            )
            / 500
        )

    assert compute_accuracy(rank=8) > 0.98 and compute_accuracy(rank=0) < 0.65


def test_detects_insult_variants_and_insults_in_long_text(spark, insult_model):
    clean_text = " ".join(random.Random(3).choices(FILLER_WORDS[:15], k=300_000))
    texts = ["you BLOCKHEAD!", "blockheads", f"{clean_text} blockhead", clean_text]
    scores = score_texts(spark, insult_model, texts)
    assert min(scores[:3]) > 0.5 and scores[3] < 0.1


def test_duplicated_toxic_text_does_not_bias_neutral_words(spark):
    rng = random.Random(4)
    labels = [int(i % 8 == 0) for i in range(600)]
    texts = [pad_with_filler(rng, *["blockhead"] * label) for label in labels]
    model = train_model(
        spark,
        texts + [pad_with_filler(rng, "blockhead", "garden")] * 300,
        labels + [1] * 300,
    )
    assert score_texts(spark, model, [pad_with_filler(rng, "garden")])[0] < 0.1


def test_handles_edge_case_rows(spark, insult_model):
    rows = [(None, None), (1, ""), (2, "123"), (2, "123")]
    scores = collect_rows(
        toxicity.score(make_documents(spark, rows), insult_model), "score"
    )
    assert len(scores) == 4 and len(set(scores)) == 1 and 0 < scores[0][0] < 0.1


def test_trains_with_max_examples_and_duplicate_labels(spark):
    rng = random.Random(5)
    docs = make_documents(
        spark, [(i, pad_with_filler(rng, *["dolt"] * (i % 2))) for i in range(400)] * 2
    )
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    clean_score, toxic_score = score_texts(
        spark, toxicity.train(docs, labels, max_examples=200), ["fine", "dolt"]
    )
    assert clean_score < 0.3 < 0.7 < toxic_score


def test_handles_empty_inputs_and_single_class_training(spark):
    empty_model = train_model(spark, [], [])
    assert score_texts(spark, empty_model, ["anything"]) == [0.5]
    assert score_texts(spark, empty_model, []) == []
    assert (
        score_texts(spark, train_model(spark, FILLER_WORDS, [0] * 200), ["anything"])[0]
        < 0.01
    )
