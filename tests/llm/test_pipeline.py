"""Tests for each stage of the corpus pipeline. The texts and email address are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import CONFLICTING_COLUMNS, collect_by_key, collect_rows
from tickflow.llm.frames import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_text(seed, num_words=200):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "ri", "mo", "tu"], k=3)) for _ in range(num_words)
    )


ROWS = [
    (1, random_text(1), "aa", "a", 0),
    (2, random_text(1) + " karimo", "aa", "b", 0),
    (3, random_text(3) + " jo [at] example [dot] com", None, "a", 0),
    (4, "1234 5678", "aa", "a", 0),
    (5, None, None, None, None),
    (6, random_text(6, 401), "aa", None, 0),
]


def make_corpus(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    return docs.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    results = [make_corpus(spark, ROWS)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    docs, language_filtered, deduplicated, redacted, mixed, packed = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    assert set(collect_by_key(language_filtered)) == {1, 2, 3, 6} and set(
        collect_by_key(deduplicated)
    ) == {1, 3, 6}
    expected_texts = {
        1: random_text(1),
        3: random_text(3) + " [EMAIL]",
        6: random_text(6, 401),
    }
    assert collect_by_key(redacted, "doc_id", "text") == expected_texts
    assert collect_by_key(redacted, "doc_id", "n_chars") == {
        i: len(expected_texts[i]) for i in expected_texts
    }
    expected_counts = {(1,): 2, (3,): 2, (6,): 1}
    assert Counter(collect_rows(mixed, "doc_id")) == expected_counts
    assert Counter(collect_rows(packed.where("start = 0"), "doc_id")) == expected_counts

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    end_to_end = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = [
        collect_by_key(df.groupBy("doc_id").sum("length"))
        for df in (end_to_end, packed)
    ]
    assert token_counts[0] == token_counts[1]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", {None: 1, 3: 2}),
        ("near_duplicates", {None: 1, 1: 1, 2: 1, 3: 2}),
        ("personal_data", {None: 1, 1: 1, 2: 1, 3: 2}),
        ("mixing", {3: 2}),
        ("packing", {None: 1, 1: 1, 2: 1, 3: 2}),
    ],
)
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_doc = (3, random_text(3, 100_000), "aa", "a", 0)
    rows = [
        (None, random_text(0), None, None, None),
        (1, None, "aa", "b", 0),
        (2, "", "", "", 0),
    ]
    result = stage(
        spark, make_corpus(spark, [*rows, long_doc, long_doc]), str(tmp_path)
    )
    doc_rows = result.where("start = 0") if name == "packing" else result
    assert collect_by_key(doc_rows.groupBy("doc_id").count()) == expected
    assert collect_rows(stage(spark, make_corpus(spark, []), str(tmp_path))) == []
