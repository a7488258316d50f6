"""Tests for secret scanning. All keys and passwords are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan
from tests.llm.helpers import make_documents, collect_by_key, collect_rows
from tickflow.llm import queries, secret_scan

ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]+)"), 24),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [(1, "a tiny corpus of ordinary words teaches little"), (2, None)]
    )
    return secret_scan.train(secret_scan.generate_labelled_samples(docs))


def scan(spark, model, texts):
    spans_by_doc = collect_by_key(
        secret_scan.find_secrets(make_documents(spark, enumerate(texts)), model)
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[i]] for i in range(len(texts))
    ]


def find_rule_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, min_length) in enumerate(RULES)
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_rule_spans_match_reference_regexes(spark, model):
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += [
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "abcde",
        "f",
        ".",
        "AKIA01234567890123",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts += [
        "token: token: abcdefgh",
        "token=12345",
        "token=123456",
        "a" * 23,
        "a" * 24,
    ]
    texts += ["AKIA" + "Z" * 15, "AKIA" + "Z" * 16]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan(spark, model, texts)
    ]
    assert actual == [find_rule_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(
        secret_scan.RULE_KINDS
    )


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    cases = [
        ("😀 Password = 'hunter22'", (1, 0, 0), "assign:2:22"),
        ('{"api_key": "AKIA' + "Z" * 16 + '"}', (1, 1, 0), "assign:2:33,access:13:33"),
        ("0" * 23 + "apikey:abcdef", (1, 0, 1), "hex:0:24,assign:23:36"),
        ("password = short", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs = make_documents(spark, enumerate(text for text, _, _ in cases))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_key(queries.scan_secrets(spark, str(tmp_path)).drop("spans")) == {
        doc_id: (*counts, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, (_, counts, spans) in enumerate(cases)
    }


def test_detects_random_strings_and_ignores_identifiers(spark, model):
    rng = random.Random(2)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        alphanumeric.upper(),
        alphanumeric.lower(),
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 50]
    detections = scan(spark, model, [f"é😀 {key}, and more" for key in keys])
    assert sum(spans == [("random", 3, 35)] for spans in detections) >= 0.97 * len(keys)

    identifiers = """
        getElementsByClassName AbstractSingletonProxyFactoryBean MAX_CONCURRENT_CONNECTIONS
        internationalization src/main/java/org/example release-notes-2024-final __attribute_unused__
        ThreadPoolExecutor2 calculate_monthly_payment uncharacteristically
    """.split()
    assert scan(spark, model, identifiers) == [[]] * len(identifiers)


def test_model_learns_randomness_from_training_labels(spark):
    samples = [
        ("abababababab", True),
        ("cdcdcdcdcdcd", False),
        (None, True),
        ("efef", None),
    ] * 20
    model = secret_scan.train(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )
    assert scan(spark, model, ["ab" * 8 + "==", "cd" * 8]) == [[("random", 0, 18)], []]
    bits = spark.range(1).select(model.bits(F.lit("abc"))).first()[0]
    assert bits == pytest.approx(
        model.log_ratios["ab"] + model.log_ratios["bc"], abs=0.02
    )


def test_rule_match_is_not_also_reported_as_random(spark, model):
    text = 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"'
    assert scan(spark, model, [text]) == [[("assign", 0, 41), ("hex", 9, 41)]]


def test_scans_long_text_with_many_secrets(spark, model):
    (spans,) = scan(spark, model, ["ü secret=hunter22 " * 20_000 + "x" * 300_000])
    assert spans[:20_000] == [
        ("assign", 18 * i + 2, 18 * i + 17) for i in range(20_000)
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [(None, None), (1, ""), (2, "passwd:abcdef"), (2, "passwd:abcdef")]
    detections = secret_scan.find_secrets(make_documents(spark, rows), model)
    span_counts = collect_rows(
        detections, F.coalesce("doc_id", F.lit(0)), F.size("spans")
    )
    assert sorted(span_counts) == [(0, 0), (1, 0), (2, 1), (2, 1)]
    empty_docs = make_documents(spark, [])
    empty_model = secret_scan.train(secret_scan.generate_labelled_samples(empty_docs))
    assert collect_rows(secret_scan.find_secrets(empty_docs, empty_model)) == []


def test_no_python_runs_on_executors(spark, model):
    docs = spark.range(3).select(
        F.col("id").alias("doc_id"), F.md5(F.hex("id")).alias("text")
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(secret_scan.find_secrets(docs, model)),
    )
    assert not re.search(
        "Python|Arrow", get_physical_plan(secret_scan.generate_labelled_samples(docs))
    )
