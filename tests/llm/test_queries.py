"""Tests for the corpus queries on the sample dataset."""

import hashlib
import re
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import collect_by_key, collect_rows
from tests.llm.test_pii import RULES
from tickflow.llm import pii, queries, queries_sql, secret_scan
from tickflow.llm.__main__ import main

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
}


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.dedup_embeddings, queries_sql.EMBEDDING_COMPONENTS),
        (queries.join_similar_documents, queries_sql.JACCARD_CLASSES),
        (queries.dedup_substrings, queries_sql.DEDUPLICATED_WORDS),
        (queries.search_embeddings, queries_sql.TOP_K_INNER_PRODUCTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.register(name, queries.read_table(spark, data_dir, name).toArrow())
    actual = query(spark, data_dir).toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.column_names]
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def plain_secrets(text, spans):
    return [span for span in spans if span.startswith(secret_scan.RULE_KINDS)]


def plain_personal_data(text, spans):
    """Return the regex PII spans in ``text``. Assert that any other span also passes its rule."""
    regex_spans = [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern, is_valid in RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    assert [span for span in spans if span in regex_spans] == regex_spans
    for kind, start, end in (span.split(":") for span in spans if span):
        _, pattern, is_valid = RULES[pii.KINDS.index(kind)]
        assert re.fullmatch(
            pattern, span_text := text[int(start) : int(end)]
        ) and is_valid(span_text)
    return regex_spans


@pytest.mark.parametrize(
    ("query", "kinds", "plain"),
    [
        (queries.scan_secrets, secret_scan.RULE_KINDS, plain_secrets),
        (queries.scan_personal_data, pii.KINDS, plain_personal_data),
    ],
)
def test_report_counts_and_hashes_match_spans(spark, data_dir, query, kinds, plain):
    report = query(spark, data_dir).toArrow().to_pylist()
    texts = collect_by_key(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert len(report) == len(texts)
    assert 0 < sum(row["spans"] != "" for row in report) < len(report) / 4
    for row in report:
        spans = ",".join(plain(texts[row["doc_id"]], row["spans"].split(",")))
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in kinds] == [
            spans.count(kind) for kind in kinds
        ]


def test_packing_leaves_little_padding(spark, data_dir):
    lengths = collect_by_key(
        queries.pack_documents(spark, data_dir).groupBy("sequence_id").sum("length")
    )
    assert max(lengths.values()) <= 2048 and sum(lengths.values()) > 0.98 * 2048 * len(
        lengths
    )


def test_source_mix_is_within_tolerance_of_targets(spark, data_dir):
    plan = queries.mix_sources(spark, data_dir)
    sources = collect_rows(plan.groupBy("source", "source_size", "target").sum("taken"))
    assert sum(row[2] for row in sources) == pytest.approx(
        1.5 * sum(row[1] for row in sources)
    )
    assert [row[3] for row in sources] == pytest.approx(
        [row[2] for row in sources], rel=0.01
    )
    assert plan.where(F.col("taken") > 2 * F.col("size")).isEmpty()


def test_scores_toxicity_of_held_out_documents(spark, data_dir):
    labels = collect_by_key(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "toxic"
    )
    predictions = collect_by_key(queries.score_toxicity(spark, data_dir))
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (assign_fold(doc_id, 4) == 2)
        assert predicted == (score >= 0.3) and 0 <= score <= 1
    outcomes = [
        (predictions[i][2], toxic) for i, toxic in labels.items() if predictions[i][0]
    ]
    assert outcomes.count((1, 1)) > outcomes.count((0, 1)) + outcomes.count((1, 0))


def test_identifies_languages_of_held_out_documents(spark, data_dir):
    labels = collect_by_key(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "lang"
    )
    predictions = collect_by_key(queries.identify_languages(spark, data_dir))
    assert all(
        predictions[doc_id][0] == (assign_fold(doc_id, 3) == 1) for doc_id in labels
    )
    correct = [
        lang == labels[doc_id]
        for doc_id, (held_out, lang, _) in predictions.items()
        if held_out
    ]
    assert sum(correct) > 0.97 * len(correct)


@pytest.fixture(scope="module", params=[0, 3], ids=["no rows", "nothing but ids"])
def bare_dataset(request, spark, tmp_path_factory):
    dataset_dir = str(tmp_path_factory.mktemp("bare"))
    for name, schema in TABLE_SCHEMAS.items():
        rows = [(i, *[None] * schema.count(",")) for i in range(request.param)]
        spark.createDataFrame(rows, schema).write.parquet(
            f"{dataset_dir}/{name}.parquet"
        )
    return dataset_dir, request.param


@pytest.mark.parametrize("name", queries.CATALOG)
def test_cli_handles_empty_and_id_only_tables(spark, tmp_path, bare_dataset, name):
    dataset_dir, input_count = bare_dataset
    main([name, "--data", dataset_dir, "--output", f"{tmp_path}/out"])
    output_count = spark.read.parquet(f"{tmp_path}/out").count()
    assert output_count == (0 if name == "search_embeddings" else input_count)
