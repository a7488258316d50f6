"""Tests for the MinHash Jaccard similarity join, checked against a brute-force reference."""

import random

import pytest

from tests.llm.helpers import (
    make_documents,
    collect_by_key,
    brute_force_components,
    random_text,
    collect_rows,
)
from tickflow.llm import minhash


def join(spark, rows, **options):
    classes_df = minhash.jaccard_join(make_documents(spark, rows), **options)
    rows_by_id = collect_by_key(classes_df, "doc_id", "n_links", "class_id", "kept")
    assert all(
        is_kept == (doc_id == class_id)
        for doc_id, (_, class_id, is_kept) in rows_by_id.items()
    )
    return {doc_id: values[:2] for doc_id, values in rows_by_id.items()}


@pytest.mark.parametrize("cell_rows", [512, 8])
def test_matches_brute_force(spark, cell_rows):
    rng = random.Random(1)

    def replace_random_words(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        return words

    texts = [random_text(seed, 60) for seed in range(40)]
    texts += [
        replace_random_words(random_text("hot", 150), rng.randrange(4))
        for _ in range(100)
    ]
    texts += [
        random_text("passage", 50) + random_text(seed, rng.randrange(30))
        for seed in range(40, 80)
    ]
    texts.append(random_text("chain", 80))
    for _ in range(40):
        texts.append(replace_random_words(texts[-1], 1))
    rng.shuffle(texts)

    shingles = [
        set(zip(*(words[i:] for i in range(5)), strict=False)) for words in texts
    ]
    expected = brute_force_components(
        range(len(texts)),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    assert join(spark, enumerate(map(" ".join, texts)), cell_rows=cell_rows) == expected


def test_links_pair_at_threshold_but_not_below(spark):
    texts = [
        random_text(1, 104),
        random_text(1, 84),
        random_text(2, 104),
        random_text(2, 83),
    ]
    actual = join(spark, enumerate(map(" ".join, texts)))
    assert actual == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (0, 3)}


def test_banding_uses_longest_bands_that_meet_target_recall():
    banding = minhash.Banding.for_recall(0.8, 0.9999, 128)
    assert banding == (24, 5) and banding.recall(0.8) >= 0.9999 > minhash.Banding(
        21, 6
    ).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.Banding.for_recall(0.1, 0.9999, 16)


def test_edge_case_rows(spark):
    long_text = " ".join(random_text(1, 300_000, 10**6))
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "a b"),
        (-5, " a\n\tb"),
        (6, "a B"),
        (None, "a b"),
    ]
    rows += [(7, long_text), (7, long_text), (8, f"{long_text} more")]
    singletons = {doc_id: (0, doc_id) for doc_id in (1, 2, 3, 6)}
    assert join(spark, rows) == {
        **singletons,
        4: (1, -5),
        -5: (1, -5),
        7: (1, 7),
        8: (1, 7),
    }


def test_deduplication_keeps_one_document_per_class(spark):
    docs = make_documents(spark, [(3, "a b"), (2, "a b"), (1, "c"), (None, "c")])
    deduped_df = minhash.deduplicate_by_class(docs, minhash.jaccard_join(docs))
    assert deduped_df.columns == docs.columns and set(
        collect_rows(deduped_df, "doc_id")
    ) == {(1,), (2,), (None,)}


def test_empty_input(spark):
    assert join(spark, []) == {}


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the texts passed to ``minhash._verify`` across tasks."""
    accumulator = spark.sparkContext.accumulator(0)
    original_verify = minhash._verify

    def count_and_verify(ngram_size, threshold, texts):
        accumulator.add(len(texts))
        return original_verify(ngram_size, threshold, texts)

    monkeypatch.setattr(minhash, "_verify", count_and_verify)
    return accumulator


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark, compared):
    page = random_text("page", 120)
    texts = [[*page, f"visit{i // 2}"] for i in range(4000)] + [page[:105], page[:80]]
    actual = join(spark, enumerate(map(" ".join, texts)), cell_rows=32)
    assert actual == {**dict.fromkeys(range(4001), (4000, 0)), 4001: (0, 4001)}
    assert compared.value < 3 * 2000


def test_pages_sharing_only_a_template_are_not_compared(spark, compared):
    texts = [
        random_text(seed, 60) + random_text("template", 140) for seed in range(3000)
    ]
    texts += [[*words, "again"] for words in texts[:1000]]
    actual = join(spark, enumerate(map(" ".join, texts)), cell_rows=32)
    assert actual == {i: (int(i % 3000 < 1000), i % 3000) for i in range(len(texts))}
    assert compared.value < len(texts)


def test_bucket_splitting_preserves_pair_at_threshold(spark):
    pages = [
        random_text("template", 60) + random_text(seed, 44, 10**6)
        for seed in range(200)
    ]
    texts = [*pages, pages[0][:84], pages[1][:83]]
    actual = join(spark, enumerate(map(" ".join, texts)), cell_rows=2)
    assert actual == {**{i: (0, i) for i in range(len(texts))}, 0: (1, 0), 200: (1, 0)}

    docs = make_documents(spark, enumerate(map(" ".join, texts)))["doc_id", "text"]
    sub_buckets = collect_by_key(
        minhash._split_by_rare_ngrams(5, 0.8, 2, docs), "id", "finer"
    )
    assert set(sub_buckets[0]) & set(sub_buckets[200]) and set(sub_buckets) == {
        0,
        200,
        201,
    }
