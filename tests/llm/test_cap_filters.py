"""Tests for near-duplicate embedding detection, checked against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.helpers import make_embeddings, collect_by_key, brute_force_components
from tickflow.llm import cap_filters


def find_components(spark, rows, **options):
    components_df = cap_filters.near_duplicates(
        make_embeddings(spark, rows), within="label", **options
    )
    return collect_by_key(components_df, "vec_id", "n_links", "component_id")


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """Return random unit vectors whose cosine similarity to the unit ``vectors`` is ``cosine``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def random_cone_vectors(rng, count, dimension, cosine):
    """Return random unit vectors whose cosine similarity to the all-ones vector is ``cosine``."""
    return random_vectors_at_cosine(rng, normalize(np.ones((count, dimension))), cosine)


def test_list_decoding_returns_exactly_the_matching_filters():
    rng = np.random.default_rng(1)
    code = cap_filters.ProductCode.draw(rng, dimension=14, blocks=3, size=6)
    filters = np.zeros((6**3, 14))
    for filter_id, codeword_ids in enumerate(product(range(6), repeat=3)):
        for coordinates, codewords, codeword_id in zip(
            *code[:2], codeword_ids, strict=True
        ):
            filters[filter_id, coordinates] = codewords[:, codeword_id]
    vectors = normalize(rng.normal(size=(300, 14)))
    expected = np.argwhere(vectors @ filters.T >= code.height)
    assert np.column_stack(code.decode(vectors)).tolist() == expected.tolist()
    assert 2 < len(expected) / len(vectors) < 4


def test_unmatched_vector_can_fall_back_to_nearest_filter():
    rng = np.random.default_rng(1)
    code = cap_filters.ProductCode.draw(rng, dimension=32, blocks=2, size=20)
    vectors = normalize(rng.normal(size=(300, 32)))
    first, second = (
        vectors[:, coordinates] @ codewords
        for coordinates, codewords in zip(*code[:2], strict=True)
    )
    cosines = (first[:, :, None] + second[:, None]).reshape(len(vectors), -1)
    max_cosines = cosines.max(axis=1, keepdims=True)
    assert (max_cosines < code.height).any()
    expected = np.argwhere((cosines >= code.height) | (cosines == max_cosines))
    assert (
        np.column_stack(code.decode(vectors, or_nearest=True)).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("length", [3, 64, 384])
def test_recall_at_similarity_threshold(spark, length):
    rng = np.random.default_rng(length)
    anchors = normalize(rng.normal(size=(600, length)))
    cosines = np.where(np.arange(600) < 500, 0.98 + 1e-9, 0.98 - 1e-9)[:, None]
    vectors = [*anchors, *random_vectors_at_cosine(rng, anchors, cosines) * 5]
    actual = find_components(
        spark, [(i, vector, i % 600) for i, vector in enumerate(vectors)]
    )
    assert sum(actual[i + 600] == (1, i) for i in range(500)) >= 495
    assert all(actual[i] == (0, i) for i in range(500, 600))


@pytest.mark.parametrize("length", [8, 64])
@pytest.mark.parametrize("rows", [10**3, 10**6, 10**9])
def test_larger_codes_preserve_recall_and_separate_unrelated_vectors(rows, length):
    rng = np.random.default_rng(3)
    scopes = np.zeros(1000, np.uint64)
    bank = cap_filters._FilterBank(
        length, cap_filters._FilterConfig(0.98, 0.999, 2000 * rows)
    )
    anchors = normalize(rng.normal(size=(1000, length)))
    left, right = (
        bank.buckets(batch, scopes)
        for batch in (anchors, random_vectors_at_cosine(rng, anchors, 0.98))
    )
    assert sum(np.isin(left[i], right[i]).any() for i in range(1000)) >= 990
    random_collisions = len(left.values) - len(np.unique(left.values))
    # In low dimensions, 1,000 random vectors include true near neighbors, so collisions are expected.
    assert length == 8 or random_collisions <= 2 + 10**5 / rows


@pytest.mark.parametrize("length", [2, 3, 64])
@pytest.mark.parametrize("stretch", [1, 1.5, 3])
def test_cone_expansion_distortion_is_bounded_by_stretch(length, stretch):
    rng = np.random.default_rng(4)
    cone = cap_filters.Cone(np.full(length, length**-0.5), stretch)
    anchors = random_cone_vectors(
        rng, 2000, length, np.cos(np.linspace(0, np.pi, 2000))[:, None]
    )
    left = cone.opened(anchors)
    right = cone.opened(random_vectors_at_cosine(rng, anchors, 0.98))
    assert np.linalg.norm(left, axis=1) == pytest.approx(1)
    assert (left * right).sum(axis=1).min() >= cone.least_cosine(0.98) - 1e-9


def test_uniform_vectors_are_unchanged_despite_dense_cluster():
    rng = np.random.default_rng(5)
    uniform = normalize(rng.normal(size=(600, 64)))
    vectors = np.vstack(
        [uniform, random_cone_vectors(rng, 300, 64, 0.999), uniform[[0] * 2000]]
    )
    cone = cap_filters.Cone.around(vectors, 0.98)
    assert cone.stretch == 1
    assert np.allclose(cone.opened(vectors), vectors)


@pytest.mark.parametrize("cosine", [0.7, 0.84, 0.92])
def test_unrelated_vectors_rarely_collide_after_cone_expansion(cosine):
    vectors = random_cone_vectors(np.random.default_rng(6), 1000, 64, cosine)
    cone = cap_filters.Cone.around(vectors, 0.98)
    bank = cap_filters._FilterBank(
        64, cap_filters._FilterConfig(cone.least_cosine(0.98), 0.999, 10**8)
    )
    buckets = bank.buckets(cone.opened(vectors), np.zeros(len(vectors), np.uint64))
    _, bucket_sizes = np.unique(buckets.values, return_counts=True)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / len(vectors) ** 2 < 0.02


def test_narrow_cone_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    # Most vectors lie on the cone; the rest range from its axis to the opposite pole.
    cosines = np.append(np.full(300, 0.85), np.cos(np.linspace(0, np.pi, 100)))[:, None]
    anchors = random_cone_vectors(rng, 400, 64, cosines)
    vectors = np.vstack(
        [
            anchors,
            random_vectors_at_cosine(rng, anchors, rng.uniform(0.97, 0.99, (400, 1))),
        ]
    )
    is_similar = vectors @ vectors.T >= 0.98
    expected = brute_force_components(
        range(len(vectors)), lambda a, b: is_similar[a, b]
    )
    assert find_components(spark, list(enumerate(vectors)), sample_rows=100) == expected


@pytest.mark.parametrize("sample_rows", [0, 1024])
def test_finds_duplicates_with_zero_mean_or_empty_sample(spark, sample_rows):
    rows = [(1, [1.0]), (2, [3.0]), (3, [-1.0]), (4, [-3.0])]
    expected = {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3)}
    assert find_components(spark, rows, sample_rows=sample_rows) == expected


def test_finds_duplicates_when_sample_has_only_zero_vectors(spark):
    rows = [*enumerate([[0.0, 0.0]] * 200), (200, [1.0, 2.0]), (201, [1.0, 2.1])]
    actual = find_components(spark, rows, sample_rows=4)
    assert actual[200] == actual[201] == (1, 200)


@pytest.mark.parametrize("cell_rows", [1024, 16])
def test_dense_cluster_chain_and_exact_duplicates_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(2)
    vectors = list(normalize(rng.normal(size=(150, 32))))
    center = np.tile(vectors[0], (120, 1))
    vectors += [
        *random_vectors_at_cosine(rng, center, rng.uniform(0.993, 1, (120, 1))),
        *center[:30],
    ]
    vectors.append(vectors[1])
    for _ in range(30):
        vectors.append(random_vectors_at_cosine(rng, vectors[-1][None], 0.988)[0])
    vectors, labels = rng.permutation(vectors), rng.integers(0, 8, len(vectors)) // 7
    is_similar = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    rows = list(zip(range(len(vectors)), vectors, labels, strict=True))
    expected = brute_force_components(
        range(len(vectors)), lambda a, b: is_similar[a, b]
    )
    assert find_components(spark, rows, cell_rows=cell_rows) == expected


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [*enumerate(invalid_vectors), (20, [1.0, 2.0], None), (21, [1.0, 2.0], None)]
    rows += [(22, [1.0, 2.0, 0.0])]
    singletons = {row[0]: (0, row[0]) for row in rows}
    rows += [
        (30, [1.0, 2.0]),
        (30, [1.0, 2.0]),
        (31, [1e300, 2e300]),
        (32, [1e-300, 2e-300]),
    ]
    rows += [(None, [1.0, 2.0])]
    assert find_components(spark, rows) == {
        **singletons,
        30: (2, 30),
        31: (2, 30),
        32: (2, 30),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.0])]])
def test_no_links_without_valid_vectors(spark, rows):
    assert find_components(spark, rows) == {vec_id: (0, vec_id) for vec_id, _ in rows}
