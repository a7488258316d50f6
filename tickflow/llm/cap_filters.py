"""Near-duplicate detection for embeddings, using spherical-cap filters to generate candidates.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching" (2016).
A filter is a unit direction, and a vector passes it if their cosine similarity reaches the cap
height. The directions of a random product code are all combinations of one codeword per block of
coordinates, so list decoding finds the few filters a vector passes without scanning millions.

Code size grows with the number of vectors, so that unrelated vectors rarely collide. Larger codes
have smaller caps, so enough independent codes are used to maintain the target recall.

Many models produce anisotropic embeddings that lie in a narrow cone and would all pass the same few
filters. The cone is widened first, and the codes are sized for the worst-case increase in the angle
between two linked vectors.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm import linking
from tickflow.llm.arrays import Ragged, hash_pairs, lengths_to_offsets
from tickflow.llm.frames import in_hash_sample, deduplicate_by_id
from tickflow.llm.words import hash_strings

# Mean number of filters that a vector passes per code.
_FILTERS_PER_CODE = 3
# Code size is reduced until pairs at the threshold collide at this rate or higher.
_MIN_COLLISION_RATE = 0.03
_MAX_CODEWORDS = 512
_PROBE_PAIRS = 2000
_SCORE_TOLERANCE = 1e-6
_ROTATION_GROUP_SIZE = 16
_BATCH_ROWS = 2048
# Vectors at this angle to their common axis collide barely more than uniformly distributed ones.
_WIDE_CONE_ANGLE = math.radians(70)
_MIN_ANGLE = 1e-3


class ProductCode(NamedTuple):
    """A random product code with per-block ``coordinates`` and ``codewords`` (one per column)."""

    coordinates: list[np.ndarray]
    codewords: list[np.ndarray]
    height: float

    @classmethod
    def draw(
        cls, random: np.random.Generator, dimension: int, blocks: int, size: int
    ) -> "ProductCode":
        coordinates = np.array_split(random.permutation(dimension), blocks)
        codewords = [
            (
                _normalize(random.normal(size=(size, len(block)))).T / math.sqrt(blocks)
            ).astype(np.float32)
            for block in coordinates
        ]
        return cls(
            coordinates,
            codewords,
            _cap_height(dimension, _FILTERS_PER_CODE / size**blocks),
        )

    def decode(
        self, vectors: np.ndarray, or_nearest: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter IDs passed by the unit ``vectors``.

        A codeword prefix is pruned unless the best codewords of the remaining blocks would raise
        its score to the cap height, so every prefix explored yields a match. With ``or_nearest``,
        a vector that passes no filter is assigned its nearest one.
        """
        blocks = zip(self.coordinates, self.codewords, strict=True)
        scores = [
            vectors[:, coordinates] @ codewords for coordinates, codewords in blocks
        ]
        max_scores = np.array([block.max(axis=1) for block in scores])
        rows = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        score_deficit = np.full(len(vectors), self.height, np.float32)
        if or_nearest:
            score_deficit = np.minimum(
                score_deficit, max_scores.sum(axis=0) - _SCORE_TOLERANCE
            )
        for i, block in enumerate(scores):
            required_score = score_deficit - max_scores[i + 1 :].sum(axis=0)[rows]
            prefix_idx, codeword_idx = np.divmod(
                np.flatnonzero(block[rows] >= required_score[:, None]), block.shape[1]
            )
            rows = rows[prefix_idx]
            filter_ids = filter_ids[prefix_idx] * block.shape[1] + codeword_idx
            score_deficit = score_deficit[prefix_idx] - block[rows, codeword_idx]
        return rows, filter_ids

    def catch(self, left: np.ndarray, right: np.ndarray) -> float:
        """Estimate the collision probability from paired rows of ``left`` and ``right``."""
        decoded = (self.decode(vectors, or_nearest=True) for vectors in (left, right))
        matches = [set(zip(*pairs, strict=True)) for pairs in decoded]
        return (len({row for row, _ in matches[0] & matches[1]}) + 1) / (len(left) + 2)


class Cone(NamedTuple):
    """The mean direction of a set of vectors (``axis``) and the ``stretch`` factor for angles to it."""

    axis: np.ndarray
    stretch: float

    @classmethod
    def around(cls, vectors: np.ndarray, threshold: float) -> "Cone":
        """Fit a cone to unit ``vectors``. Uniformly distributed vectors get a stretch of 1."""
        distinct = np.unique(vectors, axis=0)
        vector_sum = distinct.sum(axis=0)
        axis = vector_sum / (np.linalg.norm(vector_sum) or 1)
        median_angle = np.arccos(np.median(distinct @ axis).clip(-1, 1))
        # Fully widening an even narrower cone would separate linked vectors too far for any code.
        width = max(median_angle, 2 * math.acos(threshold), _MIN_ANGLE)
        return cls(axis, max(_WIDE_CONE_ANGLE / width, 1))

    def opened(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate the unit ``vectors`` away from the axis, stopping at a right angle to it.

        The angle between any two vectors grows by at most a factor of ``stretch``.
        """
        projections = (vectors @ self.axis)[:, None]
        orthogonal = vectors - projections * self.axis
        orthogonal_norms = np.linalg.norm(orthogonal, axis=1, keepdims=True)
        angles = np.arctan2(orthogonal_norms, projections)
        angles = np.maximum(angles, np.minimum(angles * self.stretch, np.pi / 2))
        return np.cos(angles) * self.axis + np.sin(angles) * orthogonal / np.where(
            orthogonal_norms, orthogonal_norms, 1
        )

    def least_cosine(self, cosine: float) -> float:
        """Return the worst-case similarity, after widening, of a pair with this ``cosine``."""
        return math.cos(math.acos(cosine) * self.stretch)


class _FilterConfig(NamedTuple):
    threshold: float
    recall: float
    filters: int


class _FilterBank:
    """Enough codes to reach the target recall for one vector dimension, identical in every task."""

    def __init__(self, length: int, design: _FilterConfig) -> None:
        random = np.random.default_rng(length)
        blocks = max(2, math.ceil(math.log(design.filters, _MAX_CODEWORDS)))
        size = math.ceil(design.filters ** (1 / blocks))
        dimension = (
            math.ceil(max(length, 4 * blocks) / _ROTATION_GROUP_SIZE)
            * _ROTATION_GROUP_SIZE
        )
        # A random rotation spreads vectors concentrated in a few coordinates across all blocks.
        self._rotation = _rotation(random, dimension)[:length]

        probes, orthogonal = _normalize(
            random.normal(size=(2, _PROBE_PAIRS, dimension))
        )
        orthogonal = _normalize(
            orthogonal - probes * (probes * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = (
            design.threshold * probes + math.sqrt(1 - design.threshold**2) * orthogonal
        )
        draw_code = partial(ProductCode.draw, random, dimension, blocks)
        while (
            collision_rate := draw_code(size).catch(probes, neighbors)
        ) < _MIN_COLLISION_RATE and size > 1:
            size //= 2
        num_codes = math.ceil(
            math.log(1 - design.recall) / math.log(1 - collision_rate)
        )
        # A vector whose norm is spread unevenly across blocks passes few filters. Each code first
        # rotates small groups of coordinates, so that no vector is unbalanced in every code.
        self._codes = [
            (_rotation(random, _ROTATION_GROUP_SIZE), draw_code(size))
            for _ in range(num_codes)
        ]

    def buckets(self, vectors: np.ndarray, scope_hashes: np.ndarray) -> Ragged:
        """Return a bucket key for each filter that each unit vector passes, salted by its scope."""
        rotated = vectors.astype(np.float32) @ self._rotation
        row_indices, filter_ids = [], []
        for code_idx, (group_rotation, code) in enumerate(self._codes):
            rotated_groups = rotated.reshape(-1, len(group_rotation)) @ group_rotation
            # Most vectors pass no filter of a given code. Use the nearest so the code is not wasted.
            rows, matched_ids = code.decode(
                rotated_groups.reshape(rotated.shape), or_nearest=True
            )
            row_indices.append(rows)
            filter_ids.append(matched_ids * len(self._codes) + code_idx)
        row_indices = np.concatenate(row_indices)
        keys = hash_pairs(
            scope_hashes[row_indices], np.concatenate(filter_ids).view(np.uint64)
        ).view(np.int64)
        lengths = np.bincount(row_indices, minlength=len(vectors))
        return Ragged(
            keys[np.argsort(row_indices, kind="stable")], lengths_to_offsets(lengths)
        )


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.999,
    filters_per_row: int = 2000,
    cell_rows: int = 1024,
    sample_rows: int = 1024,
) -> DataFrame:
    """Link ``embeddings`` whose cosine similarity, in double precision, is at least ``threshold``.

    If ``within`` names a column, only rows with the same non-null value in it are compared. A pair
    exactly at the threshold is found with probability about ``recall``, and closer pairs with
    higher probability. Pairs below the threshold are never linked. Each code has
    ``filters_per_row`` filters per row in the largest comparison group: higher values need more
    codes but yield fewer false-positive candidates. Each task verifies two cells of about
    ``cell_rows`` vectors at a time. The cone is estimated from at most ``sample_rows`` vectors,
    which affects speed but not recall.

    Returns ``vec_id``; ``n_links``, the number of directly linked vectors; ``component_id``, the
    smallest ID in the connected component; and ``kept``, which is true for the row with that ID.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Rows with a null ``vec_id`` are dropped, and the
    rest are deduplicated by ``vec_id``, keeping the greatest vector. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    content = F.struct(
        F.col("embedding").cast("array<double>").alias("vector"),
        (F.col(within).cast("string") if within else F.lit("")).alias("scope"),
    )
    vectors_df = deduplicate_by_id(
        embeddings.select(
            F.col("vec_id").cast("long").alias("id"), content.alias("content")
        )
    )
    scoped_df = vectors_df.where(F.col("content.scope").isNotNull())
    max_scope_rows, total_rows = (
        scoped_df.groupBy("content.scope")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    design = _FilterConfig(threshold, recall, filters_per_row * (max_scope_rows or 1))
    sample_df = (
        scoped_df.where(in_hash_sample(sample_rows, total_rows or 0, "id"))
        .orderBy("id")
        .limit(sample_rows)
    )
    cones = {
        vectors.shape[1]: Cone.around(_normalize(vectors), threshold)
        for _, vectors in _group_by_dimension(
            sample_df.toArrow()["content"].combine_chunks()
        )
        if len(vectors)
    }
    sketches_df = vectors_df.mapInArrow(
        partial(_compute_sketches, design, cones, cell_rows), linking.SKETCH_SCHEMA
    )
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + linking.ROUNDING_TOLERANCE
    verifiers = (
        partial(_verify, min_cosine) for min_cosine in (threshold, half_angle_cosine)
    )
    return linking.link_duplicates(sketches_df, vectors_df, *verifiers).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("root").alias("component_id"),
        (F.col("id") == F.col("root")).alias("kept"),
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _rotation(random: np.random.Generator, dimension: int) -> np.ndarray:
    return np.linalg.qr(random.normal(size=(dimension, dimension))).Q.astype(np.float32)


def _cap_height(dimension: int, fraction: float) -> float:
    """Return the cosine threshold of a cap that covers this ``fraction`` of the unit sphere."""
    angles = np.linspace(0, np.pi, 4096)
    area = np.cumsum(np.sin(angles) ** (dimension - 2))
    return math.cos(np.interp(fraction, area / area[-1], angles))


def _group_by_dimension(
    contents: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and rescaled vectors of the valid ``contents`` for each dimension."""
    vectors = Ragged.from_arrow(contents.field("vector"))
    lengths = vectors.lengths() * contents.field("scope").is_valid().to_numpy(
        zero_copy_only=False
    )
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = vectors.values[vectors.offsets[rows, None] + np.arange(length)]
        max_abs = abs(matrix).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        yield rows[is_valid], np.ldexp(
            matrix[is_valid], -np.frexp(max_abs[is_valid, None])[1]
        )


def _compute_sketches(
    design: _FilterConfig,
    cones: dict[int, Cone],
    cell_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filter_banks = {}
    for input_batch in batches:
        for start in range(0, len(input_batch), _BATCH_ROWS):
            batch = input_batch[start : start + _BATCH_ROWS]
            digests = [None] * len(batch)
            buckets = [None] * len(batch)
            for rows, vectors in _group_by_dimension(batch["content"]):
                length = vectors.shape[1]
                cone = cones.get(length) or Cone(np.zeros(length), stretch=1)
                if length not in filter_banks:
                    min_cosine = cone.least_cosine(design.threshold)
                    filter_banks[length] = _FilterBank(
                        length, design._replace(threshold=min_cosine)
                    )
                scope_hashes = (
                    hash_strings(batch["content"].field("scope").take(rows)) + length
                )
                bucket_keys = filter_banks[length].buckets(
                    cone.opened(_normalize(vectors)), scope_hashes
                )
                for i, row in enumerate(rows):
                    digests[row] = xxhash.xxh3_128_digest(
                        vectors[i], seed=int(scope_hashes[i])
                    )
                    buckets[row] = bucket_keys[i]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "digest": pa.array(digests, pa.binary()),
                    "load": np.full(len(batch), 1 / cell_rows),
                    "buckets": pa.array(buckets, pa.list_(pa.int64())),
                }
            )


def _verify(threshold: float, contents: pa.StructArray) -> np.ndarray:
    scope_ids = contents.field("scope").dictionary_encode().indices.to_numpy()
    is_similar = np.zeros((len(contents), len(contents)), bool)
    for rows, vectors in _group_by_dimension(contents):
        norms = np.linalg.norm(vectors, axis=1)
        is_similar[np.ix_(rows, rows)] = (
            vectors @ vectors.T / np.outer(norms, norms) >= threshold
        )
    return is_similar & (scope_ids[:, None] == scope_ids)
