"""Jaccard similarity self-join on word n-grams, using MinHash LSH to generate candidates.

Two documents with similarity ``s`` agree on a MinHash value with probability ``s``, and on at least
one of ``bands`` bands of ``rows`` values with probability ``1 - (1 - s ** rows) ** bands``. Only
band hashes are shuffled to find candidates, and every link is verified on the full n-gram sets.

Pages that share a template can collide in the same buckets without being similar. Buckets too large
for one task are therefore split by their documents' rarest n-grams, with no loss of recall. This is
the prefix filter of Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins"
(2006).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm import linking
from tickflow.llm.arrays import (
    Ragged,
    hash_pairs,
    lengths_to_offsets,
    run_lengths,
    run_starts,
)
from tickflow.llm.frames import (
    select_id_and_text,
    with_merge_hint,
    deduplicate_by_id,
    materialize,
)
from tickflow.llm.words import split_batches, split_words

_CELL_BYTES = 4 << 20
_NGRAMS_AT_ONCE = 2048


class Banding(NamedTuple):
    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the longest bands that reach ``recall`` within ``max_hashes``.

        Longer bands produce fewer false-positive candidates.
        """
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 128,
    cell_rows: int = 512,
) -> DataFrame:
    """Link documents whose ``width``-word n-gram sets have Jaccard similarity >= ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Pairs below it are never linked. Words are not normalized, and n-grams
    are compared by 64-bit hash. Each task verifies two cells of about ``cell_rows`` documents at a
    time, or fewer if the documents are long.

    Returns ``doc_id``; ``class_id``, the minimum id in its connected component; ``n_links``, the
    number of directly linked documents; and ``kept``, whether it is its class's canonical document.

    A text with fewer than ``width`` words is treated as one n-gram. Null texts and texts without
    words are never linked. Rows with a null ``doc_id`` are dropped, and rows with the same
    ``doc_id`` are deduplicated, keeping the greatest text. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must be above 0 and at most 1, and width positive")
    banding = Banding.for_recall(threshold, recall, max_hashes)
    texts = deduplicate_by_id(select_id_and_text(docs))
    sketches = texts.mapInArrow(
        partial(_compute_sketches, width, banding, cell_rows), linking.SKETCH_SCHEMA
    )
    # Jaccard distance (1 - similarity) is a metric, so the triangle inequality applies.
    core_threshold = (1 + threshold) / 2 + linking.ROUNDING_TOLERANCE
    verifiers = (
        partial(_verify, width, cutoff) for cutoff in (threshold, core_threshold)
    )
    split_buckets = partial(_split_by_rare_ngrams, width, threshold, cell_rows)
    return linking.link_duplicates(
        sketches, texts.toDF("id", "content"), *verifiers, split_buckets
    ).select(
        F.col("id").alias("doc_id"),
        F.col("root").alias("class_id"),
        "n_links",
        (F.col("id") == F.col("root")).alias("kept"),
    )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Drop the rows that ``jaccard_join`` marked as duplicates, preserving all columns."""
    duplicate_ids = materialize(classes.where(~F.col("kept")).select("doc_id"))
    return docs.join(with_merge_hint(duplicate_ids), "doc_id", "left_anti").select(
        docs["*"]
    )


def _hash_ngrams(texts: pa.Array, width: int) -> Ragged:
    word_hashes = split_words(texts).hashes()
    lengths = word_hashes.lengths()
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    return Ragged(padded, lengths_to_offsets(lengths + pad_lengths)).windows(width)


def _compute_sketches(
    width: int, banding: Banding, cell_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 32-bit hashes, which are already well mixed.
    multipliers = np.random.default_rng(0).integers(
        0, 1 << 32, banding, np.uint32
    ) | np.uint32(1)
    for batch in split_batches(batches):
        ngrams = _hash_ngrams(batch["text"], width)
        has_ngrams = ngrams.lengths() > 0
        hashes = ngrams.values.astype(np.uint32)
        starts = ngrams.offsets[:-1][has_ngrams]
        keys = np.empty((len(starts), banding.bands), np.uint64)
        permuted = np.empty_like(hashes)
        for band, band_multipliers in enumerate(multipliers):
            key = np.full(len(starts), band, np.uint64)
            for multiplier in band_multipliers:
                np.multiply(hashes, multiplier, out=permuted)
                key = hash_pairs(key, np.minimum.reduceat(permuted, starts))
            keys[:, band] = key

        digests = [xxhash.xxh3_128_digest(ngrams[row]) for row in range(len(batch))]
        load = pc.binary_length(batch["text"]).to_numpy() / _CELL_BYTES
        buckets = Ragged(
            keys.ravel().view(np.int64), lengths_to_offsets(has_ngrams * banding.bands)
        )
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "digest": pa.array(digests, pa.binary(), mask=~has_ngrams),
                "load": np.clip(load, 1 / cell_rows, 1),
                "buckets": buckets.to_arrow(),
            }
        )


def _split_by_rare_ngrams(
    width: int, threshold: float, max_holders: int, texts: DataFrame
) -> DataFrame:
    """Build finer buckets of at most ``max_holders`` texts for ``linking.link_duplicates``.

    A text shares at least ``needed`` n-grams with any similar text. If both rank their shared
    n-grams by descending document frequency, the last one they have in common therefore has rank
    ``needed`` or later in both lists. If that n-gram is rare, the texts containing it form a
    bucket. Otherwise both texts remain in their LSH buckets.
    """
    postings = texts.toDF("id", "text").mapInArrow(
        partial(_build_postings, width, threshold), "ngram long, id long, needed int"
    )
    # N-grams that occur in the same set of documents map to the same bucket.
    doc_freqs = postings.groupBy("ngram").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("id")).alias("bucket")
    )
    shared = postings.join(
        with_merge_hint(materialize(doc_freqs.where(F.col("holders") > 1))), "ngram"
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("holders"), "ngram")
    )
    rarest = shared.withColumn("place", rank).where(F.col("place") >= F.col("needed"))
    is_rare = F.col("holders") <= max_holders
    return rarest.groupBy("id").agg(
        F.collect_set(F.when(is_rare, F.col("bucket"))).alias("finer"),
        F.bool_or(~is_rare).alias("stays"),
    )


def _build_postings(
    width: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes, text_idx = _distinct_ngrams(batch["text"], width)
        min_overlap = np.ceil(
            np.bincount(text_idx) * (threshold - linking.ROUNDING_TOLERANCE)
        ).astype(np.int32)
        ngrams = hashes.view(np.int64)
        ids = batch["id"].take(text_idx)
        yield pa.record_batch(
            {"ngram": ngrams, "id": ids, "needed": min_overlap[text_idx]}
        )


def _distinct_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram hash, text index) pairs as two arrays, sorted by hash."""
    ngrams = _hash_ngrams(texts, width)
    order = np.argsort(ngrams.values, kind="stable")
    hashes = ngrams.values[order]
    text_idx = ngrams.owners()[order]
    is_first = run_starts(hashes) | run_starts(text_idx)
    return hashes[is_first], text_idx[is_first]


def _verify(width: int, threshold: float, texts: pa.Array) -> np.ndarray:
    hashes, text_idx = _distinct_ngrams(texts, width)
    set_sizes = np.bincount(text_idx, minlength=len(texts))
    overlaps = _count_overlaps(
        Ragged(text_idx, lengths_to_offsets(run_lengths(run_starts(hashes)))),
        len(texts),
    )
    return overlaps / (set_sizes[:, None] + set_sizes - overlaps) >= threshold


def _count_overlaps(postings: Ragged, count: int) -> np.ndarray:
    """Count the n-grams shared by each pair of ``count`` texts, given n-gram posting lists."""
    shared = np.flatnonzero(postings.lengths() > 1)
    # Sort n-grams by first posting so each chunk spans few texts, unless all texts are similar.
    shared = shared[
        np.argsort(postings.values[postings.offsets[shared]], kind="stable")
    ]
    overlaps = np.zeros((count, count))
    for start in range(0, len(shared), _NGRAMS_AT_ONCE):
        ngrams = shared[start : start + _NGRAMS_AT_ONCE]
        chunk = Ragged(ngrams, np.arange(len(ngrams) + 1)).expand(postings)
        in_chunk = np.bincount(chunk.values, minlength=count) > 0
        incidence = np.zeros((in_chunk.sum(), len(chunk)), np.float32)
        incidence[lengths_to_offsets(in_chunk)[chunk.values], chunk.owners()] = 1
        overlaps[np.ix_(in_chunk, in_chunk)] += incidence @ incidence.T
    return overlaps
