"""Toxicity scoring with a factorization machine over hashed terms.

Based on Rendle, "Factorization Machines" (2010). Each term has a linear weight and a short vector
of latent factors, and each pair of terms in a text contributes the inner product of their vectors.
This captures interactions that a linear model cannot, such as a harsh word being toxic alongside
the name of a group but not on its own.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.arrays import Ragged, lengths_to_offsets, run_starts
from tickflow.llm.frames import (
    select_id_and_text,
    in_hash_sample,
    deduplicate_by_id,
    materialize,
)
from tickflow.llm.words import hash_strings, tokenize_letters, map_texts

_HASH_BITS = 28
# Word prefixes of these lengths are also terms, so inflected forms share features.
_STEM_LENGTHS = (4, 5, 6)
# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# Minimum document frequency to keep a term for interactions when it is not predictive on its own.
_MIN_CONTEXT_EXAMPLES = 20
_SKETCH_TERMS = 8

_BATCH_ROWS = 256
_TRAINING_STEPS = 1500
_WEIGHT_RATE, _FACTOR_RATE = 0.05, 0.003
_WEIGHT_PENALTY, _FACTOR_PENALTY = 1.0, 10.0


class ToxicityModel(NamedTuple):
    """Sorted hashed ``terms``, each with an entry in ``weights`` and a row in ``factors``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the toxicity probability for each row of a multi-hot term matrix."""
        factor_sums = features @ self.factors
        linear_coefs = self.weights - (self.factors**2).sum(axis=1) / 2
        logits = self.bias + features @ linear_coefs + (factor_sums**2).sum(axis=1) / 2
        return (1 + np.tanh(logits.astype(float) / 2)) / 2


def train(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 8,
    max_examples: int = 50_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Train on the full text of the ``docs`` that have a ``toxic`` label (1 or 0) in ``labels``.

    Labels are downsampled to about ``max_examples`` if there are more. Spark counts terms across
    all examples and selects up to ``max_terms``: first those individually associated with toxicity,
    then the most frequent, which may be predictive in pairs. A single task fits the model on one
    bit per example and selected term (13 MB with the defaults). Each term has ``rank`` factors.

    Null and unmatched labels are ignored, and texts are approximately deduplicated. Rows that share
    a ``doc_id`` form one example, which is toxic if any of its labels is. With no training
    examples, the model scores every text 0.5.
    """
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    sample = labels.where(in_hash_sample(max_examples, labels.count(), "doc_id"))
    sample = sample.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    # The sample size is bounded, so broadcast it to avoid shuffling the documents.
    labelled = select_id_and_text(docs).join(F.broadcast(sample), "doc_id")
    term_hashes = map_texts(_hash_terms, "text", "array<int>").alias("terms")
    examples = _drop_near_duplicates(
        deduplicate_by_id(materialize(labelled.select("doc_id", "toxic", term_hashes)))
    )
    terms, penalties = _select_terms(examples, max_terms)

    @F.arrow_udf("binary")
    def pack_features(term_lists: pa.Array) -> pa.Array:
        blocks = _iter_multi_hot_blocks(
            _lookup_term_indices(terms, Ragged.from_arrow(term_lists)), len(terms)
        )
        rows = [
            row.tobytes() for block in blocks for row in np.packbits(block > 0, axis=1)
        ]
        return pa.array(rows, pa.binary())

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        targets = np.array([is_toxic for _, is_toxic, _ in rows], bool)
        bits = np.frombuffer(b"".join(row_bits for _, _, row_bits in rows), np.uint8)
        model = _fit(
            terms,
            penalties,
            bits.reshape(len(rows), -(-len(terms) // 8)),
            targets,
            rank,
        )
        yield pa.record_batch(
            {"values": [param.ravel().astype(np.float32) for param in model[1:]]}
        )

    packed = examples.select(
        "doc_id", "toxic", pack_features("terms").alias("bits")
    ).repartition(1)
    params = packed.mapInArrow(fit_partition, "values array<float>").toArrow()["values"]
    bias, weights, factors = (
        np.array(param, np.float32) for param in params.to_pylist()
    )
    return ToxicityModel(terms, bias, weights, factors.reshape(len(terms), rank))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is toxic.

    Terms are case-insensitive runs of letters and their stems, each counted once per text.
    Returns one row per input row, including duplicates and rows with a null ``doc_id``.
    Null or empty text scores the same as text with no known terms. No shuffle is required.
    """
    probability = map_texts(partial(_score_batch, model), "text", "double")
    return docs.select("doc_id", probability.alias("score"))


def _hash_words_and_stems(words: pa.StringArray) -> Ragged:
    """Hash each word and its stems."""
    terminated_words = pc.binary_join_element_wise(words, "", " ")
    hashes = [hash_strings(terminated_words)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            terminated_words, 0, stem_length
        ).dictionary_encode()
        hashes.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    terms = (np.column_stack(hashes) >> np.uint64(64 - _HASH_BITS)).astype(np.int32)
    return Ragged(terms.ravel(), np.arange(len(words) + 1) * len(hashes))


def _hash_terms(texts: pa.Array) -> pa.Array:
    codes, words = tokenize_letters(texts)
    terms = codes.expand(_hash_words_and_stems(words))
    keys = np.sort(terms.owners() << _HASH_BITS | terms.values)
    row_indices, distinct_terms = np.divmod(keys[run_starts(keys)], 1 << _HASH_BITS)
    lengths = np.bincount(row_indices, minlength=len(texts))
    return Ragged(
        distinct_terms.astype(np.int32), lengths_to_offsets(lengths)
    ).to_arrow()


def _lookup_term_indices(vocabulary: np.ndarray, terms: Ragged) -> Ragged:
    """Map each row's terms to their indices in ``vocabulary``, dropping out-of-vocabulary terms."""
    indices = pc.index_in(terms.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return terms.with_values(indices).where(indices >= 0)


def _iter_multi_hot_blocks(
    term_indices: Ragged, num_terms: int
) -> Iterator[np.ndarray]:
    """Yield the rows as dense multi-hot blocks."""
    row_indices = term_indices.owners()
    for start in range(0, len(term_indices), _BATCH_ROWS):
        stop = min(start + _BATCH_ROWS, len(term_indices))
        value_slice = slice(term_indices.offsets[start], term_indices.offsets[stop])
        block = np.zeros((stop - start, num_terms), np.float32)
        block[row_indices[value_slice] - start, term_indices.values[value_slice]] = 1
        yield block


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    codes, words = tokenize_letters(texts)
    term_indices = codes.expand(
        _lookup_term_indices(model.terms, _hash_words_and_stems(words))
    )
    blocks = _iter_multi_hot_blocks(term_indices, len(model.terms))
    return pa.array(np.concatenate([model.probabilities(block) for block in blocks]))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate examples that share a label and their lowest or highest term hashes.

    Keeps the smallest ``doc_id``. Without this step, every word in a heavily duplicated toxic text
    would appear significantly associated with toxicity.
    """
    sketch_cols = [
        F.slice(terms, 1, _SKETCH_TERMS)
        for terms in (F.col("terms"), F.reverse("terms"))
    ]
    sketches = examples.select("doc_id", "toxic", F.posexplode(F.array(*sketch_cols)))
    min_ids = sketches.groupBy("toxic", "pos", "col").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = materialize(
        min_ids.groupBy("doc_id").count().where(F.col("count") == len(sketch_cols))
    )
    return examples.join(F.broadcast(canonical_ids), "doc_id", "left_semi")


def _select_terms(examples: DataFrame, max_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms in sorted order and a regularization penalty for each.

    The penalty is the sampling noise in the term's gradient, which keeps frequent words from
    gaining weight by chance. It shrinks as the term's association with toxicity grows more
    significant.
    """
    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    base_rate = (num_toxic + 0.5) / (num_examples + 1)
    counts = (
        examples.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("seen"), F.count_if("toxic").alias("hits"))
    )
    doc_freq = F.col("seen")
    toxic_freq = F.col("hits")

    def g_component(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            2 * observed * F.log(observed / (doc_freq * expected_rate)), F.lit(0.0)
        )

    g_stat = g_component(toxic_freq, base_rate) + g_component(
        doc_freq - toxic_freq, 1 - base_rate
    )
    significance = F.when(
        (toxic_freq > doc_freq * base_rate) & (g_stat >= _SIGNIFICANCE_THRESHOLD),
        g_stat / _SIGNIFICANCE_THRESHOLD,
    )
    penalty = (
        F.sqrt(doc_freq * base_rate * (1 - base_rate))
        / F.coalesce(significance, F.lit(1.0)) ** 2
        / (num_examples + 1)
    )
    selected = (
        counts.where(significance.isNotNull() | (doc_freq >= _MIN_CONTEXT_EXAMPLES))
        .orderBy(significance.desc_nulls_last(), doc_freq.desc(), "term")
        .limit(max_terms)
        .select("term", penalty.cast("float").alias("penalty"))
        .toArrow()
        .sort_by("term")
    )
    return selected["term"].to_numpy(), selected["penalty"].to_numpy()


def _fit(
    terms: np.ndarray,
    penalties: np.ndarray,
    feature_bits: np.ndarray,
    targets: np.ndarray,
    rank: int,
) -> ToxicityModel:
    """Minimize the logistic loss with L1 regularization on weights and L2 on factors."""
    rng = np.random.default_rng(0)
    num_examples = len(targets)
    bias = np.log([(targets.sum() + 0.5) / (num_examples - targets.sum() + 0.5)])
    weights = np.zeros(len(terms), np.float32)
    factors = rng.normal(0, 0.01, (len(terms), rank)).astype(np.float32)
    model = ToxicityModel(terms, bias, weights, factors)
    bias_optimizer = _AdamOptimizer(bias, _WEIGHT_RATE)
    weight_optimizer = _AdamOptimizer(weights, _WEIGHT_RATE)
    factor_optimizer = _AdamOptimizer(factors, _FACTOR_RATE)
    for _ in range(_TRAINING_STEPS if len(terms) else 0):
        batch_indices = rng.choice(
            num_examples, min(num_examples, _BATCH_ROWS), replace=False
        )
        # Apply feature dropout at a rate of 1/8 to prevent co-adaptation between terms.
        keep_mask = np.bitwise_or.reduce(
            rng.integers(0, 256, (3, *feature_bits[batch_indices].shape), np.uint8)
        )
        features = np.unpackbits(
            feature_bits[batch_indices] & keep_mask, axis=1, count=len(terms)
        ).astype(np.float32)
        errors = (
            (model.probabilities(features) - targets[batch_indices])
            / len(batch_indices)
        ).astype(np.float32)
        weight_grad = errors @ features
        factor_grad = features.T @ (errors[:, None] * (features @ factors))
        factor_grad += (_FACTOR_PENALTY * penalties - weight_grad)[:, None] * factors

        bias_optimizer.step(errors.sum())
        l1_threshold = weight_optimizer.step(weight_grad) * _WEIGHT_PENALTY * penalties
        weights -= np.clip(weights, -l1_threshold, l1_threshold)
        factor_optimizer.step(factor_grad)
    return model


class _AdamOptimizer:
    """Adam-style optimizer that updates ``values`` in place, decaying the learning rate to zero."""

    def __init__(self, values: np.ndarray, learning_rate: float) -> None:
        self._values, self._rate = values, learning_rate
        self._taken = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Apply one update and return the effective step size for each parameter."""
        self._taken += 1
        self._mean += (gradient - self._mean) / min(self._taken, 10)
        self._square += (gradient**2 - self._square) / min(self._taken, 200)
        step_size = (
            self._rate
            * (1 - self._taken / _TRAINING_STEPS)
            / (np.sqrt(self._square) + 1e-6)
        )
        self._values -= step_size * self._mean
        return step_size
