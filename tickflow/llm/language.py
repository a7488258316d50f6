"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language assigns a probability to every piece. The likelihood of a word is the sum over all of
its segmentations, computed in one pass by the forward algorithm. The probabilities are trained by
expectation maximization (EM), as in Kudo, "Subword Regularization" (2018).
"""

import base64
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tickflow.llm.frames import select_id_and_text, in_hash_sample, materialize
from tickflow.llm.words import split_batches, tokenize_letters, map_texts

UNDETERMINED = "und"

# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.05
# Long words are scored in chunks of _CHUNK_BYTES, and probabilities are scaled by _BYTE_SCALE per
# byte. Together these keep all sums within the range of a double.
_CHUNK_BYTES = 64
_BYTE_SCALE = 2.0**12
_CHUNKS_PER_LATTICE = 4096
# Prior probability that a text is in none of the trained languages.
_UNKNOWN_PRIOR = 1e-3


class Vocabulary(NamedTuple):
    """A byte trie of pieces. ``steps[i]`` encodes the edge to node i + 1 as 256 * parent + byte."""

    steps: pd.Index
    piece_at: np.ndarray
    piece_bytes: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> "Vocabulary":
        """Build a trie of ``pieces``, with single-byte fallbacks so any text can be segmented."""
        all_pieces = dict.fromkeys(
            chain(filter(None, pieces), (bytes([byte]) for byte in range(256)))
        )
        piece_ids = {piece: i for i, piece in enumerate(all_pieces)}
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        return cls(
            pd.Index(
                [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes], np.int32),
            np.array([min(len(piece), _CHUNK_BYTES) for piece in piece_ids], np.uint8),
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, in which each line starts with a base64-encoded piece."""
        lines = Path(path).read_bytes().splitlines()
        return cls.of([base64.b64decode(line.split()[0]) for line in lines if line])


class LanguageModel(NamedTuple):
    """Per-language unigram models. ``probabilities`` has shape (pieces, languages)."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray


def train(
    docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 2500,
    passes: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the full texts of ``docs``, using the ``lang`` column as the label.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many.
    Rows with a null ``lang`` are ignored, and duplicate rows are counted each time. The model
    stores one probability per piece and language, so more than ``max_languages`` languages raises
    ``ValueError``.
    """
    labelled = select_id_and_text(docs, F.col("lang").cast("string")).where(
        F.col("lang").isNotNull()
    )
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    vocab_size = len(vocabulary.piece_bytes)
    probabilities = np.full((vocab_size, len(doc_counts)), 1 / vocab_size)
    if doc_counts:
        language_idx = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        ).cast("int")
        total = F.lit(list(doc_counts.values()))[language_idx]
        sample = labelled.where(
            in_hash_sample(documents_per_language, total, "doc_id", "text")
        )
        word_counts = sample.select(language_idx.alias("language"), "text").mapInArrow(
            _count_words, "language int, word string, count long"
        )
        word_counts = materialize(
            word_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
        )
        for _ in range(passes):
            probabilities = _run_em_step(word_counts, vocabulary, probabilities)
    counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        vocabulary, list(doc_counts), counts / counts.sum(), probabilities
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the posterior probability of the most likely language, normalized over all trained
    languages and a uniform model for unknown ones. Only letters are scored, ignoring case. Ties go
    to the language that sorts first.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Null texts
    and texts without letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. No shuffle is required.
    """
    return docs.select("doc_id", _predict_language(model).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``identify`` score exceeds ``min_score``, preserving all columns."""
    return docs.where(_predict_language(model)["score"] > min_score)


def log_likelihoods(
    vocabulary: Vocabulary, probabilities: np.ndarray, words: pa.StringArray
) -> np.ndarray:
    """Return the log-likelihood of each word under each column of ``probabilities``.

    Each word is prefixed with a space, and its likelihood is summed over all segmentations.
    """
    weights = _scale_probabilities(vocabulary, probabilities)
    result = np.zeros((len(words), weights.shape[1]))
    for word_idx, lattice in _build_lattices(vocabulary, words):
        log_scale = (lattice.finals - lattice.initials) * np.log(_BYTE_SCALE)
        np.add.at(
            result,
            word_idx,
            np.log(lattice.forward(weights)[lattice.finals]) - log_scale[:, None],
        )
    return result


class _Lattice:
    """A segmentation lattice over byte strings: one node per byte boundary, one arc per piece."""

    def __init__(self, vocabulary: Vocabulary, strings: Ragged) -> None:
        string_idx = strings.owners()
        string_ends = strings.offsets[1:][string_idx]
        starts = np.arange(len(strings.values))
        nodes, length, arcs = np.zeros_like(starts), 0, []
        while len(starts):
            nodes = (
                vocabulary.steps.get_indexer(
                    nodes * 256 + strings.values[starts + length]
                )
                + 1
            )
            length += 1
            pieces = vocabulary.piece_at[nodes]
            match_starts = starts[pieces >= 0]
            tails = match_starts + string_idx[match_starts]
            arcs.append((tails, tails + length, pieces[pieces >= 0]))
            can_extend = (nodes > 0) & (starts + length < string_ends[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        self.tails, self.heads, self.pieces = map(
            np.concatenate, zip(*arcs, strict=True)
        )
        self.initials = strings.offsets[:-1] + np.arange(len(strings))
        self.finals = self.initials + strings.lengths()
        self._depths = concat_ranges(0, strings.lengths() + 1).astype(np.uint8)

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of all paths to each node from the start of its string."""
        return self._sweep(weights, self.initials, self.tails, self.heads, self._depths)

    def expected_uses(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighting strings by ``counts``."""
        reverse_depths = _CHUNK_BYTES - self._depths
        alpha = self.forward(weights)
        beta = self._sweep(weights, self.finals, self.heads, self.tails, reverse_depths)
        totals = np.repeat(alpha[self.finals] / counts, self.finals - self.initials + 1)
        arc_counts = (
            alpha[self.tails]
            * weights[self.pieces]
            * beta[self.heads]
            / totals[self.tails]
        )
        return np.bincount(self.pieces, arc_counts, len(weights))

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        totals = np.zeros((len(depths), *weights.shape[1:]))
        totals[start_nodes] = 1
        order = np.argsort(depths[sources], kind="stable")
        # Arcs leaving the same depth have distinct targets, so one vectorized update is safe.
        for start, end in pairwise(lengths_to_offsets(np.bincount(depths[sources]))):
            arcs = order[start:end]
            path_weights = totals.take(sources[arcs], axis=0) * weights.take(
                self.pieces[arcs], axis=0
            )
            totals[targets[arcs]] = totals.take(targets[arcs], axis=0) + path_weights
        return totals


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[np.ndarray, _Lattice]]:
    """Split ``words`` into chunks and yield bounded-size lattices with each chunk's word index."""
    prefixed = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
    word_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    data = np.frombuffer(prefixed.buffers()[2] or b"", np.uint8)
    chunk_counts = -(-np.diff(word_offsets) // _CHUNK_BYTES)
    word_idx = np.repeat(np.arange(len(words)), chunk_counts)
    chunk_offsets = np.append(
        word_offsets[word_idx] + concat_ranges(0, chunk_counts) * _CHUNK_BYTES,
        word_offsets[-1],
    )
    for start in range(0, len(word_idx), _CHUNKS_PER_LATTICE):
        offsets = chunk_offsets[start : start + _CHUNKS_PER_LATTICE + 1]
        strings = Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])
        yield word_idx[start : start + _CHUNKS_PER_LATTICE], _Lattice(
            vocabulary, strings
        )


def _scale_probabilities(
    vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    return (
        probabilities * (_BYTE_SCALE ** vocabulary.piece_bytes.astype(float))[:, None]
    )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in pc.unique(batch["language"]):
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in chain.from_iterable(
        map(_group_by_language, split_batches(batches))
    ):
        codes, words = tokenize_letters(batch["text"])
        counts = np.bincount(codes.values, minlength=len(words))
        yield pa.record_batch(
            {
                "language": np.full(len(words), language, np.int32),
                "word": words,
                "count": counts,
            }
        )


def _run_em_step(
    word_counts: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, aggregating the expected piece counts in Spark."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _scale_probabilities(vocabulary, probabilities).T.copy()
        piece_counts = np.zeros_like(probabilities)
        for language, batch in chain.from_iterable(map(_group_by_language, batches)):
            counts = batch["count"].to_numpy()
            for word_idx, lattice in _build_lattices(vocabulary, batch["word"]):
                piece_counts[:, language] += lattice.expected_uses(
                    weights[language], counts[word_idx]
                )
        flat_idx = np.flatnonzero(piece_counts)
        yield pa.record_batch({"cell": flat_idx, "uses": piece_counts.flat[flat_idx]})

    sums = (
        word_counts.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    piece_counts = np.zeros_like(probabilities)
    piece_counts.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    piece_counts += 1 / len(piece_counts)
    return (1 - _SMOOTHING) * piece_counts / piece_counts.sum(
        axis=0
    ) + _SMOOTHING / len(piece_counts)


def _predict_language(model: LanguageModel) -> Column:
    return map_texts(
        partial(_predict_slice, model), "text", "lang_pred string, score double"
    )


def _predict_slice(model: LanguageModel, texts: pa.Array) -> pa.Array:
    codes, words = tokenize_letters(texts)
    unknown_probs = np.full(len(model.probabilities), 1 / len(model.probabilities))
    probabilities = np.column_stack([unknown_probs, model.probabilities])
    word_scores = log_likelihoods(model.vocabulary, probabilities, words)
    text_idx = codes.owners()
    log_joint = np.log([_UNKNOWN_PRIOR, *model.priors]) + np.column_stack(
        [
            np.bincount(text_idx, column[codes.values], len(texts))
            for column in word_scores.T.copy()
        ]
    )
    log_marginal = np.logaddexp.reduce(log_joint, axis=1)
    # Reuse the first column for "undetermined", chosen only if no language has a finite score.
    log_joint[:, 0] = log_joint[codes.lengths() == 0] = -np.inf
    labels = pa.array([UNDETERMINED, *model.languages]).take(log_joint.argmax(axis=1))
    score = np.exp(log_joint.max(axis=1) - log_marginal)
    return pa.StructArray.from_arrays([labels, pa.array(score)], ["lang_pred", "score"])
