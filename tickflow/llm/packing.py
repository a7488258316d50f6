"""Harmonic bin packing of tokenized documents into training sequences.

Based on Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985). A piece is in size class
``j`` if its length is greater than ``capacity / (j + 1)`` and at most ``capacity / j``, and a
sequence of class ``j`` holds exactly ``j`` such pieces. Each partition is packed independently with
one open sequence per class, so packing needs no shuffle and memory does not grow with the data.
"""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickflow.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
)
from tickflow.llm.frames import select_id_and_text
from tickflow.llm.words import split_batches, split_words

_PIECES_SCHEMA = (
    "doc_id long, row_id long, doc_tokens long, start long, length long, ids binary,"
    " sequence_id long, offset long"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 500_000
# Words per tokenizer call. They are joined into one string with a control character after each.
_WORDS_PER_BATCH = 128
_WORD_SEPARATOR = " \x01 "
# Row and sequence ids store the partition id above this many low bits.
_LOCAL_BITS = 33


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    slack: float = 0.05,
) -> DataFrame:
    """Tokenize ``docs``, split them into pieces and assign each piece a position in a sequence.

    A document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds
    ``capacity`` or would leave more than a ``slack`` fraction of its size class's slot empty.
    Pieces still buffered at the end are concatenated and split at ``capacity``. The padding
    fraction is therefore at most ``slack``, except in the last sequence of each partition.

    Returns one row per piece: ``doc_id``; ``row_id``, which distinguishes duplicate rows;
    ``doc_tokens``; the piece's ``start`` in its document; its ``length``; its ``ids`` as
    little-endian unsigned 32-bit integers; ``sequence_id``; and its ``offset`` in that sequence.

    Every row is packed, including duplicates and rows with a null ``doc_id``. A null or empty text
    encodes to just ``end_id``, and empty input returns no pieces. The result depends on
    partitioning but not on row order within a partition, so task retries are deterministic.
    """
    if capacity < 1 or not 0 <= slack <= 1:
        raise ValueError("capacity must be positive, and slack between 0 and 1")
    # Python workers reuse broadcast values across tasks, so an encoder cached there is reused too.
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    max_lengths = _max_fitting_lengths(capacity, slack)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << _LOCAL_BITS
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(
                broadcast.value["definition"], end_id
            )
        encoder = broadcast.value["encoder"]
        bins = _Bins(capacity, row_id)
        for batch in split_batches(batches):
            yield bins.fill(
                _split_documents(
                    batch["doc_id"], row_id, encoder.encode(batch["text"]), max_lengths
                )
            )
            row_id += len(batch)
        yield from bins.close()

    sorted_df = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return sorted_df.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``pieces`` returned by ``pack`` into padded training sequences.

    Returns ``sequence_id``, the ``ids`` padded to ``capacity``, their ``length`` without padding,
    and the ``offsets`` at which pieces start, for the attention mask.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped_df.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if the model encodes words independently."""

    def __init__(self, definition: str, end_id: int) -> None:
        # Spark gives each task one core, so a thread pool would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._fence = self._tokenize(_WORD_SEPARATOR)
        self._end_id = end_id
        self._known_words = pa.array([], pa.string())
        self._known_ids = Ragged(np.empty(0, _TOKEN_ID_DTYPE), lengths_to_offsets([]))

    def encode(self, texts: pa.StringArray) -> Ragged:
        tokens = (
            self._by_words(texts)
            if self._is_wordwise
            else self._apart(texts.to_pylist())
        )
        ids = np.insert(tokens.values, tokens.offsets[1:], self._end_id)
        return Ragged(ids, lengths_to_offsets(tokens.lengths() + 1))

    def _by_words(self, texts: pa.StringArray) -> Ragged:
        codes, words = split_words(texts)
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(new_words))
        new_words_np = new_words.to_numpy(zero_copy_only=False)
        batches = (
            new_words_np[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        lookup = Ragged.stack([self._known_ids, *map(self._together, batches)])
        # Common words appear early, so a full cache is left as is, without eviction.
        if len(self._known_words) < _WORD_CACHE_SIZE:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                lookup,
            )
        return codes.with_values(indices[codes.values]).expand(lookup)

    def _together(self, words: Sequence[str]) -> Ragged:
        """Tokenize all words in one call, or one by one if the separator token is ambiguous."""
        ids = self._tokenize(_WORD_SEPARATOR.join([*words, ""]))
        separators = np.flatnonzero(ids == self._fence) if len(self._fence) == 1 else []
        if len(separators) != len(words):
            return self._apart(words)
        return Ragged(
            np.delete(ids, separators),
            np.append(0, separators - np.arange(len(separators))),
        )

    def _apart(self, texts: Sequence[str]) -> Ragged:
        rows = [self._tokenize(text) for text in texts]
        return Ragged(
            np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
        )

    def _tokenize(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


class _Bins:
    """Buffer for the open sequences of one partition, at most one per size class."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self._capacity = capacity
        self._next_id = first_id
        self._waiting: list[pa.RecordBatch] = []

    def fill(self, new_pieces: pa.RecordBatch) -> pa.RecordBatch:
        """Add pieces and return those in completed sequences, buffering the rest."""
        pieces = pa.concat_batches([*self._waiting, new_pieces])
        classes = self._capacity // pieces["length"].to_numpy()
        order = np.argsort(classes, kind="stable")
        classes = classes[order]
        counts = run_lengths(run_starts(classes))
        rank = concat_ranges(0, counts)
        class_counts = np.repeat(counts, counts)
        is_full = rank < class_counts - class_counts % classes
        self._waiting = [pieces.take(order[~is_full])]
        return self._place(
            pieces.take(order[is_full]), opens=(rank % classes == 0)[is_full]
        )

    def close(self) -> Iterator[pa.RecordBatch]:
        """Flush buffered pieces, concatenating them to avoid padding a sequence per size class."""
        for pieces in self._waiting:
            bounds = lengths_to_offsets(pieces["length"].to_numpy())
            splits = np.union1d(bounds, np.arange(0, bounds[-1], self._capacity))
            piece_indices = np.searchsorted(bounds, splits[:-1], side="right") - 1
            start = (
                pieces["start"].to_numpy()[piece_indices]
                + splits[:-1]
                - bounds[piece_indices]
            )
            ids = Ragged(
                np.frombuffer(b"".join(pieces["ids"].to_pylist()), _TOKEN_ID_DTYPE),
                splits,
            )
            batch = _build_piece_batch(
                pieces.select(["doc_id", "row_id", "doc_tokens"]),
                piece_indices,
                start,
                ids,
            )
            yield self._place(batch, opens=splits[:-1] % self._capacity == 0)

    def _place(self, pieces: pa.RecordBatch, opens: np.ndarray) -> pa.RecordBatch:
        offsets = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
        sequence_indices = np.cumsum(opens) - 1
        batch = pieces.append_column(
            "sequence_id", pa.array(self._next_id + sequence_indices)
        )
        self._next_id += int(opens.sum())
        return batch.append_column(
            "offset", pa.array(offsets - offsets[opens][sequence_indices])
        )


def _max_fitting_lengths(capacity: int, slack: float) -> np.ndarray:
    """Map each length up to ``capacity`` to its longest prefix filling a slot within ``slack``."""
    lengths = np.arange(capacity + 1)
    used_tokens = lengths * (capacity // np.maximum(lengths, 1))
    return np.maximum.accumulate(
        np.where(used_tokens >= (1 - slack) * capacity, lengths, 0)
    )


def _split_documents(
    doc_ids: pa.Array, first_row_id: int, tokens: Ragged, max_lengths: np.ndarray
) -> pa.RecordBatch:
    capacity = len(max_lengths) - 1
    lengths = tokens.lengths()
    num_full, remaining = np.divmod(lengths, capacity)
    splits = [
        np.repeat(tokens.offsets[:-1], num_full) + concat_ranges(0, num_full) * capacity
    ]
    while remaining.any():
        splits.append((tokens.offsets[1:] - remaining)[remaining > 0])
        remaining = remaining - max_lengths[remaining]
    bounds = np.sort(np.concatenate([*splits, tokens.offsets[-1:]]))
    doc_indices = np.searchsorted(tokens.offsets, bounds[:-1], side="right") - 1
    documents = pa.record_batch(
        {
            "doc_id": doc_ids,
            "row_id": first_row_id + np.arange(len(lengths)),
            "doc_tokens": lengths,
        }
    )
    start = bounds[:-1] - tokens.offsets[doc_indices]
    return _build_piece_batch(
        documents, doc_indices, start, Ragged(tokens.values, bounds)
    )


def _build_piece_batch(
    documents: pa.RecordBatch, doc_indices: np.ndarray, start: np.ndarray, ids: Ragged
) -> pa.RecordBatch:
    offsets = (ids.offsets * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.values)]
    return (
        documents.take(doc_indices)
        .append_column("start", pa.array(start))
        .append_column("length", pa.array(ids.lengths()))
        .append_column("ids", pa.Array.from_buffers(pa.binary(), len(ids), buffers))
    )
