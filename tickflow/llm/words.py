"""Word tokenization over batches of a task's rows.

A word is a run of characters other than ASCII whitespace. Words are dictionary-encoded so that
expensive operations run once per distinct word in a batch.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.llm.arrays import Ragged, lengths_to_offsets, run_starts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use tens of bytes of memory per byte of text.
TARGET_BATCH_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with words encoded as indices into a vocabulary."""

    codes: Ragged
    vocabulary: pa.StringArray

    def hashes(self) -> Ragged:
        return self.codes.with_values(hash_strings(self.vocabulary)[self.codes.values])

    def joined(self) -> pa.StringArray:
        """Join each row's words with single spaces."""
        offsets = self.codes.offsets.astype(np.int32)
        word_lists = pa.ListArray.from_arrays(
            offsets, self.vocabulary.take(self.codes.values)
        )
        return pc.binary_join(word_lists, " ")


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing them. Texts must not be null."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return TokenizedTexts(
        Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary
    )


def tokenize_letters(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters, keeping their combining marks."""
    words = split_words(texts)
    letters_only = pc.replace_substring_regex(
        words.vocabulary, r"^\PL+|[^\pL\pM]\PL*", " "
    )
    tokens = split_words(pc.utf8_lower(letters_only))
    return TokenizedTexts(words.codes.expand(tokens.codes), tokens.vocabulary)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds a few megabytes of ``text``."""
    for batch in batches:
        for start, stop in _batch_bounds(batch["text"]):
            yield batch[start:stop]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to batches of sanitized text, producing a column of type ``return_type``."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:stop]) for start, stop in _batch_bounds(texts)]
        )

    return apply_in_batches(sanitize_text(text))


def _batch_bounds(texts: pa.StringArray) -> Iterable[tuple[int, int]]:
    batch_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        // TARGET_BATCH_BYTES
    )
    return pairwise([*np.flatnonzero(run_starts(batch_ids)).tolist(), len(texts)])
