"""Tests for harmonic bin packing: lossless round trips, full bins per size class and low padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.helpers import make_documents, random_text, collect_rows
from tickflow.llm import packing
from tickflow.llm.queries import PACKING_TOKENIZER, tokenizer_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's e\u0301 ΟΔΟΣ İ\u00a0x\u2003y 😀 12<|endoftext|>.",
]
EDGE_CASE_TEXTS += ["a\x1cb \u0301", "\x01 a\x01b"]


def pack(spark, rows, name=PACKING_TOKENIZER, partitions=2, **options):
    docs = make_documents(spark, rows, partitions=partitions)
    return packing.pack(docs, tokenizer_file(name), **options)


def group_pieces(chunks, group_key, sort_key):
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[sort_key]):
        groups[chunk[group_key]].append(chunk)
    return list(groups.values())


def joined(chunks, offset_key):
    """Concatenate the token ids of ``chunks``, asserting that the chunks are contiguous."""
    token_ids = []
    for chunk in chunks:
        assert (
            chunk[offset_key] == len(token_ids)
            and 0 < chunk["length"] == len(chunk["ids"]) // 4
        )
        token_ids += np.frombuffer(chunk["ids"], "<u4").tolist()
    return tuple(token_ids)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_every_token_appears_in_exactly_one_chunk(spark, name):
    rng = random.Random(1)
    texts = [" ".join(random_text(i, rng.randrange(80))) for i in range(400)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, " ".join(random_text(0, 50_000))]))
    rows += [rows[0], rows[0], (1, "same id"), (None, "no id")]
    chunks = pack(spark, rows, name, capacity=256).toArrow().to_pylist()

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoded = [
        (i, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for i, text in rows
    ]
    chunks_by_row = group_pieces(chunks, "row_id", "start")
    assert Counter(
        (group[0]["doc_id"], joined(group, "start")) for group in chunks_by_row
    ) == Counter(encoded)
    assert all(
        group[-1]["start"] + group[-1]["length"] == group[0]["doc_tokens"]
        for group in chunks_by_row
    )

    sequence_lengths = sorted(
        len(joined(group, "offset"))
        for group in group_pieces(chunks, "sequence_id", "offset")
    )
    assert sequence_lengths[2] >= 0.95 * 256 and sequence_lengths[-1] <= 256


def test_size_class_determines_chunks_per_sequence(spark):
    # A text of n - 1 single-token words is n tokens long, including the EOS token.
    lengths = [60, 31, 30, 21, 20, 16, 17, 15, 13, 14, 15]
    rows = [(i, "a " * (length - 1)) for i, length in enumerate(lengths)]
    chunks = (
        pack(spark, rows, partitions=1, capacity=60, slack=0.5).toArrow().to_pylist()
    )
    bins = [
        [chunk["length"] for chunk in group]
        for group in group_pieces(chunks, "sequence_id", "offset")
    ]
    assert sorted(bins, key=len) == [
        [60],
        [31],
        [30, 21],
        [20, 16, 17],
        [15, 13, 14, 15],
    ]


def test_packing_is_independent_of_batch_size_and_row_order(spark):
    rows = [(i, " ".join(random_text(i, i % 9))) for i in range(300)]
    expected = sorted(collect_rows(pack(spark, rows, partitions=1, capacity=64)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        batched = collect_rows(pack(spark, rows[::-1], partitions=1, capacity=64))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(row[:6] + row[7:] for row in batched) == [
        row[:6] + row[7:] for row in expected
    ]
    assert (
        sorted(collect_rows(pack(spark, rows[::-1], partitions=1, capacity=64)))
        == expected
    )


def test_sequences_are_assembled_and_padded(spark):
    chunks_df = pack(spark, [(1, "a a"), (2, None)], partitions=1, capacity=6)
    ((_, token_ids, length, offsets),) = collect_rows(
        packing.assemble_sequences(chunks_df, capacity=6, pad_id=9)
    )
    (token_id,) = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER)).encode("a").ids
    assert np.frombuffer(token_ids, "<u4").tolist() == [token_id, token_id, 1, 1, 9, 9]
    assert (length, offsets) == (4, [0, 3])


def test_empty_input_produces_no_chunks(spark):
    assert collect_rows(pack(spark, [])) == []
