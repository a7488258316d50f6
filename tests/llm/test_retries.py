"""Tests for the corpus operators under task retries, such as after an executor is lost."""

from functools import partial

import pytest

from tests.llm.helpers import collect_rows
from tests.test_retries import fail_first_attempt
from tickflow.llm import minhash, mixing, packing, queries, substrings


def pack(docs):
    return packing.pack(docs, queries.tokenizer_file(queries.PACKING_TOKENIZER))


@pytest.mark.parametrize(
    "operator",
    [
        pack,
        partial(mixing.mix, **queries.MIX_OPTIONS),
        minhash.jaccard_join,
        substrings.remove_repeats,
    ],
    ids=["packing", "mixing", "Jaccard join", "substrings"],
)
def test_task_retries_do_not_change_result(spark, data_dir, tmp_path, operator):
    docs = queries.read_table(spark, data_dir, "documents")
    failure_marker = tmp_path / "failed"
    retried_results = collect_rows(
        fail_first_attempt(operator(docs), failure_marker)
    ), collect_rows(operator(fail_first_attempt(docs, failure_marker)))
    assert failure_marker.exists()
    assert (
        sorted(retried_results[0])
        == sorted(retried_results[1])
        == sorted(collect_rows(operator(docs)))
    )
