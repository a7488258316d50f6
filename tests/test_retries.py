"""Tests for task retries after a mid-task failure, such as executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_rows_equal, collect_rows
from tickflow.operators import refine, rejects
from tickflow.queries import feed_sql, realtime_sql
from tickflow.queries.dataset import BRONZE_TRADES, SILVER_TRADES
from tickflow.streaming import resends, stages
from tickflow.streaming.runtime import Sink, wait


def fail_first_attempt(df, marker_path):
    """Pass rows through; each task's first attempt then touches ``marker_path`` and fails."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise OSError("made-up loss of a task")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize(
    ("source", "start", "sql"),
    [
        (BRONZE_TRADES, stages.start_silver, feed_sql.STREAM_SILVER),
        (SILVER_TRADES, stages.start_gold, feed_sql.STREAM_GOLD),
        (
            SILVER_TRADES,
            resends.start_deduplicated_gold,
            realtime_sql.STREAM_DEDUP_GOLD,
        ),
    ],
    ids=["silver", "gold", "deduplicated gold"],
)
def test_stream_writes_exactly_once_with_task_retries(
    spark, data_dir, tmp_path, source, start, sql
):
    sink = Sink.under(str(tmp_path), "out")
    marker_path = tmp_path / "failed"
    wait(start(fail_first_attempt(source.stream(spark, data_dir), marker_path), sink))
    assert marker_path.exists()
    output_df = spark.read.parquet(sink.path).drop(
        "batch_id", "ingest_date", "window_date"
    )
    assert_matches_sql(output_df, data_dir, sql)


def test_dead_letter_sample_is_deterministic(spark, data_dir, tmp_path):
    dead_letters_df = refine.to_dead_letters(BRONZE_TRADES.read(spark, data_dir))
    reordered_df = fail_first_attempt(
        dead_letters_df.orderBy(F.rand()), tmp_path / "failed"
    )
    assert_rows_equal(
        rejects.sample(reordered_df), collect_rows(rejects.sample(dead_letters_df))
    )
