"""Tests for object storage, tables and scratch space. All hosts and credentials are fake."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import (
    append_and_read_stream,
    assert_rows_equal,
    collect_rows,
    silver,
    make_trade,
)
from tickflow.queries import feed
from tickflow.schemas import SILVER
from tickflow.session import overridden
from tickflow.sources import scratch
from tickflow.sources.object_store import ObjectStore
from tickflow.sources.tables import Table
from tickflow.streaming import stages
from tickflow.streaming.lake import LAYERS
from tickflow.streaming.runtime import Sink, wait


def test_object_store_scopes_settings_to_bucket_and_hides_credentials_in_repr():
    store = ObjectStore("http://store.invalid", "made-up-id", "made-up-secret")
    assert store.settings("gold") == {
        "fs.s3a.bucket.gold.endpoint": "http://store.invalid",
        "fs.s3a.bucket.gold.path.style.access": "true",
        "fs.s3a.bucket.gold.access.key": "made-up-id",
        "fs.s3a.bucket.gold.secret.key": "made-up-secret",
    }
    assert "made-up" not in repr(store)
    with pytest.raises(ValueError, match="both"):
        ObjectStore("http://store.invalid", "made-up-id")


def test_each_layer_uses_separate_bucket(spark, data_dir, tmp_path):
    """Hadoop ViewFs maps s3a:// URIs to local directories, so no object store is needed."""
    settings = {
        "spark.tickflow.store.endpoint": "http://store.invalid",
        "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
        "fs.AbstractFileSystem.s3a.impl": "",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    for bucket in LAYERS:
        (tmp_path / bucket).mkdir()
        settings[f"fs.viewfs.mounttable.{bucket}.linkFallback"] = (
            tmp_path / bucket
        ).as_uri()
    with overridden(spark, settings):
        gold_df = feed.object_store_layers(spark, data_dir)
        assert all(path.startswith("s3a://gold/") for path in gold_df.inputFiles())
        assert_rows_equal(
            gold_df, collect_rows(feed.stream_all_layers(spark, data_dir))
        )
    assert spark.conf.get("fs.s3a.bucket.silver.endpoint") == "http://store.invalid"
    assert all((tmp_path / bucket / "checkpoints").is_dir() for bucket in LAYERS)


def test_batch_overwrite_rejects_streaming_table(spark, tmp_path):
    sink = Sink.under(str(tmp_path), "gold")
    wait(
        stages.start_gold(
            append_and_read_stream(spark, tmp_path / "in", [make_trade(0)]), sink
        )
    )
    with pytest.raises(ValueError, match="belongs to a stream"):
        Table(sink.path, SILVER).overwrite(silver(spark, []))


def test_writes_preserve_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    table = Table(f"{tmp_path}/in", SILVER)
    table.overwrite(silver(spark, [make_trade(0)]))
    wait(stages.start_sessions(table.stream(spark), Sink.under(str(tmp_path), "out")))
    assert spark.conf.getAll == original_conf


def test_materialized_data_uses_checkpoint_dir_and_survives_source_overwrite(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    table = Table(f"{tmp_path}/in", SILVER)
    table.overwrite(silver(spark, [make_trade(0)]))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = scratch.materialize(table.read(spark))
    table.overwrite(silver(spark, []))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert_rows_equal(materialized_df, [make_trade(0)])


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
