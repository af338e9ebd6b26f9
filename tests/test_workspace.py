"""Tests for staging directories and log replay."""

from pathlib import Path

import pytest

from fleetsieve.filesystem import Folder
from fleetsieve.session import session_setting
from fleetsieve.sources import replay
from fleetsieve.sources.replay import Replay
from fleetsieve.sources.tables import table_path
from fleetsieve.streaming.telemetry_job import TelemetryJob
from fleetsieve.workspace import stage, temporary_stages
from tests.support import collect_dicts


@pytest.fixture
def shared(spark, tmp_path):
    """Configure and yield the checkpoint directory shared by all executors."""
    with session_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with session_setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            yield tmp_path


def list_parquet_files(directory: Path):
    return list(directory.rglob("*.parquet"))


def test_stage_writes_to_shared_directory(spark, shared):
    assert stage(spark.range(5), "numbers").count() == 5
    assert list_parquet_files(shared)


def test_temporary_stages_delete_only_their_own_files(spark, shared):
    (shared / "other.parquet").touch()
    stage(spark.range(3), "lasting")
    files_before = sorted(list_parquet_files(shared))
    with temporary_stages():
        assert stage(spark.range(5), "numbers").count() == 5
    assert sorted(list_parquet_files(shared)) == files_before


def test_micro_batch_with_hot_key_cleans_up_staging_files(spark, awkward, shared):
    source_path = table_path(awkward.path, "deliveries")
    TelemetryJob(
        spark, source_path, str(shared / "output"), str(shared / "checkpoint")
    ).catch_up()
    (run_dir,) = shared.glob("fleetsieve-*")
    assert not list(run_dir.iterdir())


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    root = tmp_path / "a b,c"
    names = ["version=1", "x,y", "{z}", "é %20"]
    assert Folder(spark, str(root)).names() == []
    root.mkdir()
    assert Folder(spark, str(root)).names() == []
    for name in names:
        (root / name).mkdir()
    for path in (str(root), f"file://{root}/"):
        assert sorted(Folder(spark, path).names()) == sorted(names)


def test_large_log_is_fully_replayed_in_ordered_batches(spark, shared, monkeypatch):
    monkeypatch.setattr(replay, "MAX_ROWS_PER_PARTITION", 10)
    log_df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 50, hash(id) % 100) + 0L AS arrival_ms"
    )
    arrival_batches, seen_ids = [], set()
    with Replay(log_df) as log_replay:
        for _ in log_replay:
            replayed_rows = collect_dicts(spark.read.parquet(log_replay.path))
            arrival_batches.append(
                [
                    row["arrival_ms"]
                    for row in replayed_rows
                    if row["id"] not in seen_ids
                ]
            )
            seen_ids = {row["id"] for row in replayed_rows}

    assert len(arrival_batches) == 12 and len(replayed_rows) == len(seen_ids) == 900
    non_empty_batches = [batch for batch in arrival_batches if batch]
    assert all(
        max(earlier) < min(later)
        for earlier, later in zip(non_empty_batches, non_empty_batches[1:])
    )
    assert not list_parquet_files(shared)
