"""Tests for the command-line interface."""

import json

from fleetsieve.cli import main
from fleetsieve.sinks.database import Database, read_events
from fleetsieve.sources.tables import table_path
from tests.made_up import make_boundary_envelopes, delivery, stored
from tests.support import InputTables, assert_rows_equal


def write_boundary_deliveries(base_dir):
    tables = InputTables.write(
        base_dir / "in", deliveries=map(delivery, make_boundary_envelopes())
    )
    return table_path(tables.path, "deliveries")


def test_stream_once_loads_database_and_reports_metrics(spark, tmp_path, capsys):
    db_config = {
        "module": "sqlite3",
        "connect_args": {"database": str(tmp_path / "events.db")},
    }
    (tmp_path / "database.json").write_text(json.dumps(db_config))
    output_arg = f"--output={tmp_path}/out"
    checkpoint_arg = f"--checkpoint={tmp_path}/checkpoint"
    options = ["--once", f"--database={tmp_path}/database.json"]
    assert (
        main(
            [
                "stream",
                f"--source={write_boundary_deliveries(tmp_path)}",
                output_arg,
                checkpoint_arg,
                *options,
            ]
        )
        == 0
    )
    events_df = read_events(spark, Database(**db_config)).select(
        "event_id", "vehicle_id"
    )
    assert_rows_equal(events_df, [("A", "v1"), ("B", "v1"), ("C", "v2")])

    assert main(["metrics", output_arg]) == 0
    metrics = capsys.readouterr().out
    assert "telemetry_events_late 3\n" in metrics
    assert f"telemetry_watermark_lag_ms {305_000 - (400_000 - 30_001)}\n" in metrics


def test_stream_preserves_existing_target_rows(spark, tmp_path):
    existing_tables = InputTables.write(
        tmp_path / "history", stored_events=[stored("A", 0, vehicle_id="old")]
    )
    path_args = [f"--output={tmp_path}/out", f"--checkpoint={tmp_path}/checkpoint"]
    options = [
        "--once",
        f"--existing={table_path(existing_tables.path, 'stored_events')}",
    ]
    assert (
        main(
            [
                "stream",
                f"--source={write_boundary_deliveries(tmp_path)}",
                *path_args,
                *options,
            ]
        )
        == 0
    )
    events_df = spark.read.parquet(f"{tmp_path}/out/events").select(
        "event_id", "vehicle_id"
    )
    assert_rows_equal(events_df, [("A", "old"), ("B", "v1"), ("C", "v2")])


def test_backfill_loads_database(spark, tmp_path):
    db_config = {
        "module": "sqlite3",
        "connect_args": {"database": str(tmp_path / "events.db")},
    }
    (tmp_path / "database.json").write_text(json.dumps(db_config))
    path_args = [
        f"--source={write_boundary_deliveries(tmp_path)}",
        f"--output={tmp_path}/out",
    ]
    assert main(["backfill", *path_args, f"--database={tmp_path}/database.json"]) == 0
    events_df = read_events(spark, Database(**db_config)).select("event_id")
    assert_rows_equal(events_df, [("A",), ("B",), ("C",)])


def test_backfill_applies_policy_options(spark, tmp_path, capsys):
    path_args = [
        f"--source={write_boundary_deliveries(tmp_path)}",
        f"--output={tmp_path}/out",
    ]
    assert main(["backfill", *path_args, "--grace-ms=900000"]) == 0
    assert "telemetry_events_late 0\n" in capsys.readouterr().out


def test_archive_then_backfill_then_compact(spark, tmp_path, capsys):
    path_args = [f"--output={tmp_path}/raw", f"--checkpoint={tmp_path}/checkpoint"]
    assert (
        main(
            [
                "archive",
                f"--source={write_boundary_deliveries(tmp_path)}",
                *path_args,
                "--once",
            ]
        )
        == 0
    )
    assert (
        main(["backfill", f"--source={tmp_path}/raw", f"--output={tmp_path}/out"]) == 0
    )
    assert (
        main(
            ["compact", f"--source={tmp_path}/out/events", f"--output={tmp_path}/days"]
        )
        == 0
    )
    assert "3 events compacted" in capsys.readouterr().out
    compacted_df = spark.read.parquet(f"{tmp_path}/days").selectExpr(
        "event_id", "string(event_day)"
    )
    assert_rows_equal(compacted_df, [(event_id, "2024-01-01") for event_id in "ABC"])


def test_validate_exits_with_success(spark, tmp_path):
    assert (
        main(
            [
                "validate",
                f"--source={write_boundary_deliveries(tmp_path)}",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )


def test_list_describe_and_query_commands(spark, awkward, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "late_events" in capsys.readouterr().out
    assert main(["describe", "late_events"]) == 0
    assert "behind the watermark" in capsys.readouterr().out
    assert (
        main(["query", "late_events", f"--data={awkward.path}", f"--output={tmp_path}"])
        == 0
    )
    result_df, table_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("result", "tables")
    )
    assert result_df.count() == table_df.count() > 0 and "payload" in table_df.columns
