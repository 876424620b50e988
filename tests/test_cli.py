import json
import shutil

import pytest

from rosterline import cli
from rosterline.sources.store import Store
from tests.samples import csv_text, day, record, values, write_folder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_batch_exit_code_reflects_quality_gate(spark, tmp_path, capsys):
    input_dir = tmp_path / "files"
    store_path = str(tmp_path / "store")
    input_dir.mkdir()
    (input_dir / "one.csv").write_text(csv_text([record(1)]))
    command = ["batch", "--files", str(input_dir), "--store", store_path]
    assert (
        cli.main([*command, "--run-id", "one", "--run-at", "2026-01-01T08:00+02:00"])
        == 0
    )
    assert values(Store(spark, store_path)["history"].read(), "valid_from") == [day(1)]

    (input_dir / "two.csv").write_text(csv_text([record(2), record(2)]))
    assert cli.main([*command, "--alert-to", "team@alerts.example"]) == cli.GATE_FAILED
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert "bronze.bronze_record_key.unique" in report["failed_checks"]
    assert json.loads(report["alert"])["recipients"] == ["team@alerts.example"]


def test_since_option_skips_older_batches(spark, tmp_path):
    data_dir = write_folder(
        tmp_path / "data", raw_provider=[record(1), record(2, batch_at=day(2))]
    )
    table_path = f"{data_dir}/raw_provider.parquet"
    store_path = str(tmp_path / "store")
    assert (
        cli.main(
            [
                "batch",
                "--table",
                table_path,
                "--since",
                "2026-01-02",
                "--store",
                store_path,
            ]
        )
        == 0
    )
    assert values(
        Store(spark, store_path)["bronze"].read(), "source_record_number"
    ) == [2]


def test_job_writes_output(spark, tmp_path):
    data_dir = write_folder(tmp_path / "data", raw_provider=[record(1), record(4)])
    output_path = str(tmp_path / "gaps")
    assert (
        cli.main(
            ["job", "record_number_gaps", "--data", data_dir, "--output", output_path]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "gap_start", "gap_end") == [(2, 3)]


def test_stream_processes_all_available_input(spark, tmp_path):
    data_dir = write_folder(tmp_path / "data", raw_provider=[record(1), record(2)])
    inbox_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    inbox_dir.mkdir()
    shutil.copy(f"{data_dir}/raw_provider.parquet", inbox_dir)
    assert (
        cli.main(["stream", "bronze", "--inbox", str(inbox_dir), "--store", store_path])
        == 0
    )
    assert Store(spark, store_path)["bronze"].read().count() == 2


def test_list_prints_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("provider_dimension ") for line in lines)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("command", ["batch", "build"])
def test_full_refresh_with_since_option_is_rejected(tmp_path, capsys, command):
    options = ["--table", "any", "--store", str(tmp_path), "--since", "2026-01-02"]
    with pytest.raises(SystemExit, match="2"):
        cli.main([command, *options, "--full-refresh"])
    assert "would drop all earlier data" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_batch_steps_and_reports_run_as_subcommands(spark, tmp_path):
    data_dir = write_folder(tmp_path / "data", raw_provider=[record(1), record(None)])
    store_args = ["--store", str(tmp_path / "store")]
    output_path = str(tmp_path / "versions")
    assert (
        cli.main(["build", "--table", f"{data_dir}/raw_provider.parquet", *store_args])
        == 0
    )
    assert cli.main(["gate", *store_args]) == cli.GATE_FAILED
    assert [
        cli.main([name, *store_args]) for name in ("recover", "snapshot", "audit")
    ] == [0, 0, 0]
    assert (
        cli.main(["reload", "--table", f"{data_dir}/raw_provider.parquet", *store_args])
        == 0
    )
    assert (
        cli.main(
            ["report", "provider_history_report", *store_args, "--output", output_path]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "version_number", "is_open") == [
        (1, True)
    ]


def test_freshness_command_fails_only_for_overdue_feed(tmp_path, capsys):
    table_path = (
        f"{write_folder(tmp_path, raw_provider=[record()])}/raw_provider.parquet"
    )
    assert (
        cli.main(["freshness", "--table", table_path, "--run-at", "2026-01-03T05:00"])
        == 0
    )
    assert json.loads(capsys.readouterr().out)["status"] == "warn"
    overdue_args = [
        "freshness",
        "--table",
        table_path,
        "--run-at",
        "2026-01-03T05:00:01",
    ]
    assert cli.main(overdue_args) == cli.FEED_OVERDUE
