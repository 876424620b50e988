"""CLI for batch runs and their individual stages, repairs, reports, streams and built-in jobs."""

import argparse
import inspect
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from rosterline import batch
from rosterline.batch.landing import land_files
from rosterline.catalog import discover_jobs
from rosterline.functions import timestamp
from rosterline.reports.stored import REPORTS, report
from rosterline.session import build_session
from rosterline.sources.store import Store
from rosterline.sources.tables import read_table
from rosterline.streaming import writers

# Distinct from the exit codes for a crash (1) and a usage error (2), since retrying won't help.
GATE_FAILED = 3
FEED_OVERDUE = 4

_STREAMS = {
    "bronze": writers.bronze_log,
    "route": writers.routed_records,
    "dimension": writers.current_dimension,
    "history": writers.provider_history,
    "file-quality": writers.file_quality,
    "reject-windows": writers.reject_windows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "since", None):
        if options.full_refresh:
            parser.error("--since with --full-refresh would drop all earlier data")
        if options.files:
            parser.error("--since needs --table, since files have no batch times")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rosterline").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rosterline", description="Provider master data jobs."
    )
    subparsers = parser.add_subparsers(required=True)

    store, feed, run, alert, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    store.add_argument("--store", required=True, help="where the tables are kept")
    source = feed.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--table", help="the feed, as a Parquet path or a catalog table"
    )
    source.add_argument("--files", help="the feed, as a folder of CSV files")
    feed.add_argument(
        "--since",
        type=_parse_utc_time,
        help="skip the table's batches before this time",
    )
    feed.add_argument(
        "--full-refresh", action="store_true", help="rebuild from this feed alone"
    )
    run.add_argument(
        "--run-id", default=str(uuid.uuid4()), help="default: a random one"
    )
    run.add_argument(
        "--run-at", type=_parse_utc_time, default=batch.utc_now(), help="default: now"
    )
    alert.add_argument(
        "--alert-to", nargs="*", default=[], help="recipients to name in the alert"
    )
    output.add_argument(
        "--output", help="a new folder for the result; without it, show a preview"
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    batch_parser = add_command("batch", _cmd_batch, feed, store, run, alert)
    batch_parser.add_argument(
        "--strict", action="store_true", help="fail on over-long or mistyped values"
    )
    add_command("build", _cmd_build, feed, store, run)
    add_command("gate", _cmd_gate, store, run, alert)
    add_command("snapshot", _cmd_snapshot, store, run)
    add_command("audit", _cmd_audit, store, run)
    add_command("recover", _cmd_recover, store, run, alert)
    for landing_parser in (
        add_command("freshness", _cmd_freshness, run),
        add_command("reload", _cmd_reload, store, run, output),
    ):
        landing_parser.add_argument(
            "--table", required=True, help="the landing table, by path or name"
        )
    report_parser = add_command("report", _cmd_report, store, output)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files appear"
    )
    stream_parser.add_argument(
        "--store", required=True, help="where tables and checkpoints are kept"
    )
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    job_parser = add_command("job", _cmd_job, output)
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the list command"
    )
    job_parser.add_argument("--data", required=True, help="the folder of input tables")
    job_parser.add_argument("--store", help="where a job that writes tables keeps them")

    add_command("list", _cmd_list)
    return parser


def _cmd_batch(options: argparse.Namespace) -> int:
    """Load a feed into the stored tables, gate it, and write history and audits."""
    run_report = batch.run_batch(
        _load_feed(options),
        options.store,
        options.run_id,
        options.run_at,
        full_refresh=options.full_refresh,
        strict=options.strict,
        alert_to=options.alert_to,
    )
    return _report_gate_outcome(run_report)


def _cmd_build(options: argparse.Namespace) -> int:
    """Only load a feed into the six layers."""
    store = _open_store(options)
    batch.load_layers(
        _load_feed(options), store, options.run_at, full_refresh=options.full_refresh
    )
    return 0


def _cmd_gate(options: argparse.Namespace) -> int:
    """Only run the quality gate on the stored layers."""
    return _report_gate_outcome(
        batch.run_gate(_open_store(options), options.run_id, options.alert_to)
    )


def _cmd_snapshot(options: argparse.Namespace) -> int:
    """Only record the stored dimension in the history."""
    batch.take_snapshot(_open_store(options), options.run_at)
    return 0


def _cmd_audit(options: argparse.Namespace) -> int:
    """Only write the two audit tables."""
    failed_checks = batch.write_audits(
        _open_store(options), options.run_id, options.run_at
    )
    print(json.dumps({"run_id": options.run_id, "failed_audit_checks": failed_checks}))
    return 0


def _cmd_freshness(options: argparse.Namespace) -> int:
    """Judge whether the landing table is fresh, late or overdue."""
    freshness = batch.check_freshness(
        read_table(build_session(), options.table), options.run_at
    )
    print(json.dumps(asdict(freshness), default=str))
    return 0 if freshness.passed else FEED_OVERDUE


def _cmd_recover(options: argparse.Namespace) -> int:
    """Quarantine the records that block the gate, and run the gate again."""
    store = _open_store(options)
    return _report_gate_outcome(
        batch.recover(store, options.run_id, options.run_at, options.alert_to)
    )


def _cmd_reload(options: argparse.Namespace) -> int:
    """Load the corrections that were ignored, under new file names."""
    landing_df = read_table(build_session(), options.table)
    return _output_result(
        batch.reload_corrections(landing_df, _open_store(options), options.run_at),
        options,
    )


def _cmd_report(options: argparse.Namespace) -> int:
    """Run a report on the stored tables."""
    return _output_result(report(build_session(), options.name, options.store), options)


def _cmd_stream(options: argparse.Namespace) -> int:
    """Keep a table current from an inbox, resuming where the last start left off."""
    spark = build_session()
    feed = writers.read_feed(spark, options.inbox)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = _STREAMS[options.name](feed, Store(spark, options.store))
    writer.trigger(**trigger).start().awaitTermination()
    return 0


def _cmd_job(options: argparse.Namespace) -> int:
    """Run one ready-made job on a data folder."""
    job = discover_jobs()[options.name]
    if options.store and "location" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.name} writes no tables; to read a store, use: report"
        )
    job_kwargs = {"location": options.store} if options.store else {}
    return _output_result(job(build_session(), options.data, **job_kwargs), options)


def _cmd_list(_: argparse.Namespace) -> int:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _open_store(options: argparse.Namespace) -> Store:
    return Store(build_session(), options.store)


def _load_feed(options: argparse.Namespace) -> DataFrame:
    if options.files:
        return land_files(options.files, _open_store(options))
    feed = read_table(build_session(), options.table)
    return (
        feed.filter(feed["batch_at"] >= timestamp(options.since))
        if options.since
        else feed
    )


def _report_gate_outcome(run_report: batch.RunReport) -> int:
    print(json.dumps(asdict(run_report) | {"passed": run_report.passed}))
    return 0 if run_report.passed else GATE_FAILED


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
