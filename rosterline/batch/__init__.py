"""Batch pipeline over stored tables, its individual stages, and store repair operations."""

from rosterline.batch.corrections import reload_corrections
from rosterline.batch.recovery import recover
from rosterline.batch.run import (
    RunReport,
    check_freshness,
    load_layers,
    run_batch,
    run_gate,
    take_snapshot,
    utc_now,
    write_audits,
)

__all__ = [
    "RunReport",
    "check_freshness",
    "load_layers",
    "recover",
    "reload_corrections",
    "run_batch",
    "run_gate",
    "take_snapshot",
    "utc_now",
    "write_audits",
]
