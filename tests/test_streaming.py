"""Tests for streaming recovery from micro-batch failures and for out-of-order records."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterline.sources.store import Store, Table
from rosterline.streaming import writers
from tests.comparison import assert_same_rows
from tests.samples import SCHEMAS, day, record, values


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def write_to_inbox(inbox: Path, file_number: int, table: pa.Table):
    inbox.mkdir(exist_ok=True)
    pq.write_table(table, inbox / f"{file_number}.parquet")


def crash_and_recover(make_writer, table_name: str):
    """Run the stream with a failure injected right after writing `table_name`, then restart it."""
    original_write = Table._write

    def write_then_fail(table, *args):
        original_write(table, *args)
        if table._folder.path.endswith(f"/{table_name}"):
            raise RuntimeError("the machine went away")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="the machine went away"):
            run_available_now(make_writer())
    run_available_now(make_writer())


def test_late_record_stays_superseded_after_micro_batch_retry(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))
    initial = record(1, ingested_at=day(1), batch_at=day(1))
    late = record(2, ingested_at=day(1, 0), batch_at=day(2), city="OLD TOWN")
    unchanged = record(3, ingested_at=day(3), batch_at=day(3))

    def make_writer():
        return writers.provider_history(writers.read_feed(spark, str(inbox)), store)

    write_to_inbox(inbox, 0, pa.Table.from_pylist([initial], SCHEMAS["raw_provider"]))
    run_available_now(make_writer())
    write_to_inbox(
        inbox, 1, pa.Table.from_pylist([late, unchanged], SCHEMAS["raw_provider"])
    )
    crash_and_recover(make_writer, "leaders")
    assert values(store["history"].read(), "city", "valid_from", "valid_to") == [
        ("Tarnby", day(1), None)
    ]


@pytest.mark.parametrize(
    ("writer", "table_name"),
    [(writers.bronze_log, "bronze"), (writers.provider_history, "history")],
)
def test_batch_split_across_triggers_matches_single_trigger(
    spark, tmp_path, writer, table_name
):
    def day2_row(number, npi, **overrides):
        return record(number, npi=f"{npi}000000000", batch_at=day(2), **overrides)

    day1_rows = [record(1, npi="1000000000"), record(2, npi="2000000000")]
    head = [
        day2_row(3, 1, city="HALF"),
        day2_row(4, 2, city="HALF"),
        day2_row(5, 3),
        day2_row(6, 4),
    ]
    updated = day2_row(7, 1, city="WHOLE")
    reverted = day2_row(8, 2)
    tail = [
        updated,
        reverted,
        day2_row(5, 3, city="ZELL"),
        day2_row(6, 4),
        day2_row(1, 5),
    ]

    def run_stream(name, *micro_batches):
        inbox = tmp_path / f"{name} inbox"
        store = Store(spark, str(tmp_path / name))
        for file_number, rows in enumerate(micro_batches):
            write_to_inbox(
                inbox, file_number, pa.Table.from_pylist(rows, SCHEMAS["raw_provider"])
            )
            run_available_now(writer(writers.read_feed(spark, str(inbox)), store))
        return store[table_name].read().collect()

    split_and_replayed = run_stream("split", day1_rows + head, tail, head + tail)
    assert_same_rows(split_and_replayed, run_stream("whole", day1_rows + head + tail))
