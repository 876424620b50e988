"""Ingest a folder of source CSV files into the landing table."""

from pyspark.sql import DataFrame

from rosterline.providers.columns import FEED
from rosterline.session import run_concurrently, materialize
from rosterline.sources import csv_files
from rosterline.sources.landing_folder import read_records
from rosterline.sources.store import Store


def land_files(folder: str, store: Store) -> DataFrame:
    """Overwrite the store's ``landing`` table with the records from the folder's valid files.

    Every file gets a row in the ``file_verdicts`` table, regardless of name, nesting depth or size,
    and malformed files are rejected entirely. Each file is read once, so the two tables stay
    consistent even while uploads are in progress. Returns the landing table.
    """
    records = materialize(
        csv_files.classify_records(read_records(store.spark, folder), FEED)
    )
    landing_df, _ = run_concurrently(
        store.spark,
        lambda: store.publish("landing", csv_files.accepted_records(records, FEED)),
        lambda: store.publish("file_verdicts", csv_files.file_verdicts(records)),
    )
    return landing_df
