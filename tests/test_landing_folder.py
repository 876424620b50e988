"""Tests for reading landing folders with many small files. All test files are synthetic."""

import os

import pyarrow as pa
import pyarrow.fs as pafs
import pytest

from rosterline.sources import landing_folder


def test_listing_runs_on_executors_and_finds_all_data_files(
    spark, tmp_path, monkeypatch
):
    data_files = ["a.csv", "b/c.csv", "b/d/e/_f.csv", "_SUCCESS/g.csv"]
    ignored = [
        "_temporary/0/h.csv",
        "b/_temporary/i.csv",
        "b/_SUCCESS",
        "j._COPYING_",
        ".a.crc",
    ]
    for name in data_files + ignored:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "empty").mkdir()
    original_selector = pafs.FileSelector
    driver_pid = os.getpid()

    def executor_only_selector(*args, **kwargs):
        assert os.getpid() != driver_pid
        return original_selector(*args, **kwargs)

    monkeypatch.setattr(pafs, "FileSelector", executor_only_selector)
    records = landing_folder.read_records(spark, str(tmp_path)).collect()
    assert sorted(row.record for row in records) == sorted(data_files)


def test_empty_folder_returns_no_records_and_missing_folder_raises(spark, tmp_path):
    assert landing_folder.read_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileNotFoundError):
        landing_folder.read_records(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize(("chunk_bytes", "sizes"), [(2**20, [4]), (1, [1, 1, 1, 1])])
def test_small_files_are_combined_into_bounded_batches(
    tmp_path, monkeypatch, chunk_bytes, sizes
):
    monkeypatch.setattr(landing_folder, "CHUNK_BYTES", chunk_bytes)
    for index, text in enumerate(["a\nb", "", "c"]):
        (tmp_path / str(index)).write_text(text)
    files = [{"delivery_id": n, "file_name": str(tmp_path / str(n))} for n in range(3)]
    split_records = landing_folder._make_record_splitter(pafs.LocalFileSystem())
    batches = list(split_records([pa.RecordBatch.from_pylist(files)]))
    assert [batch.num_rows for batch in batches] == sizes
    assert pa.Table.from_batches(batches).drop_columns("file_name").to_pydict() == {
        "delivery_id": [0, 0, 1, 2],
        "record_index": [0, 1, None, 0],
        "record": [b"a", b"b", None, b"c"],
    }
