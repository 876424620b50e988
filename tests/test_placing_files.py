import pytest

from rosterline.sources.csv_files import write_uploads


def test_writes_exactly_one_file_per_upload(spark, tmp_path):
    uploads = spark.createDataFrame(
        [(1, "a,é\r"), (2, None)], "delivery_id long, csv_text string"
    )
    write_uploads(uploads, str(tmp_path / "new"))
    written = [
        (p.parent.name, p.read_bytes()) for p in tmp_path.rglob("*") if p.is_file()
    ]
    assert sorted(written) == [
        ("delivery_id=1", "a,é\r\r\n".encode()),
        ("delivery_id=2", b"\r\n"),
    ]
    with pytest.raises(FileExistsError):
        write_uploads(uploads, str(tmp_path / "new"))
