"""Compare CSV ingestion against a character-by-character reference parser."""

import csv
import re
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from rosterline.batch.landing import land_files
from rosterline.plans import deliveries
from rosterline.providers.columns import DIMENSION_COLUMNS, FEED
from rosterline.sources import csv_files, landing_folder
from rosterline.sources.store import Store
from rosterline.statements import resolve_query
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import csv_text, record, values, write_folder

BROKEN_QUOTING = "broken quoting"


def reference_split(text):
    """Return each record's fields; after a quoting error, ``BROKEN_QUOTING`` replaces the rest."""
    text = (text or "").removeprefix("\ufeff")
    records = []
    fields = []
    field = ""
    state = "start"
    for token in re.findall(r"\r\n|.", text, re.DOTALL) + ["\n"]:
        if state == "quoted":
            state, field = ("closed", field) if token == '"' else (state, field + token)
        elif token == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif token == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif token in ("\n", "\r\n"):
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif state == "closed":
            return [*records, BROKEN_QUOTING]
        else:
            state, field = "plain", field + token
    return [*records, BROKEN_QUOTING] if state == "quoted" else records


def reference_load(text):
    """Return a file's validation verdict and its parsed rows (``None`` unless accepted)."""
    if not reference_split(text):
        return "EMPTY", None
    header, *records = reference_split(text)
    if header != FEED.names:
        return "BAD_HEADER", None
    if any(
        fields == BROKEN_QUOTING or len(fields) != len(header) for fields in records
    ):
        return "MALFORMED", None
    rows = [
        [None if v.strip(" ").lower() in ("", "null") else v for v in r]
        for r in records
    ]
    if any(
        len(v or "") > col.max_length
        for r in rows
        for v, col in zip(r, FEED.columns[:-1])
    ):
        return "TOO_LONG", None
    try:
        return "ACCEPTED", [
            (*row[:-2], _validate_integer_text(row[-2]), _parse_timestamp(row[-1]))
            for row in rows
        ]
    except ValueError:
        return "BAD_VALUE", None


def reference_header_drift(text):
    header = next(iter(reference_split(text)), BROKEN_QUOTING)
    for name in set() if header == BROKEN_QUOTING else {*header, *FEED.names}:
        expected_pos, actual_pos = (
            n.index(name) + 1 if name in n else None for n in (FEED.names, header)
        )
        drift_flags = {
            "missing": not actual_pos,
            "unexpected": not expected_pos,
            "repeated": header.count(name) > 1,
            "moved": actual_pos != expected_pos,
        }
        if any(drift_flags.values()):
            yield name, max(drift_flags, key=drift_flags.get), expected_pos, actual_pos


def _validate_integer_text(value):
    if value and not (
        re.fullmatch(" *[+-]?[0-9]+ *", value) and -(2**31) <= int(value) < 2**31
    ):
        raise ValueError(value)
    return value


def _parse_timestamp(value):
    parsed = value and datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    if parsed and parsed.isoformat(sep=" ") != value:
        raise ValueError(value)
    return parsed


def read_uploads(data_dir):
    return pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def mangled_dir(tmp_path_factory):
    """Generate synthetic CSV files, most of them deliberately corrupted at random."""
    rng = Random(3)
    edge_values = [
        'say "hi", twice',
        "two\r\nlines",
        " NULL ",
        " ",
        "back\\",
        " pad ",
        "\ufeffé",
        "\r",
    ]
    corruptions = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        " ",
        "x" * 300,
        "\ufeff",
        "",
    ]
    header = csv_text([]).strip()
    texts = [
        None,
        "",
        "\ufeff",
        "\n\r\n",
        '""',
        '"',
        header,
        f"\ufeff\n{header}",
        "npi,npi,,x",
    ]
    texts += [f"\ufeff\ufeff{header}", f"\n\ufeff{header}", csv_text([record()])[:-1]]
    texts += [csv_text([record(city='"' * 50_000)]), csv_text([record()] * 3_000)]
    for _ in range(150):
        rows = [
            record(n, address_line_2=rng.choice(edge_values))
            for n in range(rng.randrange(4))
        ]
        text = csv_text(rows, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
        end = len(text)
        offset = rng.choice([end, end - rng.randrange(25), rng.randrange(end)])
        texts.append(
            text[:offset]
            + rng.choice(corruptions)
            + text[offset + rng.choice([0, 0, 1, 999]) :]
        )
    files = [
        {"delivery_id": n - 5, "file_name": "a b", "csv_text": t}
        for n, t in enumerate(texts)
    ]
    return write_folder(tmp_path_factory.mktemp("mangled"), feed_files=files)


@pytest.fixture(params=["mangled_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_verdicts_match_reference(spark, data_dir, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 600)
    expected = []
    for upload in read_uploads(data_dir):
        verdict, rows = reference_load(upload["csv_text"])
        row_count = None if rows is None else len(rows)
        expected.append(
            (upload["delivery_id"], upload["file_name"], verdict, row_count)
        )
    assert {verdict for _, _, verdict, _ in expected} == set(csv_files.VERDICTS) - {
        "NOT_UTF8"
    }
    assert_same_rows(deliveries.feed_file_verdicts(spark, data_dir).collect(), expected)


def test_load_matches_reference(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 600)
    monkeypatch.setattr(landing_folder, "CHUNK_BYTES", 211)
    expected = {
        file["delivery_id"]: reference_load(file["csv_text"])
        for file in read_uploads(data_dir)
    }
    loaded_df = deliveries.feed_csv_load(spark, data_dir, str(tmp_path))
    assert_same_rows(
        loaded_df.collect(),
        [(n, *row) for n, (_, rows) in expected.items() for row in rows or []],
    )
    stored_verdicts = values(
        Store(spark, str(tmp_path))["file_verdicts"].read(), "delivery_id", "verdict"
    )
    assert dict(stored_verdicts) == {
        delivery_id: verdict for delivery_id, (verdict, _) in expected.items()
    }


def test_header_drift_matches_reference(spark, data_dir):
    expected = [
        (upload["delivery_id"], *drift)
        for upload in read_uploads(data_dir)
        for drift in reference_header_drift(upload["csv_text"])
    ]
    assert_same_rows(deliveries.feed_header_drift(spark, data_dir).collect(), expected)


def test_files_are_upserted_into_dimension_as_new_batch(spark, sample_dir, tmp_path):
    delivered_rows = [
        dict(zip(FEED.names, row), batch_at=datetime(2030, 1, 1))
        for upload in read_uploads(sample_dir)
        for row in reference_load(upload["csv_text"])[1] or []
    ]
    landed_rows = pq.read_table(f"{sample_dir}/raw_provider.parquet").to_pylist()
    expected_sql = f"""
-- uses: logged_survivors
SELECT {", ".join(DIMENSION_COLUMNS)}, CASE
    WHEN year(batch_at) < 2030 THEN 'kept'
    WHEN npi IN (SELECT npi FROM logged_records WHERE is_valid_record AND year(batch_at) < 2030)
        THEN 'updated'
    ELSE 'inserted'
END AS action
FROM logged_survivors"""
    combined_dir = write_folder(tmp_path, raw_provider=landed_rows + delivered_rows)
    dimension_df = deliveries.files_to_dimension(spark, sample_dir)
    assert_matches_sql(dimension_df, resolve_query(expected_sql), combined_dir)


def test_lands_files_from_unpartitioned_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.csv").write_text(csv_text([record(1), record(2)]))
    (tmp_path / "in/bad.csv").write_text(csv_text([record(3), record("x")]))
    landed_df = land_files(str(tmp_path / "in"), Store(spark, str(tmp_path / "store")))
    assert values(landed_df, "source_record_number") == ["1", "2"]


def test_every_file_in_directory_gets_a_verdict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing_folder, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(landing_folder, "LONGEST_RECORD_BYTES", 5000)
    # Synthetic files, half of them deliberately invalid.
    valid_csv = csv_text([record(provider_last_name="MÜLLER")])
    files = {
        "_b.csv": (valid_csv.encode(), "ACCEPTED"),
        ".hidden": (valid_csv.encode(), "ACCEPTED"),
        "a [1]/b=2/nested: 100%.csv": (valid_csv.encode(), "ACCEPTED"),
        "delivery_id=7/sound.csv": (valid_csv.encode(), "ACCEPTED"),
        "delivery_id=7/latin.csv": (valid_csv.encode("latin-1"), "NOT_UTF8"),
        "wide.csv": (valid_csv.encode("utf-16"), "NOT_UTF8"),
        "empty.csv": (b"", "EMPTY"),
        "endless quote.csv": (f'{valid_csv}"{"ü" * 9000}'.encode(), "MALFORMED"),
    }
    for name, (content, _) in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    store = Store(spark, str(tmp_path / "store"))
    assert (
        values(land_files(str(tmp_path / "in"), store), "provider_last_name")
        == ["MÜLLER"] * 4
    )
    verdicts = dict(values(store["file_verdicts"].read(), "file_name", "verdict"))
    assert verdicts == {
        f"{tmp_path}/in/{name}": verdict for name, (_, verdict) in files.items()
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_trusted_files_round_trip(spark, tmp_path, line_end):
    rows = [
        record("01", city='The "Old" Town,\nEast', gender="NULL"),
        record(2, phone=" 5 "),
    ]
    text = csv_text([*rows, record(3, city="A\r\nB")], lineterminator=line_end)
    (tmp_path / "good.csv").write_bytes(text.encode())
    loaded_df = landing_folder.read_trusted_csv(spark, str(tmp_path / "good.csv"), FEED)
    assert_same_rows(loaded_df.collect(), reference_load(text)[1])

    (tmp_path / "renamed.csv").write_text(text.replace("npi", "nip"))
    with pytest.raises(Exception, match="header"):
        landing_folder.read_trusted_csv(
            spark, str(tmp_path / "renamed.csv"), FEED
        ).collect()
