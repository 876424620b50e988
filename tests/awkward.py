"""Generate a data folder from a small pool of edge-case values, so ties and conflicts are common.

All data is synthetic, and much of it is deliberately corrupted.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from rosterline.providers.columns import TRACKED_COLUMNS
from tests.samples import record, write_folder

HOT_NPI = "0000000017"
NPIS = [f"{i * 99_990_001:010d}" for i in range(1, 40)] + ["9999999999"]
BATCH_TIMES = [
    datetime(2026, 1, 1, 6) + timedelta(days)
    for days in (0, 4, 14, 31, 45, 59, 66, 67, 80)
]
# Month boundaries, a time in the daylight saving gap, and the lookback timestamp.
TIMESTAMPS = [
    *[datetime(2025, month, 1) for month in range(1, 12)],
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1, 6),
    datetime(2025, 7, 31, 23, 59, 59, 999_999),
    datetime(2025, 8, 1, 0, 0, 0, 1),
]

_TYPICAL_VALUES = {
    "provider_id": [f"id{i}" for i in range(150)],
    "tin": [f"{i * 1_000_003:09d}" for i in range(1, 200)] + ["000000000"] * 20,
    "provider_last_name": [
        "VORNAK",
        "vornac",
        "Vörnak",
        "D'ORV-KEL",
        "vorn",
        "VORNAKKA",
    ],
    "organization_name": ["3RD st.paul care", "ACME, LLC", None],
    "provider_type": ["individual", "INDIVIDUAL", "Organization"],
    "network_status": ["active", "ACTIVE", "terminated", "Pending"],
    "zip_code": ["04101", "04101-2233", "99501"],
    "source_system": ["a", "a", "a-b", "A"],
    "source_file_name": ["b-c", "c", "d.csv", "é.csv"],
}
_EDGE_CASE_VALUES = {
    "provider_id": [None, "", " id1"],
    "npi": [None, "", "none", "123", "000-000-0017", "０００００００１７"],
    "tin": [None, "n/a", "12", "00-1000003"],
    "provider_first_name": [None, "", "  ", "\tILSE", " éva\u00a0"],
    "provider_last_name": [None, "", " ", "ヴォルネ", "x" * 101],
    "organization_name": ["", "  ", "y" * 256],
    "provider_type": [None, None, "", " individual", "group"],
    "taxonomy_code": [None, " ", " 911c34500x"],
    "credential": [None, "m.d.", "np"],
    "address_line_1": [None, "9 PIER\nWAY", "c:\\dock"],
    "address_line_2": ["", "SUITE 2"],
    "state": [None, "", "zz", "me\n", "m.e.", "elevenchars"],
    "zip_code": [None, "", "410", "tbd"],
    "phone": [None, "n/a", "555-010-4477 x12"],
    "email": [None, "", "a@b", "a@b.cc\n", "OTHER@clinic.example"],
    "network_status": [None, "", "active ", "gone"],
}
# These values would fail every quality gate, so they only appear in batches from March onward.
_GATE_FAILING_VALUES = {
    "source_system": [None, ""],
    "source_file_name": [None],
    "source_record_number": [None, "", "x", "2147483648", "1.0", "7\n"],
}


def write_edge_case_folder(folder: Path, seed: int) -> str:
    """Write all input tables except the uploaded files."""
    rng = Random(seed)
    run_times = [
        datetime(2025, 12, 31),
        *BATCH_TIMES[:-1],
        *BATCH_TIMES[2:4],
        datetime(2026, 6, 1),
    ]
    return write_folder(
        folder,
        raw_provider=_random_records(rng),
        stored_history=[
            _random_version(rng, version_id)
            for version_id in rng.sample(range(999), 200)
        ],
        history_lookups=rng.choices(
            [_random_request(rng, n) for n in range(300)], k=400
        ),
        stored_dimension=[
            {
                "npi": npi,
                "tin": "1",
                "zip5": rng.choice([None, 704]),
                "fax": rng.choice("12"),
            }
            for npi in [*NPIS[::2], "gone", ""]
        ],
        match_reviews=[_random_review(rng, review_id) for review_id in range(60)],
        load_runs=[
            {"invocation_id": f"run {n}", "run_at": run_at}
            for n, run_at in enumerate(run_times)
        ],
    )


def _random_npi(rng: Random) -> str:
    return HOT_NPI if rng.random() < 1 / 3 else rng.choice(NPIS)


def _random_records(rng: Random) -> list[dict]:
    rows = []
    for _ in range(400):
        batch_at = rng.choice(BATCH_TIMES)
        record_number = rng.choice(
            [rng.randint(1, 60), "01", " +7 ", -2, 65_536, 2_147_483_647]
        )
        row = record(
            record_number if rng.random() < 0.2 else rng.randint(1, 60),
            npi=_random_npi(rng),
        )
        row |= {name: rng.choice(choices) for name, choices in _TYPICAL_VALUES.items()}
        edge_cases = _EDGE_CASE_VALUES | (
            _GATE_FAILING_VALUES if batch_at.month > 2 else {}
        )
        row |= {
            name: rng.choice(edge_cases[name])
            for name in edge_cases
            if rng.random() < 0.07
        }
        if rng.random() < 0.3:
            row["source_file_name"] = f"{batch_at:%m%d}.csv"
        ingested_at = batch_at - timedelta(
            hours=rng.choice([0, 24, 48, 48.5, 96, 240, -9000])
        )
        rows.append(row | {"batch_at": batch_at, "ingested_at": ingested_at})
        if rng.random() < 0.03:
            rows[-1]["ingested_at"] = None
    duplicates = rng.choices(rows, k=30)
    resent = [
        row | {"batch_at": rng.choice(BATCH_TIMES)} for row in rng.choices(rows, k=30)
    ]
    corrected = [
        row | {"city": "ELSEWHERE"} for row in rng.choices(duplicates + resent, k=30)
    ]
    all_rows = rows + duplicates + resent + corrected
    rng.shuffle(all_rows)
    return all_rows


def _random_version(rng: Random, version_id: int) -> dict:
    return dict.fromkeys(TRACKED_COLUMNS, "same") | {
        "version_id": version_id,
        "npi": _random_npi(rng) if rng.random() < 0.97 else "123",
        "network_status": rng.choice(
            ["ACTIVE", "ACTIVE", "TERMINATED", "active", None]
        ),
        "state": rng.choice(["ME", "ME", "AK", None]),
        "phone": rng.choice(["", None, None]),
        "valid_from": rng.choice(TIMESTAMPS),
        "valid_to": rng.choice([*TIMESTAMPS, None, None, None]),
    }


def _random_request(rng: Random, lookup_id: int) -> dict:
    edge_case_npi = rng.choice([None, "", "123", "1234512345", "000-000-0017"])
    return {
        "lookup_id": lookup_id,
        "npi": _random_npi(rng) if rng.random() < 0.8 else edge_case_npi,
        "as_of": rng.choice(
            [*TIMESTAMPS, None, datetime(1960, 1, 1), datetime(2030, 1, 1)]
        ),
        "requester": rng.choice(["claims", None]),
        "requested_at": rng.choice(BATCH_TIMES),
    }


def _random_review(rng: Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "npi_a": _random_npi(rng),
        "npi_b": rng.choice([*NPIS, "1234512345"]),
        "queued_at": rng.choice(BATCH_TIMES),
        "same_provider": rng.choice([True, False, None]),
    }
