"""Tests for standardization, validation and deduplication on hand-picked records."""

import pytest
from pyspark.sql.functions import col, lit

from rosterline.batch import steps
from rosterline.batch.record_log import RecordLog
from rosterline.functions import timestamp
from rosterline.operators.rules import Rule, apply_rules, split_valid
from rosterline.providers import layers, records
from rosterline.providers.columns import FEED
from rosterline.sources.declaration import FeedError
from rosterline.sources.store import Store
from tests.samples import day, make_df, record, values

# Field overrides paired with their expected reject reasons (empty if the record is valid).
VALIDATION_CASES = [
    ({}, ""),
    ({"npi": "abc"}, "NPI_NULL"),
    ({"npi": "123"}, "NPI_NOT_10_DIGITS"),
    ({"npi": "445-566-7788"}, ""),
    ({"tin": "N/A"}, "TIN_NULL"),
    ({"tin": "1234"}, "TIN_NOT_9_DIGITS"),
    ({"tin": "90-8070605"}, ""),
    ({"provider_type": "group"}, "INVALID_PROVIDER_TYPE"),
    ({"provider_type": " individual"}, "INVALID_PROVIDER_TYPE"),
    ({"provider_type": None, "provider_last_name": None}, ""),
    ({"provider_last_name": None}, "INDIVIDUAL_NAME_MISSING"),
    ({"provider_first_name": " ", "provider_last_name": ""}, ""),
    ({"provider_type": "organization"}, "ORGANIZATION_NAME_MISSING"),
    ({"state": "zz"}, ""),
    ({"state": "Maine"}, "INVALID_STATE"),
    ({"state": "ME\n"}, "INVALID_STATE"),
    ({"state": None}, "INVALID_STATE"),
    ({"zip_code": "04101-1234"}, ""),
    ({"zip_code": "4101"}, "INVALID_ZIP"),
    ({"zip_code": None}, "INVALID_ZIP"),
    ({"email": None}, ""),
    ({"email": ""}, "INVALID_EMAIL"),
    ({"email": "ilse@clinic.example "}, "INVALID_EMAIL"),
    ({"network_status": None}, ""),
    ({"network_status": "unknown"}, "INVALID_NETWORK_STATUS"),
    (
        {"email": "nobody", "tin": "1", "npi": None},
        "NPI_NULL|TIN_NOT_9_DIGITS|INVALID_EMAIL",
    ),
]


def validated(spark, rows):
    return records.validate(records.to_bronze(make_df(spark, rows)))


def test_validation_rules_produce_expected_reject_reasons(spark):
    rows = [
        record(number, **overrides)
        for number, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    actual = validated(spark, rows).orderBy("source_record_number").collect()
    assert [row.reject_reason_text for row in actual] == [
        text for _, text in VALIDATION_CASES
    ]
    assert ["|".join(row.reject_reasons) for row in actual] == [
        text for _, text in VALIDATION_CASES
    ]
    assert all(row.is_valid_record == (row.reject_reasons == []) for row in actual)


def test_values_are_standardized(spark):
    row = validated(spark, [record(" 007", city="  new TARNBY\t", phone="n/a")]).first()
    assert (row.city, row.phone, row.zip5) == ("New Tarnby\t", "", "04101")
    assert (row.email, row.credential, row.source_record_number) == (
        "ilse@clinic.example",
        "MD",
        7,
    )


def test_lineage_key_uses_raw_record_number(spark):
    bronze_df = records.to_bronze(
        make_df(spark, [record("1"), record("01"), record("x")])
    )
    assert values(bronze_df, "source_record_number") == [None, 1, 1]
    assert len(set(values(bronze_df, "bronze_record_key"))) == 3


def test_bronze_load_skips_existing_keys_even_if_lineage_parts_differ(spark):
    def make_feed(*lineages):
        rows = [record(n, source_system=s, source_file_name=f) for s, f, n in lineages]
        return make_df(spark, rows)

    store = Store(spark)
    existing = make_feed(
        ("a-b", "c", "1"), ("a", "b", "c-2"), ("x", "y", "3"), (None, None, None)
    )
    batch = make_feed(
        ("a", "b-c", "1"), ("a", "b-c", "2"), ("a", "b-c", "3"), (None, None, None)
    )
    steps.load_bronze(store, existing, timestamp(day(1)))
    assert (
        RecordLog(store, "bronze").known_records(records.to_bronze(batch)).count() == 3
    )
    steps.load_bronze(store, batch, timestamp(day(2)))
    assert values(
        store["bronze"].read(store["bronze"].parts()[1]), "source_record_number"
    ) == [3]


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        (record(1, ingested_at=day(3)), record(2, ingested_at=day(2), batch_at=day(9))),
        (record(1, ingested_at=None), record(2, ingested_at=day(30))),
        (record(1, source_file_name="b.csv"), record(2, source_file_name="Z.csv")),
        (record(10), record(9)),
        (record(1, city="Zell"), record(1, city="Aach")),
        (record(1), record(2, ingested_at=day(30), state="nowhere")),
    ],
    ids=["newer", "no time", "later file", "later row", "same lineage", "valid"],
)
def test_deduplication_keeps_latest_valid_record(spark, winner, loser):
    rows = [loser, winner | {"phone": "1"}, loser]
    assert values(layers.get_latest_valid_records(validated(spark, rows)), "phone") == [
        "1"
    ]


def test_display_names(spark):
    rows = [
        record(npi="1000000000"),
        record(npi="2000000000", provider_first_name=" ", provider_last_name="  "),
        record(
            npi="3000000000",
            provider_type="organization",
            organization_name="QUAY CARE LLC",
        ),
        record(npi="4000000000", provider_type=None),
    ]
    dimension_df = layers.to_dimension(
        layers.get_latest_valid_records(validated(spark, rows))
    )
    names = [name for _, name in values(dimension_df, "npi", "provider_display_name")]
    assert names == ["Ilse Vornak", " ", "Quay Care Llc", None]


def test_file_quality_excludes_records_with_null_file_name(spark):
    rows = [record()] * 31 + [record(npi=None), record(npi=None, source_file_name=None)]
    quality = layers.file_quality(validated(spark, rows))
    assert values(quality, "total_records", "accepted_records", "reject_rate") == [
        (32, 31, 0.0313)
    ]


def test_custom_rules_apply_to_any_dataframe(spark):
    rules = [
        Rule("ODD", col("id") % 2 == 1),
        Rule("UNKNOWN", lit(None).cast("boolean")),
    ]
    valid_df, invalid_df = split_valid(apply_rules(spark.range(3), rules))
    assert values(valid_df, "id") == [0, 2]
    assert values(invalid_df, "id", "reject_reasons") == [(1, ["ODD"])]
    with pytest.raises(ValueError):
        Rule("A|B", lit(True))


def test_feed_must_match_declared_schema(spark):
    feed_df = make_df(spark, [record()])
    with pytest.raises(FeedError, match="tin is missing"):
        records.to_bronze(feed_df.drop("tin"))
    with pytest.raises(FeedError, match="npi is not string"):
        FEED.violations(feed_df.withColumn("npi", lit(1)), keep=[])


def test_strict_mode_rejects_constraint_violations(spark):
    FEED.enforce(make_df(spark, [record(None, state="𝐀" * 10)]))
    with pytest.raises(FeedError, match="state is TOO_LONG"):
        FEED.enforce(make_df(spark, [record(state="x" * 11)]))
    with pytest.raises(FeedError, match="NOT_INTEGER"):
        FEED.enforce(make_df(spark, [record("")]))
