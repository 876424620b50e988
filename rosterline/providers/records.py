"""Transform raw records into validated records. Each transform keeps all rows and needs no shuffle.

Columns outside the feed schema, such as ``batch_at``, pass through. Column expressions are cached
per process because building them takes longer than evaluating them on a small batch.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    octet_length,
    rtrim,
    substring,
    trim,
    unhex,
    upper,
    xxhash64,
)

from rosterline.functions import (
    digits_only,
    identifier_digits,
    key_text,
    matches_whole,
    parse_int,
    surrogate_key,
    title_case,
)
from rosterline.operators.increments import keep_earliest_batch
from rosterline.operators.joins import lookup_join
from rosterline.operators.rules import Rule, apply_rules
from rosterline.operators.schemas import has_column
from rosterline.operators.sifting import filter_with_late_materialization
from rosterline.providers.columns import (
    EMAIL_FORMAT,
    FEED,
    LINEAGE_COLUMNS,
    NETWORK_STATUSES,
    PROVIDER_TYPES,
    RECORD_KEY,
    STATE_FORMAT,
)

UPPER_CASE_COLUMNS = (
    "provider_type",
    "taxonomy_code",
    "credential",
    "gender",
    "state",
    "network_status",
)
TITLE_CASE_COLUMNS = (
    "provider_first_name",
    "provider_last_name",
    "organization_name",
    "address_line_1",
    "address_line_2",
    "city",
)
_PACKED_KEY = "_packed_key"


def to_bronze(landed: DataFrame) -> DataFrame:
    """Normalize code casing, parse the record number and add the lineage key. Nothing is trimmed.

    The key hashes the raw record number, so ``01`` and ``1`` are different records. An
    unparseable number becomes null. Raises ``FeedError`` if a declared column is missing.
    """
    FEED.require_columns(landed)
    return landed.withColumns(_bronze_expressions())


def drop_resent_records(bronze: DataFrame) -> DataFrame:
    """Deduplicate for an initial load: drop records whose lineage key is in an earlier batch.

    Records with the same key must have the same ``file_hash``, which ``to_bronze`` guarantees.
    """
    group_column = "file_hash" if has_column(bronze, "file_hash") else None
    earliest = keep_earliest_batch(
        _with_packed_key(bronze), [_PACKED_KEY], "batch_at", group_column
    )
    return earliest.drop(_PACKED_KEY)


def find_overlapping_files(bronze: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``file_hash`` of every file that may share a record key with ``existing``.

    An existing record without a file hash could come from any file.
    """
    has_file_hashes = (
        has_column(existing, "file_hash")
        and existing.filter("file_hash IS NULL").isEmpty()
    )
    return (existing if has_file_hashes else bronze).select("file_hash").distinct()


def exclude_known_records(bronze: DataFrame, existing: DataFrame) -> DataFrame:
    """Return records whose lineage key is not in ``existing``, evaluating the anti join once."""
    existing_keys = _with_packed_key(existing).select(_PACKED_KEY)

    def filter_new_records(df: DataFrame) -> DataFrame:
        return lookup_join(
            _with_packed_key(df), existing_keys, [_PACKED_KEY], "left_anti"
        ).drop(_PACKED_KEY)

    return filter_with_late_materialization(
        bronze,
        filter_new_records,
        reused=True,
        among=lambda: find_overlapping_files(bronze, existing),
    )


def standardize(bronze: DataFrame) -> DataFrame:
    """Reduce identifiers, ZIP code and phone to digits; trim and title-case names and addresses."""
    return _standardize_numbers(bronze).withColumns(_text_expressions())


def validate(bronze: DataFrame) -> DataFrame:
    """Standardize each record, list the rules it fails and add ``provider_sk``.

    The rules only check names for nulls, which normalization doesn't affect. Names are normalized
    last, so jobs that only need the validation result avoid that cost.
    """
    validated = apply_rules(_standardize_numbers(bronze), provider_rules())
    return validated.withColumns(_text_expressions() | {"provider_sk": _provider_key()})


@cache
def provider_rules() -> tuple[Rule, ...]:
    """Return the validation rules in the order their reject reasons are listed.

    A null type, email or status passes, and so does a name that is blank but not null.
    """
    provider_type = col("provider_type")

    def has_wrong_length(expected_length: int, column: str) -> Column:
        return octet_length(column) != expected_length

    def fail_on_null(is_invalid: Column) -> Column:
        return coalesce(is_invalid, lit(True))

    lacks_personal_name = isnull("provider_first_name") | isnull("provider_last_name")
    return (
        Rule("NPI_NULL", isnull("npi")),
        Rule("NPI_NOT_10_DIGITS", has_wrong_length(10, "npi")),
        Rule("TIN_NULL", isnull("tin")),
        Rule("TIN_NOT_9_DIGITS", has_wrong_length(9, "tin")),
        Rule("INVALID_PROVIDER_TYPE", ~provider_type.isin(*PROVIDER_TYPES)),
        Rule(
            "INDIVIDUAL_NAME_MISSING",
            (provider_type == "INDIVIDUAL") & lacks_personal_name,
        ),
        Rule(
            "ORGANIZATION_NAME_MISSING",
            (provider_type == "ORGANIZATION") & isnull("organization_name"),
        ),
        Rule("INVALID_STATE", fail_on_null(~matches_whole("state", STATE_FORMAT))),
        Rule("INVALID_ZIP", fail_on_null(has_wrong_length(5, "zip5"))),
        Rule("INVALID_EMAIL", ~matches_whole("email", EMAIL_FORMAT)),
        Rule("INVALID_NETWORK_STATUS", ~col("network_status").isin(*NETWORK_STATUSES)),
    )


def _with_packed_key(bronze: DataFrame) -> DataFrame:
    """Add the lineage key as binary, which halves its shuffle size."""
    return bronze.withColumn(_PACKED_KEY, unhex(RECORD_KEY))


def _standardize_numbers(bronze: DataFrame) -> DataFrame:
    return bronze.withColumnRenamed("zip_code", "zip5").withColumns(
        _number_expressions()
    )


@cache
def _bronze_expressions() -> dict[str, Column]:
    return {name: upper(name) for name in UPPER_CASE_COLUMNS} | {
        "email": lower("email"),
        "source_record_number": parse_int("source_record_number"),
        RECORD_KEY: surrogate_key(*LINEAGE_COLUMNS),
        # Derived from the key's input string, so records with the same key share a file hash.
        "file_hash": xxhash64(rtrim(key_text(*LINEAGE_COLUMNS), lit("0123456789 "))),
    }


@cache
def _number_expressions() -> dict[str, Column]:
    return {
        "npi": identifier_digits("npi"),
        "tin": identifier_digits("tin"),
        "zip5": substring(digits_only("zip5"), 1, 5),
        "phone": digits_only("phone"),
    }


@cache
def _text_expressions() -> dict[str, Column]:
    return {name: title_case(trim(name)) for name in TITLE_CASE_COLUMNS}


@cache
def _provider_key() -> Column:
    return surrogate_key("npi", "tin", "provider_id")
