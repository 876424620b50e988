"""Provider feed schema, allowed values and column lists for each layer."""

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from rosterline.sources.declaration import FeedColumn, FeedDeclaration

# Feed columns in file order, with their maximum lengths.
FEED = FeedDeclaration(
    (
        FeedColumn("provider_id", 50),
        FeedColumn("npi", 20),
        FeedColumn("tin", 20),
        FeedColumn("provider_first_name", 100),
        FeedColumn("provider_last_name", 100),
        FeedColumn("organization_name", 255),
        FeedColumn("provider_type", 50),
        FeedColumn("taxonomy_code", 20),
        FeedColumn("credential", 20),
        FeedColumn("gender", 20),
        FeedColumn("address_line_1", 255),
        FeedColumn("address_line_2", 255),
        FeedColumn("city", 100),
        FeedColumn("state", 10),
        FeedColumn("zip_code", 20),
        FeedColumn("phone", 30),
        FeedColumn("email", 255),
        FeedColumn("network_status", 50),
        FeedColumn("source_system", 100),
        FeedColumn("source_file_name", 255),
        FeedColumn("source_record_number", 50, holds_integer=True),
        FeedColumn("ingested_at", data_type=TimestampNTZType()),
    )
)

LANDING_SCHEMA = FEED.schema.add("batch_at", TimestampNTZType())

# The allowed values and formats of standardized records.
PROVIDER_TYPES = ("INDIVIDUAL", "ORGANIZATION")
NETWORK_STATUSES = ("ACTIVE", "TERMINATED", "PENDING")
NPI_FORMAT = "[0-9]{10}"
TIN_FORMAT = "[0-9]{9}"
STATE_FORMAT = "[A-Z]{2}"
ZIP_FORMAT = "[0-9]{5}"
PHONE_FORMAT = "[0-9]{10}"
EMAIL_FORMAT = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# A single repeated digit, which source systems use as a placeholder for an unknown identifier.
PLACEHOLDER_FORMAT = r"([0-9])\1*+"

FILE_COLUMNS = ("source_system", "source_file_name")
LINEAGE_COLUMNS = (*FILE_COLUMNS, "source_record_number")
RECORD_KEY = "bronze_record_key"

RAW_PROVIDER_COLUMNS = tuple(FEED.names[: FEED.names.index("source_system")])
PROVIDER_COLUMNS = tuple(
    "zip5" if name == "zip_code" else name for name in RAW_PROVIDER_COLUMNS
)

# Columns of each layer, excluding the load timestamps added to stored tables.
BRONZE_COLUMNS = (*FEED.names, RECORD_KEY)
STANDARDIZED_COLUMNS = (*PROVIDER_COLUMNS, *LINEAGE_COLUMNS, "ingested_at", RECORD_KEY)
CLEAN_COLUMNS = ("provider_sk", *STANDARDIZED_COLUMNS)
VALIDATED_COLUMNS = (*CLEAN_COLUMNS, "reject_reasons", "is_valid_record")
REJECT_COLUMNS = (
    RECORD_KEY,
    "provider_id",
    "npi",
    "tin",
    "provider_type",
    *LINEAGE_COLUMNS,
    "ingested_at",
    "reject_reasons",
    "reject_reason_text",
)
DIMENSION_COLUMNS = (
    "provider_sk",
    "npi",
    "tin",
    "provider_id",
    "provider_type",
    "provider_display_name",
    "provider_first_name",
    "provider_last_name",
    "organization_name",
    "taxonomy_code",
    "credential",
    "gender",
    "network_status",
    "address_line_1",
    "address_line_2",
    "city",
    "state",
    "zip5",
    "phone",
    "email",
    "source_system",
    "source_ingested_at",
)
DIMENSION_SCHEMA = StructType(
    [
        StructField(
            name, TimestampNTZType() if name == "source_ingested_at" else StringType()
        )
        for name in DIMENSION_COLUMNS
    ]
)
FILE_QUALITY_COLUMNS = (
    "provider_quality_key",
    *FILE_COLUMNS,
    "total_records",
    "accepted_records",
    "rejected_records",
    "reject_rate",
)

# Dimension columns whose changes create a new SCD Type 2 version.
TRACKED_COLUMNS = (
    "tin",
    "provider_display_name",
    "taxonomy_code",
    "credential",
    "network_status",
    "address_line_1",
    "city",
    "state",
    "zip5",
    "phone",
    "email",
)
