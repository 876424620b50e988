"""Reload corrections that were resent under an already loaded file name and record number."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lit,
    nullif,
    struct,
    substring,
    when,
)

from rosterline.batch.run import load_layers
from rosterline.functions import digits_only, surrogate_key
from rosterline.operators.joins import lookup_join, semi_join
from rosterline.operators.ranking import first_per_key
from rosterline.operators.reshape import union_all
from rosterline.operators.sifting import filter_with_late_materialization
from rosterline.providers import layers, records
from rosterline.providers.columns import (
    FEED,
    FILE_COLUMNS,
    LINEAGE_COLUMNS,
    PROVIDER_COLUMNS,
    RECORD_KEY,
)
from rosterline.session import materialize
from rosterline.sources.store import Store


def reload_corrections(
    landing_df: DataFrame, store: Store, run_at: datetime
) -> DataFrame:
    """Load the latest ignored correction of each record, as one batch, under a new file name.

    The name is suffixed with ``.reload_`` and the correction's batch timestamp, so reloading is
    idempotent. Returns each correction's original lineage, its new key, its ``npi``, whether the
    original record ``was_rejected``, its own ``reject_reason_text`` and its ``outcome``: ignored
    (already loaded), rejected, published or superseded. Does not run the quality gate.
    """
    corrections = materialize(
        _latest_corrections(landing_df, store["validated"].read())
    )
    loaded_dfs = [
        store[name].read() for name in ("bronze", "quarantine") if store[name].exists()
    ]
    rejected_keys = store["rejects"].read().select(col(RECORD_KEY).alias("old_key"))

    renamed_raw = col("raw").withField("source_file_name", col("source_file_name"))
    load_layers(
        corrections.select(renamed_raw.alias("raw")).select("raw.*"), store, run_at
    )

    flagged_df = corrections
    for flag, lookup_df, join_keys in [
        ("was_rejected", rejected_keys, ["old_key"]),
        ("was_loaded", union_all(loaded_dfs), [RECORD_KEY]),
        ("is_published", store["clean"].read(), [RECORD_KEY, *FILE_COLUMNS]),
    ]:
        matched_keys = semi_join(
            lookup_df.select(join_keys), corrections, join_keys
        ).distinct()
        flagged_df = lookup_join(
            flagged_df, matched_keys.withColumn(flag, lit(True)), join_keys
        ).fillna({flag: False})
    outcome = (
        when(col("was_loaded"), "ignored")
        .when(~col("is_valid_record"), "rejected")
        .when(col("is_published"), "published")
        .otherwise("superseded")
    )
    return flagged_df.select(
        *(col("raw")[name].alias(name) for name in LINEAGE_COLUMNS),
        RECORD_KEY,
        "npi",
        "was_rejected",
        nullif("reject_reason_text", lit("")).alias("reject_reason_text"),
        outcome.alias("outcome"),
    )


def _latest_corrections(landing_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return the latest corrections with their new file name and key, ``raw`` row and ``old_key``.

    Only records that arrived after their key was first loaded are standardized and compared.
    """
    bronze = records.to_bronze(landing_df.withColumn("raw", struct(*FEED.names)))
    bronze = bronze.dropna(subset=list(LINEAGE_COLUMNS))
    first_loaded = validated_df.groupBy(RECORD_KEY).agg(
        F.min("batch_at").alias("logged_in")
    )
    last_received = bronze.groupBy(RECORD_KEY).agg(
        F.max("batch_at").alias("last_offered_in")
    )
    resent_keys = materialize(
        last_received.join(first_loaded, RECORD_KEY).filter(
            "last_offered_in > logged_in"
        )
    )
    is_later_batch = col("batch_at") > col("logged_in")
    resent_bronze = filter_with_late_materialization(
        bronze,
        lambda df: lookup_join(
            df, resent_keys, [RECORD_KEY], "left_semi", is_later_batch
        ),
    )
    resent_df = records.validate(resent_bronze)

    content = struct(*PROVIDER_COLUMNS).alias("content")
    originals = filter_with_late_materialization(
        validated_df, lambda df: semi_join(df, resent_keys, [RECORD_KEY])
    )
    loaded_content = originals.select(RECORD_KEY, content).distinct()
    changed_df = lookup_join(
        resent_df.select("*", content),
        loaded_content,
        [RECORD_KEY, "content"],
        "left_anti",
    )
    order_by = [desc("batch_at"), *layers.survivor_order(), desc("raw")]
    latest_df = first_per_key(changed_df, [RECORD_KEY, *FILE_COLUMNS], order_by)

    batch_suffix = substring(
        digits_only(col("batch_at").cast("string")), 1, len("yyyyMMddHHmmss")
    )
    new_name = concat("source_file_name", lit(".reload_"), batch_suffix)
    return latest_df.select(
        "raw",
        "source_system",
        new_name.alias("source_file_name"),
        surrogate_key("source_system", new_name, "raw.source_record_number").alias(
            RECORD_KEY
        ),
        col(RECORD_KEY).alias("old_key"),
        "npi",
        "is_valid_record",
        "reject_reason_text",
    )
