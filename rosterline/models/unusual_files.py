"""Detect files that are anomalous for their source system, even if their records are valid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expm1,
    greatest,
    isnull,
    lit,
    log1p,
    nullif,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)

from rosterline.functions import hours_between, is_blank
from rosterline.operators.counts import count_by
from rosterline.operators.joins import lookup_join
from rosterline.providers.columns import FILE_COLUMNS
from rosterline.session import checkpoint, materialize

# Columns that may be blank in a valid record.
_OPTIONAL_COLUMNS = (
    "provider_id",
    "taxonomy_code",
    "address_line_1",
    "phone",
    "email",
    "network_status",
)
# Duplicates in these columns are normal in large files, so measure the most frequent value's share.
_MODE_SHARE_COLUMNS = ("tin", "zip5")
_OTHER_INPUT_COLUMNS = (
    "npi",
    "provider_type",
    "is_valid_record",
    "ingested_at",
    "batch_at",
)
# Features compared with their baseline on a log scale. All other features are proportions.
_MAGNITUDE_FEATURES = ("records", "hours_old", "hours_ahead")
# Floor on the spread of log-scaled features, to tolerate small variations from stable sources.
_MIN_LOG_SPREAD = 0.5
# A normal distribution's interquartile range, in standard deviations.
_IQR_PER_STDDEV = 1.349


def extract_file_features(validated: DataFrame) -> DataFrame:
    """Return one row per file with its record count, age on arrival and data profile metrics."""

    def proportion(condition: Column) -> Column:
        return count_if(condition) / count("*")

    def duplicate_rate(name: str) -> Column:
        value = nullif(name, lit(""))
        distinct_count = theta_sketch_estimate(theta_sketch_agg(value))
        return greatest(count(value) - distinct_count, lit(0)) / count("*")

    median_age = percentile_approx(
        hours_between(col("ingested_at"), col("batch_at")), 0.5
    )
    features = {
        "records": count("*").cast("double"),
        "hours_old": greatest(median_age, lit(0.0)),
        "hours_ahead": greatest(-median_age, lit(0.0)),
        "rejected": proportion(~col("is_valid_record")),
        "terminated": proportion(col("network_status") == "TERMINATED"),
        "pending": proportion(col("network_status") == "PENDING"),
        "organizations": proportion(col("provider_type") == "ORGANIZATION"),
        "missing_ingested_at": proportion(isnull("ingested_at")),
        **{f"missing_{name}": proportion(is_blank(name)) for name in _OPTIONAL_COLUMNS},
        **{f"repeated_{name}": duplicate_rate(name) for name in ("npi", "phone")},
    }
    records = materialize(
        validated.dropna(subset=list(FILE_COLUMNS)).select(
            *FILE_COLUMNS,
            *_OPTIONAL_COLUMNS,
            *_MODE_SHARE_COLUMNS,
            *_OTHER_INPUT_COLUMNS,
        )
    )
    files = records.groupBy(*FILE_COLUMNS).agg(
        F.min("batch_at").alias("first_batch_at"),
        count("*").alias("total_records"),
        *[value.alias(name) for name, value in features.items()],
    )
    return files.join(_mode_shares(records), list(FILE_COLUMNS))


def score_file_anomalies(
    validated: DataFrame, threshold: float = 5.0, min_files: int = 8
) -> DataFrame:
    """Score each file by the largest robust z-score of its features against its source's baseline.

    Baselines use medians and quartiles, which are robust to the anomalous files themselves. For
    proportions, the spread is at least the standard error for the file's size, to avoid false
    positives on small files. Sources with fewer than ``min_files`` files use the global baseline.
    """
    id_columns = [*FILE_COLUMNS, "first_batch_at", "total_records"]
    is_magnitude = col("trait").isin(*_MAGNITUDE_FEATURES)
    observed = (
        checkpoint(extract_file_features(validated))
        .unpivot(id_columns, None, "trait", "observed")
        .withColumn(
            "value", when(is_magnitude, log1p("observed")).otherwise(col("observed"))
        )
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75])
    baseline = struct(
        quartiles[1].alias("middle"),
        ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("spread"),
    )
    source_baselines = observed.groupBy("source_system", "trait").agg(
        when(count("*") >= min_files, baseline).alias("own")
    )
    baselines = (
        lookup_join(
            source_baselines,
            observed.groupBy("trait").agg(baseline.alias("general")),
            ["trait"],
        )
        .withColumn("norm", coalesce("own", "general"))
        .select("source_system", "trait", "norm.*")
    )

    value = col("value")
    median = col("middle")
    spread = col("spread")
    pooled = (value + median) / 2
    standard_error = sqrt(pooled * (1 - pooled) / col("total_records"))
    scale = greatest(
        spread, when(is_magnitude, _MIN_LOG_SPREAD).otherwise(standard_error)
    )
    scored = lookup_join(observed, baselines, ["source_system", "trait"]).withColumns(
        {
            "score": coalesce(try_divide(F.abs(value - median), scale), lit(0.0)),
            "usual": when(is_magnitude, expm1(median)).otherwise(median),
        }
    )
    is_anomalous = col("score") > threshold
    top_feature = F.max(struct("score", "trait", "observed", "usual"))
    return scored.groupBy(id_columns).agg(
        top_feature["score"].alias("anomaly_score"),
        bool_or(is_anomalous).alias("is_unusual"),
        array_join(
            sort_array(collect_list(when(is_anomalous, col("trait")))), "|"
        ).alias("odd_traits"),
        top_feature["trait"].alias("oddest_trait"),
        top_feature["observed"].alias("observed_value"),
        top_feature["usual"].alias("usual_value"),
    )


def _mode_shares(records: DataFrame) -> DataFrame:
    """Return the share of each file's records with its most frequent TIN, and likewise ZIP code."""
    unpivoted = records.unpivot(
        list(FILE_COLUMNS), list(_MODE_SHARE_COLUMNS), "name", "value"
    )
    counts = count_by(unpivoted, [*FILE_COLUMNS, "name", "value"], "records")

    def mode_share(name: str) -> Column:
        value_count = when(col("name") == name, col("records"))
        return (F.max(value_count) / F.sum(value_count)).alias(f"one_{name}")

    return counts.groupBy(*FILE_COLUMNS).agg(*map(mode_share, _MODE_SHARE_COLUMNS))
