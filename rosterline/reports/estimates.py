"""Approximate feed statistics computed in a single scan, shuffling only fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    nullif,
    octet_length,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from rosterline.functions import digits_only, hours_between, month_of
from rosterline.operators.ranking import number_rows
from rosterline.session import get_task_count

# Distinct-count sketches have 2**14 entries, for a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# Enough counters to keep the frequency error below 0.03% of the row count.
_FREQUENCY_COUNTERS = 10_000


def provider_counts(landed: DataFrame) -> DataFrame:
    """Count records and estimate distinct NPIs and TINs by source system and month, with totals."""
    month = month_of(col("batch_at")).alias("month_start")
    sketches = landed.groupBy("source_system", month).agg(
        count("*").alias("records"),
        hll_sketch_agg(_parse_identifier("npi", 10), _SKETCH_BITS).alias("npis"),
        hll_sketch_agg(_parse_identifier("tin", 9), _SKETCH_BITS).alias("tins"),
    )
    totals = sketches.cube("source_system", "month_start").agg(
        lit(["system_month", "system", "month", "all"])[grouping_id()].alias("level"),
        F.sum("records").alias("total_records"),
        hll_sketch_estimate(hll_union_agg("npis")).alias("approx_providers"),
        hll_sketch_estimate(hll_union_agg("tins")).alias("approx_tins"),
    )
    return totals.select("level", *totals.drop("level").columns)


def delivery_lag(landed: DataFrame) -> DataFrame:
    """Compute ingest-to-load lag quantiles in hours and late record counts per source system."""
    lag = col("lag")
    quantiles = percentile_approx(lag, [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    return (
        landed.filter(isnotnull("ingested_at"))
        .withColumn("lag", hours_between(col("ingested_at"), col("batch_at")))
        .groupBy("source_system")
        .agg(
            count("*").alias("records"),
            count_if(lag > 24).alias("over_24h"),
            count_if(lag > 48).alias("over_48h"),
            quantiles[0].alias("p50_hours"),
            quantiles[1].alias("p90_hours"),
            quantiles[2].alias("p99_hours"),
        )
    )


def frequent_identifiers(
    standardized: DataFrame, min_support: float = 0.0015
) -> DataFrame:
    """Find NPIs, TINs, phones and emails whose estimated share of records reaches ``min_support``.

    Per-partition sketches are merged in a two-level tree aggregation, so each task receives at
    most about sqrt(num_partitions) sketches.
    """
    columns = ["npi", "tin", "phone", "email"]
    max_items_tracked = lit(_FREQUENCY_COUNTERS)

    def build_sketch(name: str) -> Column:
        value = nullif(name, lit(""))
        return call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
            name
        )

    def estimate_top_k(name: str) -> Column:
        # At most 1 / min_support values can qualify. Double that for null and overestimates.
        k = lit(round(2 / min_support))
        merged = call_function("approx_top_k_combine", col(name), max_items_tracked)
        return call_function("approx_top_k_estimate", merged, k).alias(name)

    num_partitions = max(
        len(standardized.inputFiles()), get_task_count(standardized.sparkSession)
    )
    return (
        standardized.withColumn(
            "merger", spark_partition_id() % math.isqrt(num_partitions)
        )
        .groupBy("merger")
        .agg(count("*").alias("records"), *map(build_sketch, columns))
        # Without a grouping key, Spark would fail on the unused sketch of an empty partition.
        .groupBy(lit("all"))
        .agg(F.sum("records").alias("records"), *map(estimate_top_k, columns))
        .unpivot("records", columns, "column_name", "commonest")
        .select(
            "records",
            "column_name",
            inline("commonest").alias("value", "approx_records"),
        )
        .filter(
            isnotnull("value") & (col("approx_records") >= col("records") * min_support)
        )
        .drop("records")
    )


def source_overlap(landed: DataFrame) -> DataFrame:
    """Estimate the provider union, intersection and Jaccard index for each source system pair."""
    sketches = (
        landed.select("source_system", _parse_identifier("npi", 10).alias("npi"))
        .filter(isnotnull("source_system"))
        .groupBy("source_system")
        .agg(theta_sketch_agg("npi", _SKETCH_BITS).alias("npis"))
        .filter(theta_sketch_estimate("npis") > 0)
    )
    sources = number_rows(sketches, ["source_system"], "position")
    left = sources.toDF("system_a", "npis_a", "position")
    right = sources.filter("position > 1").selectExpr(
        "source_system AS system_b",
        "npis AS npis_b",
        "explode(sequence(1, position - 1)) AS position",
    )
    union_size = theta_sketch_estimate(theta_union("npis_a", "npis_b", _SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("npis_a", "npis_b"))
    return (
        left.join(right, "position")
        .select(
            "system_a",
            "system_b",
            union_size.alias("approx_union"),
            least(intersection_size, union_size).alias("approx_shared"),
        )
        .withColumn("approx_jaccard", col("approx_shared") / col("approx_union"))
    )


def _parse_identifier(name: str, length: int) -> Column:
    """Return a raw identifier's digits if there are exactly ``length`` of them, otherwise null."""
    digits = digits_only(name)
    return when(octet_length(digits) == length, digits)
