"""Reports on the current provider network: directory, dashboard and cross-source conflicts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    grouping,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from rosterline.functions import matches_whole
from rosterline.operators.ranking import number_rows
from rosterline.providers.columns import PHONE_FORMAT
from rosterline.providers.layers import latest_records, survivor_order

COMPARED_ATTRIBUTES = (
    "tin",
    "network_status",
    "address_line_1",
    "zip5",
    "phone",
    "email",
)


def directory(dimension: DataFrame) -> DataFrame:
    """List names, contact details and network status in NPI order, numbered by ``position``."""
    columns = [
        "npi",
        "provider_display_name",
        "address_line_1",
        "phone",
        "email",
        "network_status",
    ]
    return number_rows(dimension.select(columns), ["npi"], "position").select(
        "position", *columns
    )


def dashboard(dimension: DataFrame) -> DataFrame:
    """Count providers and tax entities by state, type and status, including all subtotals."""
    cube_columns = ["state", "provider_type", "network_status"]

    def build_label(column: str) -> Column:
        value = coalesce(column, lit("(unknown)"))
        return when(grouping(column) == 1, "(all)").otherwise(value).alias(column)

    # Pre-aggregate by TIN to shrink the input, since the cube expands each row eight times.
    counts_by_tin = dimension.groupBy(*cube_columns, "tin").agg(
        count("*").alias("providers"),
        count_if(matches_whole("phone", PHONE_FORMAT)).alias("with_phone"),
        count("email").alias("with_email"),
    )
    totals = counts_by_tin.cube(cube_columns).agg(
        struct(*map(build_label, cube_columns)).alias("labels"),
        F.sum("providers").alias("providers"),
        count_distinct("tin").alias("tax_entities"),
        F.sum("with_phone").alias("with_phone"),
        F.sum("with_email").alias("with_email"),
    )
    return totals.select(
        "labels.*", "providers", "tax_entities", "with_phone", "with_email"
    )


def source_conflicts(validated: DataFrame) -> DataFrame:
    """Return provider attributes that conflict across source systems' latest valid records.

    The published record is the top-ranked of those records, so the full feed is ranked only once.
    """
    latest = latest_records(
        validated.filter("is_valid_record"), per=["npi", "source_system"]
    )
    precedence_window = Window.partitionBy("npi").orderBy(*survivor_order())
    published = first(struct(*COMPARED_ATTRIBUTES)).over(precedence_window)
    attribute_structs = [
        struct(
            lit(name).alias("attribute"),
            col(name).alias("value"),
            col("published")[name].alias("published_value"),
        )
        for name in COMPARED_ATTRIBUTES
    ]
    return (
        latest.withColumn("published", published)
        .filter(isnotnull("source_system"))
        .select("npi", inline(array(*attribute_structs)))
        .filter("value <> ''")
        .groupBy("npi", "attribute")
        .agg(
            count("*").alias("reporting_systems"),
            count_distinct("value").alias("distinct_values"),
            F.max("published_value").alias("published_value"),
            expr("count_if(value = published_value)").alias("agreeing_systems"),
        )
        .filter("distinct_values > 1")
    )
