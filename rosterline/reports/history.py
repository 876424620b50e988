"""Reports on SCD2 provider history: lookups, audit trails, status periods and network movement."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    every,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from rosterline.functions import (
    days_between,
    identifier_digits,
    matches_whole,
    month_of,
    timestamp,
)
from rosterline.operators.joins import lookup_join, anti_join
from rosterline.operators.ordered import prepare_ordered_rows
from rosterline.operators.point_in_time import PointInTimeLookup
from rosterline.operators.ranking import first_per_key, number_rows
from rosterline.operators.reshape import explode_findings, union_all
from rosterline.providers.columns import NPI_FORMAT, TRACKED_COLUMNS
from rosterline.providers.history import get_history_tracking, with_version_ids
from rosterline.session import checkpoint

_VERSION_ORDER = ["valid_from", "version_id"]


def build_version_finder(history: DataFrame) -> PointInTimeLookup:
    """Build a point-in-time lookup over the history for ``resolve_lookups``."""
    history = with_version_ids(history)
    return PointInTimeLookup(history, get_history_tracking(history))


def resolve_lookups(
    requests: DataFrame, version_lookup: PointInTimeLookup
) -> DataFrame:
    """Return one row per ``lookup_id`` with the version of its ``npi`` effective at ``as_of``.

    Adds a ``version`` struct and an ``outcome``: found, not_covered, unknown_npi or bad_request.
    The returned NPI is normalized to digits.
    """
    requests = requests.withColumn("npi", identifier_digits("npi"))
    is_invalid = isnull("npi") | isnull("as_of") | ~matches_whole("npi", NPI_FORMAT)
    outcome = (
        when(is_invalid, "bad_request")
        .when(~col("is_known_key"), "unknown_npi")
        .when(isnull("version"), "not_covered")
        .otherwise("found")
    )
    return (
        version_lookup.find(requests, "lookup_id", "as_of")
        .withColumn("outcome", outcome)
        .withColumn("version", when(col("outcome") == "found", col("version")))
        .drop("is_known_key")
    )


def version_listing(history: DataFrame) -> DataFrame:
    """List each provider's versions in order, with version number and duration in days."""
    display_columns = [
        "provider_display_name",
        "address_line_1",
        "phone",
        "email",
        "network_status",
    ]
    numbered = (
        prepare_ordered_rows(with_version_ids(history), ["npi"], _VERSION_ORDER)
        .row_number("version_number")
        .row_count("version_count")
        .result()
    )
    return numbered.select(
        "version_id",
        "npi",
        "version_number",
        "version_count",
        *display_columns,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_open"),
        days_between(col("valid_from"), col("valid_to")).alias("days_in_force"),
    ).orderBy("npi", *_VERSION_ORDER)


def attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per tracked attribute that changed from the provider's previous version."""
    ordered = prepare_ordered_rows(with_version_ids(history), ["npi"], _VERSION_ORDER)
    with_previous = ordered.previous("before", *TRACKED_COLUMNS).result()
    previous = col("before")
    cases = [
        (
            ~equal_null(previous[name], name),
            {
                "attribute": lit(name),
                "old_value": previous[name],
                "new_value": col(name),
            },
        )
        for name in TRACKED_COLUMNS
    ]
    version_columns = ["npi", "version_id", col("valid_from").alias("changed_at")]
    return explode_findings(
        with_previous.filter(previous.isNotNull()), version_columns, cases
    )


def repair_history(history: DataFrame) -> DataFrame:
    """Remove overlaps, empty intervals and redundant versions from the history.

    The columns are unchanged, and every lookup returns the same outcome and tracked values. Gaps
    are therefore preserved, and a provider with only empty intervals keeps one so its NPI stays
    known. If a version is split by another, its first interval keeps the ID and the rest get new IDs.
    """
    history = with_version_ids(history)
    intervals = checkpoint(_merge_effective_intervals(history))
    first_starts = intervals.groupBy("version_id").agg(
        F.min("valid_from").alias("first_from")
    )
    attributes = history.drop("npi", "valid_from", "valid_to").join(
        first_starts, "version_id"
    )
    versions = lookup_join(intervals, attributes, ["version_id"], "inner")
    resumed = number_rows(
        versions.filter("valid_from > first_from"), ["npi", "valid_from"], "place"
    )
    max_version_id = history.agg(F.max("version_id")).scalar()

    never_effective = anti_join(history, intervals, ["npi"])
    placeholders = first_per_key(
        never_effective, ["npi"], [desc(name) for name in _VERSION_ORDER]
    )
    return union_all(
        [
            versions.filter("valid_from = first_from"),
            resumed.withColumn("version_id", max_version_id + col("place")),
            placeholders.withColumn("valid_to", col("valid_from")),
        ]
    ).select(history.columns)


def status_spans(history: DataFrame) -> DataFrame:
    """Return contiguous periods per provider and network status. ``span_to`` is null if open-ended.

    A version starts a new span unless an earlier one with the same status overlaps or adjoins it.
    """
    start = col("valid_from")
    end = col("valid_to")
    intervals = with_version_ids(history).filter(end.isNull() | (end > start))
    new_span_start = when(isnull("reach") | (start > col("reach")), start)
    with_span_starts = (
        prepare_ordered_rows(intervals, ["npi", "network_status"], _VERSION_ORDER)
        .max_before("reach", coalesce(end, timestamp(datetime.max)))
        .max_before("running_since", new_span_start)
        .result()
    )
    span_from = coalesce(new_span_start, "running_since").alias("span_from")
    return with_span_starts.groupBy("npi", "network_status", span_from).agg(
        when(every(end.isNotNull()), F.max(end)).alias("span_to"),
        count("*").alias("versions"),
    )


def network_movement(history: DataFrame) -> DataFrame:
    """Count opening and closing active providers, additions and departures per month and state.

    Covers the months from the earliest ``valid_from`` through the latest.
    """
    first_month = history.agg(month_of(F.min("valid_from"))).scalar()
    last_month = history.agg(month_of(F.max("valid_from"))).scalar()
    monthly_versions = _get_month_start_versions(
        with_version_ids(history), add_months(last_month, 1)
    )

    month_state = struct("month_start", "state")
    next_month_state = month_state.withField(
        "month_start", add_months("month_start", 1)
    )
    is_retained = (
        lead(month_state).over(Window.partitionBy("npi").orderBy("month_start"))
        == next_month_state
    )
    active_counts = (
        monthly_versions.filter(col("network_status") == "ACTIVE")
        .withColumn("stays", is_retained)
        .groupBy("month_start", "state")
        .agg(count("*").alias("active"), count_if("stays").alias("stayers"))
    )
    # Each month's opening count is also the previous month's closing count.
    boundary_counts = active_counts.selectExpr(
        "state",
        "stack(2, month_start, active, stayers, 0L, add_months(month_start, -1), 0L, 0L, active)"
        " AS (month_start, at_start, stayers, at_end)",
    )
    return (
        boundary_counts.filter(col("month_start").between(first_month, last_month))
        .groupBy("month_start", "state")
        .agg(
            F.sum("at_start").alias("active_at_start"),
            (F.sum("at_end") - F.sum("stayers")).alias("joined"),
            (F.sum("at_start") - F.sum("stayers")).alias("departed"),
            F.sum("at_end").alias("active_at_end"),
        )
    )


def _merge_effective_intervals(history: DataFrame) -> DataFrame:
    """Merge contiguous intervals with equal tracked values, keeping the starting version's ID."""
    endpoints = explode(array("valid_from", "valid_to")).alias("since")
    boundaries = (
        history.select("npi", endpoints)
        .dropna()
        .withColumn("instant", struct("npi", "since"))
    )
    versions = history.select(
        "npi", *_VERSION_ORDER, "valid_to", struct(*TRACKED_COLUMNS).alias("state")
    )
    timeline = (
        PointInTimeLookup(versions, get_history_tracking(versions))
        .find(boundaries, "instant", "since")
        .select("npi", "since", "version.state", "version.version_id")
    )
    changes = (
        prepare_ordered_rows(checkpoint(timeline), ["npi"], ["since"])
        .previous("before", "state")
        .result()
        .filter("NOT before.state <=> state")
        .drop("before")
    )
    return (
        prepare_ordered_rows(checkpoint(changes), ["npi"], ["since"])
        .next("after", "since")
        .result()
        .filter(isnotnull("state"))
        .selectExpr(
            "npi", "version_id", "since AS valid_from", "after.since AS valid_to"
        )
    )


def _get_month_start_versions(history: DataFrame, end_month: Column) -> DataFrame:
    """Return each provider's version effective at 00:00 on each ``month_start``."""

    def get_month_start_before(column: str) -> Column:
        return month_of(col(column) - expr("INTERVAL 1 MICROSECOND"))

    month_bounds = {
        "first_start": add_months(get_month_start_before("valid_from"), 1),
        "last_start": least(get_month_start_before("valid_to"), end_month),
    }
    month_starts = sequence("first_start", "last_start", expr("INTERVAL 1 MONTH"))
    candidates = (
        history.withColumns(month_bounds)
        .filter("first_start <= last_start")
        .withColumn("month_start", explode(month_starts))
    )
    return first_per_key(
        candidates, ["npi", "month_start"], [desc(c) for c in _VERSION_ORDER]
    )
