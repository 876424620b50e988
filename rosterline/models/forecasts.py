"""Volume and reject rate forecasts based on each source system's delivery history.

Both models use medians. Initial loads, backfills and malformed files are rare but extreme outliers
that would skew a mean away from the typical delivery.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    median,
    percentile,
    sequence,
    weekday,
    when,
)

from rosterline.functions import timestamp
from rosterline.operators.counts import count_by
from rosterline.operators.joins import lookup_join
from rosterline.providers.columns import FILE_COLUMNS
from rosterline.providers.layers import file_quality
from rosterline.session import checkpoint

# Record count at which a source's own rate and the baseline are weighted equally.
_SHRINKAGE_RECORDS = 30


def forecast_daily_volumes(
    landed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return actual and expected daily record counts per source, fit on days before ``first_day``.

    The forecast is the source's median for that day of the week, including days with no records.
    ``baseline_records`` is the source's daily mean, for comparison.
    """
    day = col("batch_day")
    with_batch_day = landed.withColumn("batch_day", col("batch_at").cast("date"))
    daily_counts = checkpoint(
        count_by(with_batch_day, ["source_system", "batch_day"], "actual_records")
    )
    date_spine = (
        daily_counts.filter(isnotnull("source_system") & (day < first_day))
        .select(
            "source_system", daily_counts.agg(F.min(day)).scalar().alias("batch_day")
        )
        .distinct()
        .withColumn(
            "batch_day", explode(sequence(day, lit(last_day), lit(timedelta(1))))
        )
    )
    historical_count = when(day < first_day, col("actual_records"))
    baseline = avg(historical_count).over(Window.partitionBy("source_system"))
    weekday_median = median(historical_count).over(
        Window.partitionBy("source_system", weekday(day))
    )
    return (
        date_spine.join(daily_counts, ["source_system", "batch_day"], "left")
        .fillna({"actual_records": 0})
        .withColumn("baseline_records", baseline)
        .withColumn("expected_records", coalesce(weekday_median, "baseline_records"))
        .filter(day >= first_day)
    )


def forecast_reject_rates(validated: DataFrame, since: datetime) -> DataFrame:
    """Return the actual and expected reject rate of each file first seen at or after ``since``.

    The forecast is the median rate of the source's earlier files, weighted by record count. It is
    shrunk toward the global ``baseline_rate``, more strongly for sources with less history.
    """
    files = checkpoint(file_quality(validated, first_batch_at=F.min("batch_at")))
    is_historical = col("first_batch_at") < timestamp(since)
    history = files.filter(is_historical)
    baseline = history.agg(F.sum("rejected_records") / F.sum("total_records")).scalar()
    # Rates have four decimal places, so the exact median buffers at most 10,001 values per source.
    source_stats = history.groupBy("source_system").agg(
        percentile("reject_rate", 0.5, col("total_records")).alias("usual_rate"),
        F.sum("total_records").alias("past_records"),
    )
    source_weight = col("past_records") / (col("past_records") + _SHRINKAGE_RECORDS)
    adjustment = coalesce(source_weight * (col("usual_rate") - baseline), lit(0.0))
    return lookup_join(
        files.filter(~is_historical), source_stats, ["source_system"]
    ).select(
        *FILE_COLUMNS,
        "first_batch_at",
        "total_records",
        "reject_rate",
        baseline.alias("baseline_rate"),
        (baseline + adjustment).alias("expected_rate"),
    )
