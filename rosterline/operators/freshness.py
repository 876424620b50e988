"""Source freshness checks."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rosterline.functions import seconds_between, timestamp


@dataclass(frozen=True)
class FreshnessThresholds:
    """Age thresholds for the latest record. An age equal to a threshold does not breach it."""

    warn_after: timedelta
    error_after: timedelta

    def judge(self, latest_ts: Column, now: Column) -> dict[str, Column]:
        """Return ``age_seconds`` and ``status`` (pass, warn or error; error if the age is null)."""
        age = seconds_between(latest_ts, now)
        status = (
            when(age <= self.warn_after.total_seconds(), "pass")
            .when(age <= self.error_after.total_seconds(), "warn")
            .otherwise("error")
        )
        return {"age_seconds": age, "status": status}

    def of_table(self, df: DataFrame, timestamp_col: str, now: datetime) -> DataFrame:
        """Return one row with the latest timestamp (``newest``), its age and freshness status."""
        latest_df = df.agg(F.max(timestamp_col).alias("newest"))
        return latest_df.withColumns(self.judge(col("newest"), timestamp(now)))
