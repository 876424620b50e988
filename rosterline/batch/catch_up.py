"""Watermark-based incremental loading of a stored table from its upstream table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterline.functions import timestamp
from rosterline.operators.increments import filter_after_watermark
from rosterline.operators.reshape import union_all
from rosterline.operators.schemas import compare_schemas, has_column
from rosterline.sources.store import Table


def load_incremental(
    table: Table,
    upstream: DataFrame,
    *,
    loaded_at: str,
    mark: str,
    derive: Callable[[DataFrame], DataFrame],
    absorb: Callable[[DataFrame], None],
    rebuild: bool = False,
) -> None:
    """Load upstream rows whose ``loaded_at`` is after the table's watermark, ``max(mark)``.

    ``derive`` transforms upstream rows into target rows, and ``absorb`` appends or merges them in
    a single write. The watermark is read from the target table itself, so a run that failed at any
    point can be completed by rerunning it.

    The table is rebuilt from all of ``upstream`` if ``rebuild`` is set, or if it has no watermark
    because it does not exist, is empty or predates the ``mark`` column.
    """
    watermark = None
    if not rebuild and table.exists() and has_column(target_df := table.read(), mark):
        upstream_times = upstream.select(col(loaded_at).alias("offered"))
        load_times = union_all(
            [upstream_times, target_df.select(col(mark).alias("held"))]
        )
        upstream_max, watermark = load_times.agg(
            F.max("offered"), F.max("held")
        ).first()
    if watermark is None:
        table.replace(derive(upstream))
        return

    new_df = derive(filter_after_watermark(upstream, loaded_at, timestamp(watermark)))
    if (upstream_max and upstream_max > watermark) or compare_schemas(
        target_df.schema, new_df.schema
    ):
        absorb(new_df)
