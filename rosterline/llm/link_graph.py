"""TrustRank and Anti-Trust Rank on the host link graph.

Good hosts rarely link to bad ones, so trust propagates forward along links from trusted seeds
(Gyöngyi et al., "Combating Web Spam with TrustRank", 2004), and distrust propagates backward from
blocked seeds to the hosts linking to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust
Rank", 2006). Both are personalised PageRanks and are computed in the same joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rosterline.operators.joins import lookup_join, anti_join
from rosterline.session import materialize

# Iterations within a job reuse a single shuffle of the edges. Lineage is truncated between jobs.
_STEPS_PER_JOB = 5


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached by either score.

    Each score sums to 1 or 0 across hosts. ``edges`` has ``host`` and ``target``, and ``seeds`` has
    ``host`` and ``is_trusted``. Edges are deduplicated; self-loops and nulls are ignored. A seed
    listed as both trusted and blocked is treated as blocked, and no trust propagates into a blocked
    seed. Score that reaches a dangling node is redistributed to the seeds.
    """
    seeds = materialize(
        seeds.dropna().groupBy("host").agg(F.min("is_trusted").alias("is_trusted"))
    )
    transitions = materialize(
        _transition_weights(edges, seeds.filter("NOT is_trusted"))
    )
    restart = seeds.select("is_trusted", "host", lit(1 - damping).alias("score"))
    scores = restart.withColumn("score", lit(1.0))
    for step in range(1, steps + 1):
        contributions = lookup_join(
            transitions, scores, ["is_trusted", "host"], "inner"
        ).select("is_trusted", "target", damping * col("share") * col("score"))
        by_host = restart.union(contributions).groupBy("is_trusted", "host")
        scores = by_host.agg(F.sum("score").alias("score"))
        if step % _STEPS_PER_JOB == 0 or step == steps:
            scores = materialize(scores)
    totals = dict(scores.groupBy("is_trusted").sum("score").collect())
    normalized = [
        F.sum(when(col("is_trusted") == is_trusted, col("score")).otherwise(0.0))
        / totals.get(is_trusted, 1.0)
        for is_trusted in (True, False)
    ]
    return scores.groupBy("host").agg(
        normalized[0].alias("trust"), normalized[1].alias("distrust")
    )


def _transition_weights(edges: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return the ``share`` of its trust or distrust that each ``host`` passes to a ``target``."""
    links = materialize(
        edges.select("host", "target").filter("host != target").distinct()
    )
    forward = anti_join(links, blocked.select(col("host").alias("target")), ["target"])
    transitions = forward.select(lit(True).alias("is_trusted"), "host", "target").union(
        links.select(lit(False), "target", "host")
    )
    weights = transitions.groupBy("is_trusted", "host").agg(
        (1 / count("*")).alias("share")
    )
    return lookup_join(transitions, weights, ["is_trusted", "host"], "inner")
