"""Predict a practitioner's specialty from their credential and the specialties in their practice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    max_by,
    regexp_replace,
    struct,
)

from rosterline.operators.counts import count_by
from rosterline.operators.joins import lookup_join
from rosterline.operators.reshape import union_all

# Smoothing pseudo-count added to each practice, split according to overall specialty frequencies.
_PRIOR_STRENGTH = 2.0


def predict_specialties(practitioners: DataFrame) -> DataFrame:
    """Add ``predicted_code`` and its ``confidence`` to rows of ``tin``, ``credential``, ``code``.

    Rows with a null ``code`` are excluded from training; if all codes are null, so are the
    predictions. The model is naive Bayes: a code's frequency given the credential, times its lift
    in the practice over the overall frequency. Only a code seen in the practice or the credential's
    most frequent code can score highest, so only those are scored, once per practice and
    credential. The input is scanned several times.
    """
    normalized = practitioners.withColumn(
        "degree", regexp_replace("credential", "[^A-Z]", "")
    )
    group_keys = ["tin", "degree"]
    labeled = normalized.filter(isnotnull("code"))
    code_counts = count_by(labeled, ["code"], "everywhere")
    degree_counts = count_by(labeled, ["degree", "code"], "with_degree")
    practice_counts = count_by(labeled, ["tin", "code"], "colleagues")

    def most_frequent_code(count_column: str):
        return max_by("code", struct(count_column, "code"))

    degree_stats = degree_counts.groupBy("degree").agg(
        most_frequent_code("with_degree").alias("usual_code"),
        F.sum("with_degree").alias("degree_holders"),
    )
    groups = lookup_join(
        normalized.select(group_keys).distinct(), degree_stats, ["degree"]
    )
    default_code = coalesce(
        "usual_code", code_counts.agg(most_frequent_code("everywhere")).scalar()
    )
    candidates = union_all(
        [
            groups.withColumn("code", default_code),
            lookup_join(groups, practice_counts, ["tin"], "inner"),
        ]
    )
    candidates = lookup_join(candidates, code_counts, ["code"], "inner")
    candidates = lookup_join(candidates, degree_counts, ["degree", "code"])

    prior = col("everywhere") / code_counts.agg(F.sum("everywhere")).scalar()
    smoothed_degree_count = col("with_degree") + prior
    scored = candidates.fillna(
        0, ["colleagues", "with_degree", "degree_holders"]
    ).withColumns(
        {
            "from_colleagues": smoothed_degree_count * col("colleagues") / prior,
            "from_usual_mix": smoothed_degree_count * _PRIOR_STRENGTH,
        }
    )
    score = col("from_colleagues") + col("from_usual_mix")
    normalizer = (
        F.sum("from_colleagues") + (F.max("degree_holders") + 1) * _PRIOR_STRENGTH
    )
    predictions = scored.groupBy(group_keys).agg(
        max_by("code", struct(score, "code")).alias("predicted_code"),
        F.round(F.max(score) / normalizer, 6).alias("confidence"),
    )
    return lookup_join(normalized, predictions, group_keys).drop("degree")
