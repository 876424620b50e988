"""Word-level language identification that detects code-switched text.

A tagger is trained on a bounded sample of labelled documents. Every word in the corpus is then
labelled with the forward-backward algorithm, in a single scan without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from rosterline.llm import arrays
from rosterline.llm.expressions import text_or_empty
from rosterline.llm.word_tagger import Words, WordTagger

UNDETERMINED = "und"

_SLICE_BYTES = 2 * 2**20
_DRAWS = 2**53
_PREDICTION_SCHEMA = """
    lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>
"""


def train_tagger(
    docs: DataFrame,
    documents_per_language: int = 500,
    excerpt_chars: int = 600,
    max_languages: int = 100,
) -> WordTagger:
    """Train a tagger on documents with a ``lang`` label and at least one letter in ``text``.

    For each of the ``max_languages`` most frequent labels, about ``documents_per_language``
    distinct texts are sampled by hash, and an excerpt of ``excerpt_chars`` is taken from each at a
    pseudorandom offset. Only the excerpts are collected to the driver, capped at twice the planned
    sample size. Ids, row order and duplicates do not affect the result. If there is no labelled
    text, the tagger has no languages.
    """
    labelled = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed = labelled.withColumn("draw", pmod(xxhash64("text"), lit(_DRAWS)))
    lang_counts = hashed.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    lang_counts = lang_counts.orderBy(desc("texts"), "lang").limit(max_languages)
    start = 1 + col("draw") % greatest(length("text") - excerpt_chars + 1, lit(1))
    sample = (
        hashed.join(broadcast(lang_counts), "lang")
        .withColumn("rank", col("draw") / _DRAWS * col("texts"))
        .filter(col("rank") < documents_per_language)
        .select(
            "rank",
            "lang",
            substring("text", start.cast("int"), excerpt_chars).alias("text"),
        )
        .distinct()
        .orderBy("rank", "lang", "text")
        .limit(2 * documents_per_language * max_languages)
        .collect()
    )
    return WordTagger.train([row.text for row in sample], [row.lang for row in sample])


def identify_languages(
    docs: DataFrame, tagger: WordTagger, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``spans`` and ``kept`` for each row.

    ``score`` is the expected fraction of words in ``lang_pred``, the most likely language (ties go
    to the first in sort order). ``spans`` are half-open ranges of word positions in one language.
    Words without a letter are skipped. If the text is null or has no letters, or the tagger has no
    languages, the result is ``und`` with a score of 0 and no spans. A document is ``kept`` if its
    language is identified with a score of at least ``min_score``.
    """
    predictions = docs.select("doc_id", _prediction_column(tagger).alias("found"))
    return predictions.select(
        "doc_id",
        "found.*",
        _meets_min_score(predictions.found, min_score).alias("kept"),
    )


def drop_unidentified(
    docs: DataFrame, tagger: WordTagger, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``identify_languages`` marks as ``kept``, with all their columns."""
    predictions = docs.select(
        struct("*").alias("record"), _prediction_column(tagger).alias("found")
    )
    return predictions.filter(_meets_min_score(predictions.found, min_score)).select(
        "record.*"
    )


def _meets_min_score(prediction: Column, min_score: float) -> Column:
    return (prediction.score > 0) & (prediction.score >= min_score)


def _prediction_column(tagger: WordTagger) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def tag_words(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(partial(_predict, tagger), texts, _SLICE_BYTES)

    return tag_words(text_or_empty())


def _predict(tagger: WordTagger, texts: pa.Array) -> pa.StructArray:
    if not tagger.languages:
        return _predict(
            WordTagger([UNDETERMINED], [[]]), pa.nulls(len(texts), pa.string())
        )
    words = Words.of(texts)
    marginals = tagger.marginals(words)
    doc_indices = arrays.parent_indices(words.offsets)
    expected_counts = np.column_stack(
        [np.bincount(doc_indices, probs, len(texts)) for probs in marginals.T]
    )
    word_counts = np.diff(words.offsets)
    languages = pa.array([*tagger.languages, UNDETERMINED], pa.string())
    best_lang = np.where(
        word_counts > 0, expected_counts.argmax(axis=1), len(tagger.languages)
    )
    score = np.minimum(expected_counts.max(axis=1) / np.maximum(word_counts, 1), 1.0)

    labels = marginals.argmax(axis=1)
    starts = np.flatnonzero(arrays.run_starts(doc_indices, labels))
    ends = starts + np.diff(starts, append=len(labels)) - 1
    spans = pa.StructArray.from_arrays(
        [
            words.positions[starts],
            words.positions[ends] + 1,
            languages.take(labels[starts]),
        ],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            languages.take(best_lang),
            score,
            arrays.to_list_array(np.searchsorted(starts, words.offsets), spans),
        ],
        ["lang_pred", "score", "spans"],
    )
