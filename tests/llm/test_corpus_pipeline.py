"""Test each pipeline stage on a corpus with injected and edge-case documents."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rosterline.session import materialize
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
COPY, NEAR_COPY, HALF_COPY, NO_LANGUAGE = range(10_000, 10_004)


def run_stages(spark, docs):
    """Run the stages, adding conflicting columns to every input, and return each stage's rows."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), "unused"))
        assert (docs.columns == COLUMNS) == (name != "tokenize")
        results[name] = docs.collect()
    return results


@pytest.fixture(scope="module")
def clean(sample_dir):
    """Reasonably long documents with little shingle overlap between them."""
    selected, seen_shingles = [], set()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        words = split_words(row["text"].lower())
        shingles = set(zip(words, words[1:], words[2:], words[3:], words[4:]))
        if len(shingles) > max(
            150, 0.9 * len(words), 5 * len(shingles & seen_shingles)
        ):
            selected.append((row["doc_id"] + 1000, *list(row.values())[1:]))
            seen_shingles |= shingles
    return selected


@pytest.fixture(scope="module")
def results(spark, clean):
    text, *metadata = clean[0][1:]
    injected = [
        (COPY, text.replace(" ", "\t "), *metadata),
        (
            NEAR_COPY,
            apply_random_edits(random.Random(9), text, 2) + " again",
            *metadata,
        ),
        (HALF_COPY, text[: len(text) // 2], *metadata),
        (NO_LANGUAGE, "404 500 " * 99, *metadata),
    ]
    edge_cases = make_edge_case_rows(
        [f"the {word} of it" for word in ("one", "two", "end", "rest", "best")]
    )
    return run_stages(
        spark, documents(spark, [*clean, clean[1], *injected, *edge_cases])
    )


@pytest.mark.parametrize(
    ("stage", "planted_left"),
    [
        ("language_id", {COPY, NEAR_COPY, HALF_COPY}),
        ("exact_dedup", {NEAR_COPY, HALF_COPY}),
        ("near_dedup", {HALF_COPY}),
    ],
)
def test_filter_drops_injected_document_and_keeps_clean_ones(
    results, clean, stage, planted_left
):
    ids = {row.doc_id for row in results[stage] if (row.doc_id or 0) >= 1000}
    assert ids == {row[0] for row in clean} | planted_left


def test_source_mixing_upsamples_and_downsamples_documents(results):
    input_rows = set(results["near_dedup"])
    sample_counts = Counter(results["mix_sources"])
    assert set(sample_counts) < input_rows and 1 < max(sample_counts.values()) <= 3


def test_every_sampled_row_is_tokenized_losslessly(results):
    sampled = results["mix_sources"]
    tokenized = results["tokenize"]
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in sampled
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )


def test_publish_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            should_fail = calls == [0, 1]
            return docs.filter(
                f"doc_id != {doc_id} AND assert_true(NOT {should_fail}) IS NULL"
            )

        return f"without_{doc_id}", stage

    def publish_and_read_ids():
        path = corpus_pipeline.publish(spark, str(tmp_path), f"{tmp_path}/store")
        return sorted(row.doc_id for row in spark.read.parquet(path).collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    spark.range(4).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="is not true"):
        publish_and_read_ids()
    assert publish_and_read_ids() == publish_and_read_ids() == [2, 3] and calls == [
        0,
        1,
        1,
    ]
    spark.range(7, 8).toDF("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet", "append"
    )
    assert publish_and_read_ids() == [2, 3, 7] and calls == [0, 1, 1, 0, 1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
