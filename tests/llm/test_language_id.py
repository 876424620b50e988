import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rosterline.llm import crf, jobs
from rosterline.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_tagger,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return jobs.read_documents(spark, sample_dir)


@pytest.fixture(scope="module")
def tagger(corpus):
    return train_tagger(corpus.filter("doc_id % 2 = 0"))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 8, 9, 12])
    emissions = 3 * rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        positions = list(range(start, end))
        weights = np.exp(
            [
                emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    posterior = crf.Posterior(emissions, transitions, offsets)
    assert np.allclose(posterior.marginals(), marginals)
    assert np.allclose(posterior.expected_transitions(), transition_counts)


def test_identifies_language_of_held_out_documents(spark, sample_dir, corpus):
    predictions = (
        jobs.document_languages(spark, sample_dir).join(corpus, "doc_id").collect()
    )
    assert len(predictions) == corpus.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
    assert np.mean([row.kept for row in held_out]) > 0.98


def test_identifies_language_per_word_in_code_switched_text(spark, corpus, tagger):
    held_out = (
        corpus.filter("doc_id % 2 = 1 AND n_chars > 1500").orderBy("doc_id").collect()
    )
    words = [(word, row.lang) for row in held_out for word in row.text.split()[100:112]]
    mixed = documents(spark, [(1, " ".join(word for word, _ in words))])
    spans = identify_languages(mixed, tagger).first().spans
    num_correct = sum(
        lang == span.lang for span in spans for _, lang in words[span.start : span.end]
    )
    assert num_correct > 0.95 * len(words)


def test_tagger_favors_same_language_transitions(tagger):
    assert (tagger.transitions.argmax(axis=1) == np.arange(len(tagger.languages))).all()


def test_training_ignores_ids_order_duplicates_and_unlabelled_rows(corpus, tagger):
    training_docs = corpus.filter("doc_id % 2 = 0")
    unlabelled = corpus.withColumn("lang", lit(None))
    perturbed = (
        training_docs.union(training_docs)
        .union(unlabelled)
        .withColumn("doc_id", lit(7))
        .repartition(5)
    )
    assert np.array_equal(train_tagger(perturbed).transitions, tagger.transitions)


def test_language_is_undetermined_iff_text_has_no_letters(spark, tagger):
    rows = make_edge_case_rows(["the of and", "der die das", "…", "a", "漢"])
    docs = documents(spark, rows)
    predictions = identify_languages(docs, tagger).collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    non_alpha_ids = [id_ for id_, text in rows if not any(map(str.isalpha, text or ""))]
    assert_same_rows(
        [row for row in predictions if row.lang_pred == "und"],
        [(id_, "und", 0.0, [], False) for id_ in non_alpha_ids],
    )
    identified = drop_unidentified(docs, tagger)
    assert identified.columns == docs.columns
    assert_same_rows(
        identified.select("doc_id").collect(),
        [row[:1] for row in predictions if row.kept],
    )


@pytest.mark.parametrize("rows", [[], [(1, "no label"), (2, "123", "en")]])
def test_language_is_undetermined_without_labelled_text(spark, rows):
    docs = documents(spark, rows)
    predictions = identify_languages(docs, train_tagger(docs)).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * len(rows)


def test_trains_on_single_labelled_word(spark):
    docs = documents(spark, [(1, "hej", "sv"), (2, "anything else")])
    predictions = identify_languages(docs, train_tagger(docs)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("sv", 1.0)}
