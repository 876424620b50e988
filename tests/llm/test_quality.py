import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from rosterline.llm import jobs
from rosterline.llm.quality import (
    LanguageProfile,
    QualityRules,
    fit_profiles,
    evaluate_quality,
)
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words

PROFILE = LanguageProfile(
    "en", [0.7, 0.2, 0.04, 0.0, 0.01, 0.04, 0.01], {"the": 0.2, "of": 0.1}
)


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def distance(counts, probabilities):
    pairs = [
        (count / sum(counts), probability)
        for count, probability in zip(counts, probabilities)
    ]
    terms = [p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p]
    return math.sqrt(sum(terms) / 2)


def test_metrics_match_brute_force(spark):
    rng = random.Random(6)
    texts = [
        generate_text(rng, length, vocab_size)
        for length in range(70)
        for vocab_size in (4, 30)
    ]
    half_repeated = " ".join(map(str, [*range(75), *range(25)]))
    rows = make_edge_case_rows(
        [*texts, half_repeated, f"{half_repeated} 25", "a\n \na\na \n \na\r\n\na"]
    )
    docs = documents(spark, [(*row, rng.choice(["en", "de", None])) for row in rows])
    actual = evaluate_quality(docs, fit_profiles(docs)).collect()
    assert_same_rows(
        [row[:7] for row in actual], [expected_metrics(*row) for row in rows]
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_distances_match_jensen_shannon(spark):
    docs = documents(spark, [(1, "The cat of the 漢 7, # " * 20)])
    actual = evaluate_quality(docs, [PROFILE]).first()
    assert actual.class_distance == pytest.approx(
        distance([10, 7, 1, 1, 1, 1, 1], PROFILE.class_shares)
    )
    assert actual.word_distance == pytest.approx(distance([1, 1, 5], [0.2, 0.1, 0.7]))


def test_distance_checks_require_minimum_length(spark):
    rules = QualityRules(min_words=1, min_chars_for_distance=10**6)
    rows = [(count, " ".join(f"item{n}" for n in range(count))) for count in (79, 80)]
    short_doc, long_doc = sorted(
        evaluate_quality(documents(spark, rows), [PROFILE], rules).collect()
    )
    assert (short_doc.kept, short_doc.word_distance, short_doc.class_distance) == (
        True,
        None,
        None,
    )
    assert not long_doc.kept


def test_profiles_are_robust_to_outliers(spark):
    rows = [(n, "the cat the dog", "en") for n in range(3)] + [
        (9, "| | | | | | | |", "en")
    ]
    (profile,) = fit_profiles(documents(spark, rows), common_words=2)
    assert profile.word_shares == {"the": 6 / 20, "cat": 3 / 20}
    assert profile.class_shares == pytest.approx([0.8, 0.2, 0, 0, 0, 0, 0], abs=0.01)


def test_drops_low_quality_and_keeps_clean_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    quality_df = (
        jobs.document_quality(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("n_words >= 50")
    )
    pass_rates = dict(
        quality_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05


def test_quality_evaluation_avoids_shuffles_and_python_udfs(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_executed_plan(evaluate_quality(docs, [PROFILE]))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, " ", "en")], [(1, "1 2 3 4", "en")]]
)
def test_computes_metrics_without_enough_data_to_fit_profiles(spark, rows):
    docs = documents(spark, rows)
    actual = evaluate_quality(docs, fit_profiles(docs)).collect()
    assert [row[:7] for row in actual] == [expected_metrics(*row[:2]) for row in rows]
