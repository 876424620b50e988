import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rosterline.llm import exact_dedup, golomb
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, id_order, make_edge_case_rows, generate_text


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=id_order)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (id_, ids[0], len(ids), index == 0, digest) for index, id_ in enumerate(ids)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_text(rng, 12) for _ in range(200)]
    whitespace_variants = [
        text.replace(" ", rng.choice(["\t", "  ", " \r\n", "\x0b"])) for text in texts
    ]
    return make_edge_case_rows(
        texts
        + whitespace_variants[:30]
        + [texts[50]] * 120
        + [f" {texts[60]}", f"{texts[60]} "]
    )


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 20)))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_near_entropy_of_random_gaps():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 2**10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.6


@pytest.mark.parametrize("false_alarms", [0.001, 1.0])
def test_groups_match_brute_force_at_any_false_positive_rate(spark, rows, false_alarms):
    groups = exact_dedup.duplicate_groups(documents(spark, rows), false_alarms)
    assert_same_rows(groups.collect(), expected_groups(rows))


def test_deduplication_keeps_first_row_per_group_with_all_columns(spark, rows):
    docs = documents(spark, rows)
    deduplicated = exact_dedup.drop_exact_duplicates(docs, false_alarms=0.5)
    assert deduplicated.columns == docs.columns
    actual = deduplicated.collect()
    assert set(actual) <= set(docs.collect())
    expected_ids = [row[:1] for row in expected_groups(rows) if row[3]]
    assert_same_rows([row[:1] for row in actual], expected_ids)


def test_unique_texts_are_rarely_flagged_as_candidates(spark):
    texts = spark.range(0, 3000, numPartitions=3).select(
        (col("id") % 2900).cast("string")
    )
    candidate_count = (
        exact_dedup._flag_duplicate_candidates(texts.toDF("text"), 0.001)
        .filter("is_suspect")
        .count()
    )
    assert 200 <= candidate_count < 215


def test_candidate_flags_are_stable_when_input_partitioning_changes(
    spark, tmp_path, configure
):
    texts = spark.range(0, 3000, numPartitions=20).select(
        (col("id") % 2900).cast("string")
    )
    texts.toDF("text").write.parquet(str(tmp_path / "texts"))
    flagged = exact_dedup._flag_duplicate_candidates(
        spark.read.parquet(str(tmp_path / "texts")), 0.1
    )
    before = flagged.filter("is_suspect").collect()
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    after = flagged.filter("is_suspect").collect()
    assert {row.sender for row in before} != {row.sender for row in after}
    assert sorted(row.text for row in before) == sorted(row.text for row in after)


def test_empty_input_has_no_groups(spark):
    assert exact_dedup.duplicate_groups(documents(spark, [])).collect() == []
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []
