import random
from collections import Counter

import numpy as np
import pytest

from rosterline.llm.line_dedup import drop_common_lines, index_lines
from rosterline.llm.perfect_hash import PerfectHash
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.corpora import ascii_lower, documents, make_edge_case_rows


def expected_lines(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_counts = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)

    def generate_line():
        template = rng.choice(
            ["é {}", " É {}\r", "line {}", "\tLINE {} ", "\u00a0line {}", "", " "]
        )
        return template.format(int(300 ** rng.random()))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for _ in range(300)
    ]
    threshold_cases = (
        ["nine times"] * 9 + ["ten times\n"] * 10 + ["only here\n" * 20_000]
    )
    return make_edge_case_rows(texts + threshold_cases)


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * size + 256


@pytest.mark.parametrize("shards_in_memory", [100, 1])
@pytest.mark.parametrize("min_documents", [2, 10])
def test_both_lookup_strategies_match_brute_force(
    spark, rows, min_documents, shards_in_memory
):
    docs = documents(spark, rows)
    index = index_lines(docs, lines_per_shard=40)
    assert index.shards > 3
    cleaned_df = drop_common_lines(docs, min_documents, index, shards_in_memory)
    assert_same_rows(cleaned_df.collect(), expected_lines(rows, min_documents))


def test_small_index_lookup_avoids_join_and_shuffle(spark, rows):
    plan = get_executed_plan(drop_common_lines(documents(spark, rows)))
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "unique")]])
def test_corpus_without_duplicate_lines_is_unchanged(spark, rows):
    assert_same_rows(
        drop_common_lines(documents(spark, rows)).collect(), expected_lines(rows, 10)
    )
