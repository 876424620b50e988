import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterline.llm.jaccard_join import JaccardJoin
from rosterline.llm.prefix_tree import OrderedSet, PrefixTree
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    apply_random_edits,
    id_order,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def get_shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(sets, percent):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            yield i, j


def expected_groups(rows, width, percent):
    sets = [get_shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in find_similar_pairs(sets, percent):
        if components[left] is not components[right]:
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    for index, (doc_id, _) in enumerate(rows):
        representative = min(
            components[index], key=lambda member: (id_order(rows[member][0]), member)
        )
        yield doc_id, len(sets[index]), rows[representative][0], len(
            components[index]
        ), index == representative


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(5, 150)) for _ in range(40)]
    texts += [apply_random_edits(rng, text, rng.randint(1, 4)) for text in texts * 2]
    cluster_text, template, chain_text = (generate_text(rng, 120) for _ in range(3))
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 6)) for _ in range(120)
    ]
    texts += [f"{template} {generate_text(rng, rng.randint(1, 40))}" for _ in range(40)]
    for _ in range(40):
        texts.append(chain_text := apply_random_edits(rng, chain_text, 3))
    return make_edge_case_rows([*texts, texts[9].upper(), texts[9].replace(" ", "\n ")])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 11), min_size=1), st.integers(0, 2)),
        max_size=25,
    ),
    st.sampled_from([30, 50, 80, 90, 100]),
)
def test_prefix_tree_pairs_match_brute_force(samples, percent):
    tree = PrefixTree(12, percent, merge_groups=False)
    actual = []
    for row, (tokens, num_unique) in enumerate(samples):
        item = OrderedSet(row, row, len(tokens) + num_unique, np.array(sorted(tokens)))
        actual += [(other.row, row) for other in tree.search(item)]
        tree.add(item)
    sets = [
        shared | {(row, n) for n in range(num_unique)}
        for row, (shared, num_unique) in enumerate(samples)
    ]
    assert sorted(actual) == list(find_similar_pairs(sets, percent))


def test_near_duplicate_cluster_needs_one_edge_per_member():
    tree = PrefixTree(400, 90, merge_groups=True)
    edge_count = 0
    for row in range(400):
        item = OrderedSet(row, row, 400, np.delete(np.arange(400), row))
        edge_count += len(tree.search(item))
        tree.add(item)
    assert edge_count == 399 and dict(tree.merges()) == dict.fromkeys(range(1, 400), 0)


@pytest.mark.parametrize(
    "width, percent, tile_tokens", [(3, 90, 1500), (5, 80, 200_000)]
)
def test_groups_match_brute_force_with_one_or_many_tiles(
    spark, rows, width, percent, tile_tokens
):
    docs = documents(spark, rows)
    join = JaccardJoin(docs, width, percent, tile_tokens)
    expected = list(expected_groups(rows, width, percent))
    groups = join.groups().collect()
    assert_same_rows([row[:4] for row in groups], [row[:4] for row in expected])

    representatives = join.representatives()
    assert representatives.columns == docs.columns
    expected_ids = [row[:1] for row in expected if row[4]]
    assert_same_rows(representatives.select("doc_id").collect(), expected_ids)
    assert_same_rows([row[:1] for row in groups if row.kept], expected_ids)


def test_finds_all_similar_pairs_of_distinct_texts(spark, rows, route):
    texts = list(dict.fromkeys(text for _, text in rows))
    docs = documents(spark, list(enumerate(texts + texts[:9])))
    join = JaccardJoin(docs, 3, 85, tile_tokens=3000)
    expected = find_similar_pairs([get_shingles(text, 3) for text in texts], 85)
    assert_same_rows(join.pairs().collect(), expected)
    filled_texts = [text or "" for text in texts + texts[:9]]
    copies = join.groups().select("doc_id", "copy_of")
    assert dict(copies.collect()) == dict(
        enumerate(map(filled_texts.index, filled_texts))
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{index}" for index in range(num_shingles + 2))

    rows = [
        (1, make_text("a", 10)),
        (2, make_text("a", 9)),
        (3, make_text("b", 9)),
        (4, make_text("b", 8)),
    ]
    groups = (
        JaccardJoin(documents(spark, rows), 3, 90)
        .groups()
        .select("doc_id", "component_id")
    )
    assert dict(groups.collect()) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_empty_input_has_no_groups(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.groups().collect() == join.representatives().collect() == []
