import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterline.llm import arrays
from rosterline.llm.recompression import Recompression
from rosterline.llm.substring_dedup import remove_duplicate_substrings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    id_order,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def expected_texts(rows, width):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    first_seen_in = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        for _, window in enumerate_windows(split_words(text)):
            first_seen_in.setdefault(window, id_order(doc_id))
    for doc_id, text in rows:
        words, seen, removed = split_words(text), set(), set()
        for start, window in enumerate_windows(words):
            if window in seen or first_seen_in[window] < id_order(doc_id):
                removed.update(range(start, start + width))
            seen.add(window)
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        yield doc_id, len(words), len(removed), cleaned_text, list(zip(starts, ends))


def candidates(tokens, width, rounds):
    starts = np.arange(max(len(tokens) - width + 1, 0))
    recompression = Recompression(
        arrays.mix64(np.array(tokens, np.uint64) + 1), starts, width
    )
    for _ in range(rounds):
        _, inverse, counts = np.unique(
            recompression.next_round(), return_inverse=True, return_counts=True
        )
        recompression.rule_out(counts[inverse] == 1)
    return set(recompression.candidates().tolist())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=40), min_size=4, max_size=4),
    st.integers(1, 25),
)
def test_recompression_never_prunes_duplicate_windows(parts, width):
    tokens = parts[1] + parts[0] + parts[2] + parts[0] + parts[3]
    windows = list(zip(*(tokens[offset:] for offset in range(width))))
    counts = Counter(windows)
    duplicate_starts = {
        start for start, window in enumerate(windows) if counts[window] > 1
    }
    assert duplicate_starts <= candidates(tokens, width, rounds=5)


def test_each_round_prunes_additional_candidates():
    tokens = np.random.default_rng(0).integers(0, 12, 20_000).tolist()
    n_candidates = [len(candidates(tokens, 20, rounds)) for rounds in (1, 2, 3)]
    assert (
        n_candidates[0] > n_candidates[1] > n_candidates[2]
        and n_candidates[2] < 0.6 * n_candidates[0]
    )


@pytest.mark.parametrize(
    "width, rounds, route",
    [(20, 3, "direct"), (20, 3, "relayed"), (3, 2, "direct"), (50, 5, "direct")],
    indirect=["route"],
)
def test_deduplication_matches_brute_force(spark, width, rounds, route):
    rng = random.Random(width)
    texts = [generate_text(rng, rng.randint(10, 200)) for _ in range(60)]
    passages = [
        generate_text(rng, length) for length in (width - 1, width, width + 1, 80)
    ]
    texts += [apply_random_edits(rng, text, 3) for text in texts[:20]]
    texts += [
        f"{generate_text(rng, n % 9)}\n{passages[n % 4]}\t{generate_text(rng, n)}"
        for n in range(40)
    ]
    texts += [
        f"{generate_text(rng, 60)} " * 2,
        generate_text(rng, 900, vocabulary=3),
        *passages,
    ]
    rows = make_edge_case_rows(texts)
    cleaned_df = remove_duplicate_substrings(documents(spark, rows), width, rounds)
    assert_same_rows(cleaned_df.collect(), expected_texts(rows, width))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_corpus_without_words(spark, rows):
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)).collect(),
        expected_texts(rows, 20),
    )
