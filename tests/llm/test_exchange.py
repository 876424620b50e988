"""Test routing keys to their owners and replies back, with synthetic senders sharing a hot key."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from rosterline.llm import arrays
from rosterline.llm.blocks import Corpus
from rosterline.llm.exchange import DirectRoute, RelayedRoute
from tests.llm.corpora import documents

SENDERS, OWNERS = 1500, 110


def make_sender_keys(sender):
    """Return the hot key, a key shared by a few senders and a unique key. Some senders get none."""
    raw_keys = [1, 2 + sender // 3, 10_000 + sender] if sender % 50 else []
    return np.sort(arrays.mix64(np.array(raw_keys, np.uint64)))


def make_count_topic(most_at_once):
    """A topic that answers with a key's count modulo 251, and refuses to hold too many records."""

    class ExactCounts:
        dtype = np.dtype([("key", np.uint64), ("count", np.int64)])

        def ranks(self, records):
            if len(records) > most_at_once:
                raise MemoryError("too many records in one place")
            return np.unique(records["key"], return_inverse=True)[1]

        def merge(self, records, ranks):
            merged = np.empty(ranks.max() + 1, self.dtype)
            merged[ranks] = records
            merged["count"] = np.bincount(ranks, records["count"])
            return merged

        def answer(self, records, totals):
            return (totals["count"] % 251).astype(np.uint8)

    return ExactCounts()


def answers(spark, route):
    """Run the exchange and return the answers for all keys, ordered by sender."""

    def build_messages(sender):
        keys = make_sender_keys(sender)
        return route.send(
            sender, keys, np.array([(key, 1) for key in keys], route.topic.dtype)
        )

    messages = pa.Table.from_batches(
        map(build_messages, range(SENDERS))
    ).combine_chunks()
    replies = route.replies(spark.createDataFrame(messages).repartition(5)).collect()
    return [answer for reply in sorted(replies) for answer in reply.payload]


def expected_answers():
    keys = np.concatenate(
        [make_sender_keys(sender) for sender in range(SENDERS)]
    ).tolist()
    counts = Counter(keys)
    return [counts[key] % 251 for key in keys]


@pytest.mark.parametrize("owners", [1, OWNERS])
@pytest.mark.parametrize("kind", [DirectRoute, RelayedRoute])
def test_every_record_gets_the_answer_for_its_key(spark, kind, owners):
    assert (
        answers(spark, kind(make_count_topic(3 * SENDERS), owners))
        == expected_answers()
    )


def test_relayed_route_mitigates_hot_key_skew(spark, like_a_cluster):
    topic = make_count_topic(most_at_once=SENDERS // 6)
    assert answers(spark, RelayedRoute(topic, OWNERS)) == expected_answers()
    with pytest.raises(PythonException, match="too many records"):
        answers(spark, DirectRoute(topic, OWNERS))


def test_frequency_estimates_are_consistent_across_blocks(spark, route):
    counts = {"once": 1, "twice": 2, "some": 40, "many": 5000}
    words = [word for word, count in counts.items() for _ in range(count)]
    corpus = Corpus(documents(spark, list(enumerate(words))).repartition(6))
    frequencies = corpus.tally(lambda block: arrays.hash_strings(block.rows["text"]))

    def look_up_frequencies(block):
        log_counts = block.commonness(
            frequencies, arrays.hash_strings(block.rows["text"])
        )
        return pa.record_batch(
            {"word": block.rows["text"], "log": log_counts.astype(np.int64)}
        )

    actual = (
        corpus.map(look_up_frequencies, "word string, log long").distinct().collect()
    )
    assert sorted(row.word for row in actual) == sorted(counts)
    for word, log_count in actual:
        assert counts[word] / 8 < 2**log_count <= counts[word] and (
            log_count == 0
        ) == (counts[word] == 1)
