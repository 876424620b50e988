import math
import random
from collections import Counter, defaultdict
from statistics import mean, variance

import pytest
from pyspark.sql.functions import col, lit

from rosterline.llm import mixing, splitting_tree
from rosterline.llm.jobs import source_weights
from rosterline.llm.mixing import SourceMixture
from rosterline.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sources = ["hot"] * 12 + ["a", "a", "B", "B", "B", "é", "\uffff", "🙂", "", None]
    rows = make_edge_case_rows(
        [generate_text(rng, rng.randint(1, 400)) for _ in range(900)]
    )
    rows = [(*row, "en", rng.choice(sources)) for row in rows]
    return [
        *rows,
        *rows[:5],
        (9001, "two words", None, "tiny"),
        (9002, None, None, "wordless"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = documents(spark, rows)
    return SourceMixture(docs, source_weights(docs), block_documents=4, shard_blocks=10)


def test_sampled_source_sizes_approximate_targets(rows, mix):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    report = mix.report().collect()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in report],
        [
            (row[0], len(split_words(row[1])), sizes[row[3]], float(targets[row[3]]))
            for row in rows
        ],
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert copies <= {0, 1, 2, 3} and max(copies) - min(copies) <= 1


def test_documents_match_reported_placements_in_shard_order(rows, mix):
    sampled = mix.documents().collect()
    shards = defaultdict(list)
    expected = [
        (row.doc_id, *placement)
        for row in mix.report().collect()
        for placement in row.placements
    ]
    assert_same_rows(
        [(row.doc_id, row.shard, row.position) for row in sampled], expected
    )
    assert {row[:4] for row in sampled} <= set(rows) and {
        row.lot for row in sampled
    } == {"lot"}
    for row in sampled:
        shards[row.shard].append(row.position)
    assert all(
        positions == list(range(len(positions))) and len(positions) <= 40
        for positions in shards.values()
    )


def test_mixture_is_deterministic_across_partitionings(
    spark, rows, mix, configure, like_a_cluster
):
    configure({"spark.sql.shuffle.partitions": "37"})
    docs = documents(spark, rows[::-1], partitions=7)
    rerun = SourceMixture(
        docs, source_weights(docs), block_documents=4, shard_blocks=10
    )
    assert_same_rows(rerun.report().collect(), mix.report().collect())


def test_only_weighted_sources_are_sampled(spark):
    docs = documents(spark, [(n, "a b", None, "xyz"[n % 3]) for n in range(30)])
    weights_df = spark.createDataFrame(
        [("x", 1.0), ("y", 0.0), ("absent", 5.0)], ["source", "weight"]
    )
    sampled_sizes_df = (
        SourceMixture(docs, weights_df, scale=0.4)
        .report()
        .groupBy("source")
        .sum("taken")
    )
    assert dict(sampled_sizes_df.collect()) == {"x": 24, "y": 0, "z": 0}


def test_samples_follow_hypergeometric_distribution(spark):
    arguments = [lit(value).cast("long") for value in (20, 15, 9)]
    counts_df = (
        spark.range(20_000)
        .groupBy(sample_hypergeometric(*arguments, col("id")))
        .count()
    )
    expected = {
        k: math.comb(15, k) * math.comb(5, 9 - k) / math.comb(20, 9)
        for k in range(4, 10)
    }
    assert {k: n / 20_000 for k, n in counts_df.collect()} == pytest.approx(
        expected, abs=0.01
    )


def test_splitting_tree_assigns_each_block_once_like_global_shuffle(spark):
    quotas = {1: 6000, 2: 11_000, 3: 1003, 4: 1, 5: 0}
    quotas_df = spark.createDataFrame(list(quotas.items()), "stream int, blocks long")
    assignments = assign_blocks_to_shards(quotas_df, shard_blocks=30, seed=1).collect()
    assert sorted(row[:2] for row in assignments) == [
        (s, b) for s in quotas for b in range(quotas[s])
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(
        range(600), 30
    ) | {600: 4}
    first_stream_counts = Counter(row.shard for row in assignments if row.stream == 1)
    blocks_per_shard = [first_stream_counts[shard] for shard in range(600)]
    assert mean(blocks_per_shard) == pytest.approx(10, abs=0.01)
    assert variance(blocks_per_shard) == pytest.approx(30 * (1 / 3) * (2 / 3), rel=0.2)


def test_shard_assignment_is_independent_of_source_chunk_size(spark, monkeypatch):
    quotas_df = spark.range(700).selectExpr("int(id) AS stream", "id % 4 AS blocks")
    assignments = assign_blocks_to_shards(quotas_df, shard_blocks=300, seed=1).collect()
    assert Counter(row.shard for row in assignments) == {0: 300, 1: 300, 2: 300, 3: 150}
    monkeypatch.setattr(splitting_tree, "_SOURCES_PER_CHUNK", 1000)
    assert_same_rows(
        assign_blocks_to_shards(quotas_df, shard_blocks=300, seed=1).collect(),
        assignments,
    )


def test_only_weighted_sources_count_toward_source_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_WEIGHTED_SOURCES", 2)
    docs = documents(spark, [(n, "a b", None, "xyz"[n % 3]) for n in range(6)])
    weights_df = spark.createDataFrame(
        [(source, 1.0) for source in "xyz"], ["source", "weight"]
    )
    assert SourceMixture(docs, weights_df.filter("source != 'z'")).report().count() == 6
    with pytest.raises(ValueError, match="more than 2 sources"):
        SourceMixture(docs, weights_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_yields_empty_mixture(spark, rows):
    docs = documents(spark, rows)
    empty_mix = SourceMixture(docs, source_weights(docs))
    assert [row[:5] for row in empty_mix.report().collect()] == [
        (1, 0, 0, 0.0, 0)
    ] * len(rows)
    assert empty_mix.documents().collect() == []
