"""Assign exact block quotas to shards as a global random shuffle would, without running one.

If all blocks were shuffled together, the per-source block counts in the first half of the shards
would be multivariate hypergeometric. Sampling just those counts, then recursing into each half,
gives every shard its share of every source (Sanders et al., "Efficient parallel random sampling",
2018). Each tree node is one row, with one entry per source that has blocks in it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from rosterline.llm.expressions import let
from rosterline.session import materialize, get_task_count

# Materialize and repartition the nodes after this many tree levels.
_LEVELS_PER_JOB = 8

# Appending to an array copies it, so a node's counts are built in chunks of this many sources.
_SOURCES_PER_CHUNK = 128

# Less than 1e-20 of the hypergeometric mass is over _DEVIATIONS * (stddev + 1) from the mean.
_DEVIATIONS = 12


def assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each ``stream``, given the streams' total ``blocks``.

    Blocks are numbered from 0 in their stream. Every shard but the last gets exactly
    ``shard_blocks``, and a stream's blocks go to the shards in ascending, disjoint ranges.
    """
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    num_shards = max(-(-total_blocks // shard_blocks), 1)
    share = struct("stream", lit(0).cast("long").alias("first"), col("blocks"))
    nodes = quotas.filter("blocks > 0").agg(
        lit(0).cast("long").alias("low"),
        lit(num_shards).cast("long").alias("high"),
        sort_array(collect_list(share)).alias("shares"),
    )
    children = _split_node(shard_blocks, seed)
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_JOB == 0:
            nodes = materialize(nodes).repartition(get_task_count(nodes.sparkSession))
        nodes = nodes.select(inline(children)).filter("low < high")
    leaves = nodes.select(col("low").alias("shard"), inline("shares"))
    blocks = explode(sequence("first", col("first") + col("blocks") - 1))
    return materialize(leaves.select("stream", blocks.alias("block"), "shard"))


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many ``successes`` are among ``draws`` of ``total`` items, seeded by ``key``.

    Uses the Gumbel-max trick: iterates over the possible counts using the ratio of consecutive
    probabilities, and picks the one whose log probability plus Gumbel noise is largest. This needs
    neither factorials nor a normalizing constant.
    """
    mean = draws * (successes / total)
    margin = _DEVIATIONS * (sqrt(mean * (1 - successes / total)) + 1)
    min_count = greatest(draws - (total - successes), floor(mean - margin), lit(0))
    max_count = least(successes, draws, ceil(mean + margin))

    def gumbel_noise(count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, count), 12) + 0.5) / 2**52
        return -log(-log(uniform))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("weight"), best.alias("best"))

    def score_candidate(log_weight: Column, count: Column) -> Column:
        return struct(
            (log_weight + gumbel_noise(count)).alias("score"), count.alias("count")
        )

    def update_state(acc: Column, count: Column) -> Column:
        ratio = (
            (successes - count + 1)
            / count
            * (draws - count + 1)
            / (total - successes - draws + count)
        )
        log_weight = acc.weight + log(ratio)
        return make_state(
            log_weight, greatest(acc.best, score_candidate(log_weight, count))
        )

    initial_state = make_state(lit(0.0), score_candidate(lit(0.0), min_count))
    final_state = aggregate(
        sequence(min_count + 1, max_count), initial_state, update_state
    )
    return when(min_count < max_count, final_state.best["count"]).otherwise(min_count)


def _split_node(shard_blocks: int, seed: int) -> Column:
    """Return a node's two children. A single-shard node yields an empty left child and itself."""
    low = col("low")
    high = col("high")
    shares = col("shares")
    middle = expr("(low + high) DIV 2")
    empty_counts = array().cast("array<long>")

    def make_state(total: Column, draws: Column, counts: Column) -> Column:
        return struct(
            total.alias("total"), draws.alias("wanted"), counts.alias("counts")
        )

    def sample_share(acc: Column, share: Column) -> Column:
        key = xxhash64(lit(seed), low, high, share.stream)
        return let(
            sample_hypergeometric(acc.total, share.blocks, acc.wanted, key),
            lambda count: make_state(
                acc.total - share.blocks,
                acc.wanted - count,
                array_append(acc.counts, count),
            ),
        )

    def sample_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk = F.slice(shares, chunk_start, _SOURCES_PER_CHUNK)
        return aggregate(
            chunk,
            make_state(acc.total, acc.wanted, empty_counts),
            sample_share,
            lambda state: make_state(
                state.total, state.wanted, concat(acc.counts, state.counts)
            ),
        )

    def make_child(start: Column, end: Column, child_shares: Column) -> Column:
        child_shares = F.filter(child_shares, lambda share: share.blocks > 0)
        return struct(
            start.alias("low"), end.alias("high"), child_shares.alias("shares")
        )

    def slice_share(share: Column, offset: Column | int, blocks: Column) -> Column:
        first = (share["first"] + offset).alias("first")
        return struct(share.stream.alias("stream"), first, blocks.alias("blocks"))

    def make_children(counts: Column) -> Column:
        left_shares = zip_with(
            shares, counts, lambda share, count: slice_share(share, 0, count)
        )
        right_shares = zip_with(
            shares,
            counts,
            lambda share, count: slice_share(share, count, share.blocks - count),
        )
        return array(
            make_child(low, middle, left_shares), make_child(middle, high, right_shares)
        )

    total = aggregate(
        shares, lit(0).cast("long"), lambda acc, share: acc + share.blocks
    )
    initial_state = make_state(total, (middle - low) * shard_blocks, empty_counts)
    chunk_starts = sequence(
        lit(1), greatest(size(shares), lit(1)), lit(_SOURCES_PER_CHUNK)
    )
    return let(
        aggregate(chunk_starts, initial_state, sample_chunk).counts, make_children
    )
