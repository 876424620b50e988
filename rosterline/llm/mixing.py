"""Mix sources by target weight into shuffled shards of equal length.

Each source is an infinite stream that cycles through its documents in a random order. The mixer
takes a prefix of each stream to meet its target, splits it into blocks, assigns the blocks to
shards with a splitting tree, and shuffles within each shard. Planning uses only ids, sizes and
DataFrame operations. All randomness comes from hashing the seed and the data, so reruns and task
retries are deterministic.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from rosterline.llm.expressions import text_or_empty, word_count
from rosterline.llm.splitting_tree import assign_blocks_to_shards
from rosterline.operators.joins import lookup_join
from rosterline.session import materialize, get_task_count

# Weights are configuration and must stay small: they are processed in one task and broadcast.
MAX_WEIGHTED_SOURCES = 100_000


class SourceMixture:
    """A mixture of documents sampled by ``weights``, a table of ``source`` and ``weight``.

    A budget of ``scale`` times the corpus word count is split across sources by weight. Each target
    is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the
    other sources by weight. A source's sampled word count is within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight are excluded. A text
    without words has size 0 and is never sampled. Duplicate rows are sampled independently.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        scale: float = 1.0,
        max_epochs: float = 3.0,
        block_documents: int = 8,
        shard_blocks: int = 64,
        seed: int = 0,
    ):
        self._docs, self._seed = docs, seed
        doc_sizes = materialize(
            docs.select(*self._identity(), word_count(text_or_empty()).alias("size"))
        )
        sources = _target_word_counts(doc_sizes, weights, scale, max_epochs)
        ranked = _rank_in_streams(
            lookup_join(doc_sizes, broadcast(sources), ["source"])
        )
        self._rows = materialize(ranked.withColumn("copies", _num_copies(max_epochs)))
        self._block_documents = block_documents
        num_blocks = ceil(F.sum("copies") / block_documents).alias("blocks")
        self._shards = assign_blocks_to_shards(
            self._rows.groupBy("stream").agg(num_blocks), shard_blocks, seed
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``size``, its source's ``source_size`` and ``target``,
        its sampled word count (``taken``), and its copies' ``placements`` (shard and position).
        """
        placements = sort_array(collect_list(struct("shard", "position"))).alias(
            "placements"
        )
        doc_placements = self._draws().groupBy("stream", "rank").agg(placements)
        rows = self._rows.join(doc_placements, ["stream", "rank"], "left")
        rows = rows.withColumn("placements", coalesce("placements", array()))
        source_sizes = self._rows.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        return lookup_join(rows, materialize(source_sizes), ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            coalesce("target", lit(0.0)).alias("target"),
            (col("size") * size("placements")).alias("taken"),
            "source",
            "placements",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy: input columns, ``shard``, ``position`` and ``epoch``.

        These three replace input columns of the same names. Each shard is sorted within a single
        partition. Rows with the same id, source and text are all represented by one of them.
        """
        records = self._docs.select(*self._identity(), struct("*").alias("record"))
        # Use a string join key: Spark would cast a struct key and then shuffle the texts again.
        join_key = to_json(struct("lot", "doc_id", "source")).alias("key")
        deduplicated = records.select(join_key, "record").dropDuplicates(["key"])
        sampled = (
            self._draws()
            .select(join_key, "shard", "position", "epoch")
            .join(deduplicated, "key")
        )
        added_cols = ["shard", "position", "epoch"]
        input_cols = [
            name for name in self._docs.columns if name.lower() not in added_cols
        ]
        rows = sampled.select(
            *(sampled.record[name].alias(name) for name in input_cols), *added_cols
        )
        return rows.repartition("shard").sortWithinPartitions("shard", "position")

    def _identity(self) -> list[Column]:
        """Return a row's id, source and ``lot``, the seeded hash that orders it in its stream."""
        doc_id = col("doc_id").cast("long")
        sort_key = xxhash64(lit(self._seed), doc_id, text_or_empty())
        return [doc_id, col("source").cast("string"), sort_key.alias("lot")]

    def _draws(self) -> DataFrame:
        epochs = explode(sequence(lit(0), col("copies") - 1))
        block = expr(f"(epoch * documents + rank) DIV {self._block_documents}")
        copies = self._rows.filter("copies > 0").withColumn("epoch", epochs)
        sharded = copies.withColumn("block", block).join(
            self._shards, ["stream", "block"]
        )
        order = [xxhash64("lot", "rank", "epoch"), "stream", "rank", "epoch"]
        position = row_number().over(Window.partitionBy("shard").orderBy(*order)) - 1
        return sharded.withColumn("position", position)


def _target_word_counts(
    doc_sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Return ``stream``, ``documents``, ``words`` and ``target`` per non-empty weighted source.

    Uses water-filling: targets are ``level * weight`` up to a cap, and sources reach their caps in
    a known order as the level rises. A candidate level is computed for each source, assuming it is
    the first to stay below its cap. The highest candidate is the correct level.
    """
    source_sizes = materialize(
        doc_sizes.filter("size > 0")
        .groupBy("source")
        .agg(count("*").alias("documents"), F.sum("size").alias("words"))
    )
    num_sources, total_words = source_sizes.agg(count("*"), F.sum("words")).first()
    budget = float(scale * (total_words or 0))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = lookup_join(
        source_sizes, source_weights.filter("weight > 0"), ["source"], "inner"
    )
    if num_sources > MAX_WEIGHTED_SOURCES and sources.count() > MAX_WEIGHTED_SOURCES:
        raise ValueError(
            f"more than {MAX_WEIGHTED_SOURCES} sources have a weight; group them"
        )
    cap = col("words") * float(max_epochs)
    cap_window = Window.orderBy(cap / col("weight"), "source")
    capped_words = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    cumulative_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    global_window = Window.partitionBy()
    uncapped_weight = (
        F.sum("weight").over(global_window) - cumulative_weight + col("weight")
    )
    levels = sources.withColumn("level", (budget - capped_words) / uncapped_weight)
    return materialize(
        levels.select(
            "source",
            row_number().over(Window.orderBy("source")).alias("stream"),
            "documents",
            "words",
            least(cap, F.max("level").over(global_window) * col("weight")).alias(
                "target"
            ),
        )
    )


def _rank_in_streams(rows: DataFrame) -> DataFrame:
    """Add the counts of preceding documents (``rank``) and words (``words_before``) per stream.

    Each stream is bucketed by the top bits of ``lot``, so a skewed source is ranked by many tasks.
    The number of buckets does not affect the result. Rows ineligible for sampling get nulls.
    """
    is_eligible = col("stream").isNotNull() & (col("size") > 0)
    bucket_bits = get_task_count(rows.sparkSession).bit_length()
    bucketed = rows.filter(is_eligible).withColumn(
        "cell", shiftright("lot", 64 - bucket_bits)
    )

    def sum_preceding(value: Column, *keys: str, order: list[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_offsets = bucketed.groupBy("stream", "cell").agg(
        sum_preceding(count("*"), "stream", order=["cell"]).alias("rank"),
        sum_preceding(F.sum("size"), "stream", order=["cell"]).alias("words_before"),
    )
    increments = {"rank": lit(1), "words_before": col("size")}
    ranked = bucketed.join(bucket_offsets, ["stream", "cell"]).withColumns(
        {
            name: col(name)
            + sum_preceding(value, "stream", "cell", order=["lot", "doc_id"])
            for name, value in increments.items()
        }
    )
    return ranked.drop("cell").unionByName(
        rows.filter(~is_eligible), allowMissingColumns=True
    )


def _num_copies(max_epochs: float) -> Column:
    """Count the epochs in which a document's midpoint falls before its source's word target."""
    midpoint = col("words_before") + col("size") / 2
    num_epochs = ceil((col("target") - midpoint) / col("words"))
    return least(greatest(num_epochs, lit(0)), lit(math.ceil(max_epochs)))
