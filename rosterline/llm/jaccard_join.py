"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix trees.

Identical texts are deduplicated before the join. Shingle sets that overlap enough with the rest of
the corpus are partitioned into tiles of bounded size, with similar sets usually co-located, and
each tile is indexed as one trie. A set probes its own tile and every other tile that contains one
of its prefix tokens in a set of compatible length. Together, these probes find every similar pair.

When computing groups, sets that are already connected need not be compared. Groups are therefore
updated between probe rounds, so a cluster of near-duplicates takes time linear in its size.

Shingles are compared by their 57-bit hashes. Texts without words never match.
"""

from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rosterline.llm import arrays, shingles
from rosterline.llm.blocks import Corpus
from rosterline.llm.expressions import doc_id_sort_key
from rosterline.llm.prefix_tree import OrderedSet, PrefixTree, candidate_mask
from rosterline.operators.components import connected_components
from rosterline.operators.joins import lookup_join, semi_join
from rosterline.session import materialize, get_task_count

# Fixed per-set overhead, in tokens, so that a tile of very small sets is also bounded in size.
_TOKENS_PER_SET = 256
# Keeps a posting only if it could match one of those aggregated by ``_length_bounds``.
_LENGTH_FILTER = "least_size <= reach AND size <= most_reach"


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    A task holds about ``tile_tokens`` indexed tokens and as many probe tokens at a time.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        tile_tokens: int = 200_000,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")
        self._percent = percent
        self._tile_tokens = tile_tokens
        self._corpus = Corpus(docs)
        self._rows = shingles.find_canonical_rows(self._corpus)
        duplicates = self._rows.filter("row != original")
        self._sets = shingles.ordered_sets(self._corpus, duplicates, width, percent)
        self._tiled = self._deal_into_tiles(self._sets.filter("shared > 0"))

    def groups(self) -> DataFrame:
        """Assign each row to a connected component of similar documents.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``kept`` and
        ``copy_of``. ``component_id`` is the minimum id in the component; it is null only if no
        member has an id. Exactly one row per component is marked ``kept``, and it has that id.
        ``copy_of`` is the minimum id among rows with identical text.
        """
        return self._judged.drop("row")

    def representatives(self) -> DataFrame:
        """Return the input rows that ``groups`` marks as ``kept``, with all their columns."""
        return self._corpus.without(self._judged.filter("NOT kept"))

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct texts once, as ``doc_id`` and a larger ``other_id``.

        Identical texts are represented by their ``copy_of`` id. The number of pairs is quadratic
        in the size of a near-duplicate cluster, so prefer ``groups`` unless the pairs are needed.
        """
        tiled = self._tiled.withColumn("group", col("row"))
        postings = self._postings
        probes = self._tiles_in_reach(postings, postings).filter("tile < host")
        edges = self._search(tiled, None, False).union(
            self._search(tiled, probes, False)
        )
        ids = self._rows.filter("row = original").select("row", "copy_of")
        id_pairs = lookup_join(edges, ids.toDF("row", "one"), ["row"])
        id_pairs = lookup_join(id_pairs, ids.toDF("other_row", "other"), ["other_row"])
        sorted_ids = array_sort(array("one", "other"))
        return id_pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
        )

    @cached_property
    def _judged(self) -> DataFrame:
        sets = _assign_groups(self._sets.select("row", "size"), self._components())
        rows = lookup_join(
            self._rows, sets.withColumnRenamed("row", "original"), ["original"]
        )
        group = when(col("size") > 0, col("group")).otherwise(col("row"))
        rows = materialize(rows.withColumn("group", group))
        group_stats = rows.groupBy("group").agg(
            F.min(doc_id_sort_key("digest", "row")).alias("first"),
            count("*").alias("component_size"),
        )
        return lookup_join(rows, group_stats, ["group"]).select(
            "row",
            "doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
            "component_size",
            (col("row") == col("first.row")).alias("kept"),
            "copy_of",
        )

    def _components(self) -> DataFrame:
        """Map each matched set's ``row`` to the minimum row of its component, as ``other_row``.

        If two sets in different groups share a token, at least one is outside that token's largest
        group, so only these minority sets probe other tiles. They first probe a single tile of that
        group, which merges clusters spanning many tiles. Those still outside the group then probe
        every candidate tile.
        """
        roots = materialize(
            self._search(self._tiled.withColumn("group", col("row")), None, True)
        )
        postings = self._postings
        for exhaustive in (False, True):
            probes = _minority_group_postings(_assign_groups(postings, roots))
            if exhaustive:
                probes = self._tiles_in_reach(probes.drop("host"), postings)
            else:
                probes = _deduplicate_probes(probes)
            merges = materialize(
                self._search(_assign_groups(self._tiled, roots), probes, True)
            )
            if not merges.isEmpty():
                roots = materialize(_apply_merges(roots, merges))
        return roots

    def _deal_into_tiles(self, sets: DataFrame) -> DataFrame:
        """Add ``weight`` and ``tile``, partitioning by ``least_hash`` and salting skewed keys."""
        sets = sets.withColumn("weight", col("shared") + _TOKENS_PER_SET)
        num_tiles = (sets.agg(F.sum("weight")).first()[0] or 0) // self._tile_tokens + 1
        skewed_keys = materialize(
            self._parts_per(sets, "least_hash").filter("parts > 1")
        )
        salt = pmod(xxhash64("row"), coalesce("parts", lit(1)))
        tile = pmod(col("least_hash") + salt, lit(num_tiles))
        return (
            lookup_join(sets, skewed_keys, ["least_hash"])
            .withColumn("tile", tile)
            .drop("parts")
        )

    def _parts_per(self, sets: DataFrame, key: str) -> DataFrame:
        return sets.groupBy(key).agg(
            ceil(F.sum("weight") / self._tile_tokens).alias("parts")
        )

    @cached_property
    def _postings(self) -> DataFrame:
        """Inverted index of the prefix tokens that span multiple tiles, one row per token and set.

        ``reach`` is the maximum size of a matching set, assuming this is the first token the two
        sets share. Postings that fail their token's length filter are dropped.
        """
        postings = self._tiled.select("*", posexplode("prefix").alias("place", "token"))
        max_size = expr(
            f"(shared - place) * {100 + self._percent} DIV {self._percent} - size"
        )
        postings = postings.select(
            "token", "row", "tile", "size", max_size.alias("reach")
        )
        spans_tiles = (F.min("tile") < F.max("tile")).alias("is_spread")
        tokens = (
            postings.groupBy("token")
            .agg(spans_tiles, *_length_bounds())
            .filter("is_spread")
        )
        return materialize(
            lookup_join(postings, tokens, ["token"], "left_semi", expr(_LENGTH_FILTER))
        )

    @staticmethod
    def _tiles_in_reach(probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Join probes to each ``host`` tile that has their token in a set of compatible length."""
        tile_bounds = postings.groupBy("token", col("tile").alias("host")).agg(
            *_length_bounds()
        )
        return lookup_join(
            probes, tile_bounds, ["token"], "inner", expr(_LENGTH_FILTER)
        )

    def _search(
        self, tiled: DataFrame, probes: DataFrame | None, merge_groups: bool
    ) -> DataFrame:
        """Find matches for each probe ``row`` in its ``host`` tile.

        If ``probes`` is None, find the matches within each tile instead. A heavily probed tile is
        replicated, with each replica handling a subset of the probes. Only sets containing a
        probed ``token`` are indexed.

        With ``merge_groups``, the result maps each group to the minimum group it was merged with
        in that tile.
        """
        if probes is None:
            search_df = tiled.withColumns(
                {"part": lit(0), "is_stored": lit(True), "is_probe": lit(True)}
            )
        else:
            probe_keys = materialize(
                probes.filter("tile != host").selectExpr("row", "host AS tile", "token")
            )
            probe_df = tiled.drop("tile").join(
                materialize(probe_keys.drop("token").distinct()), "row"
            )
            candidate_rows = (
                semi_join(self._postings, probe_keys, ["tile", "token"])
                .select("row")
                .distinct()
            )
            candidate_sets = tiled.join(materialize(candidate_rows), "row")
            part_counts = materialize(self._parts_per(probe_df, "tile"))
            probe_df = lookup_join(
                probe_df, part_counts, ["tile"], "inner"
            ).withColumns(
                {
                    "part": pmod(xxhash64("row", "tile"), "parts"),
                    "is_stored": lit(False),
                }
            )
            build_df = candidate_sets.join(part_counts, "tile").withColumns(
                {
                    "part": expr("explode(sequence(0, parts - 1))"),
                    "is_stored": lit(True),
                }
            )
            search_df = build_df.unionByName(probe_df).withColumn(
                "is_probe", ~col("is_stored")
            )
        percent = self._percent
        return (
            search_df.select(
                "tile",
                "part",
                "row",
                "group",
                "size",
                "tokens",
                "is_stored",
                "is_probe",
            )
            .repartition(get_task_count(search_df.sparkSession), "tile", "part")
            .groupBy("tile", "part")
            .applyInArrow(
                lambda sets: _search_tile(sets, percent, merge_groups),
                "row long, other_row long",
            )
        )


def _length_bounds() -> list[Column]:
    return [F.min("size").alias("least_size"), F.max("reach").alias("most_reach")]


def _assign_groups(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each set's ``group``: its component root, or its own row if it has none."""
    joined = lookup_join(sets, roots.toDF("row", "group"), ["row"])
    return joined.withColumn("group", coalesce("group", "row"))


def _apply_merges(roots: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the roots after merging. Connected components runs on groups, not individual sets."""
    merged_roots = connected_components(merges, "row", "other_row")
    reassigned = _assign_groups(roots.toDF("member", "row"), merged_roots).select(
        "member", "group"
    )
    return reassigned.union(merged_roots).toDF(*roots.columns)


def _minority_group_postings(postings: DataFrame) -> DataFrame:
    """Return postings outside their token's largest group, with a ``host`` tile of that group."""
    groups = postings.groupBy("token", col("group").alias("largest")).agg(
        count("*").alias("members"), F.min("tile").alias("host")
    )
    largest = groups.groupBy("token").agg(
        F.max(struct("members", "largest", "host")).alias("best")
    )
    largest = largest.select("token", "best.*")
    return lookup_join(
        postings, largest, ["token"], "inner", col("group") != col("largest")
    )


def _deduplicate_probes(probes: DataFrame) -> DataFrame:
    """Keep one probe per set: the one targeting the largest group in another tile."""
    best_probe = F.max(struct("members", "largest", "host", "token")).alias("choice")
    deduplicated = probes.filter("tile != host").groupBy("row", "tile").agg(best_probe)
    return deduplicated.select("row", "tile", "choice.host", "choice.token")


def _search_tile(sets: pa.Table, percent: int, merge_groups: bool) -> pa.Table:
    """Match each probe against the sets indexed before it. Build-side sets are processed first."""
    sets = sets.sort_by([("is_stored", "descending")])
    offsets, tokens = arrays.unpack(sets["tokens"], np.int64)
    vocabulary, ranks = np.unique(tokens, return_inverse=True)
    tree = PrefixTree(len(vocabulary), percent, merge_groups)
    edges = []
    columns = (
        sets[name].to_numpy() for name in ("size", "group", "is_stored", "is_probe")
    )
    entries = zip(sets.drop_columns("tokens").to_pylist(), np.split(ranks, offsets[1:]))
    for record, token_ranks in compress(
        entries, candidate_mask(offsets, tokens, *columns, percent)
    ):
        item = OrderedSet(record["row"], record["group"], record["size"], token_ranks)
        if record["is_probe"]:
            edges += [(item.row, other.row) for other in tree.search(item)]
        if record["is_stored"]:
            tree.add(item)
    row, other_row = (
        np.array(tree.merges() if merge_groups else edges, np.int64).reshape(-1, 2).T
    )
    return pa.table({"row": row, "other_row": other_row})
