"""Test that large near-duplicate clusters are processed efficiently. All texts are synthetic."""

import numpy as np
import pyarrow as pa

from rosterline.llm import arrays, jaccard_join
from rosterline.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import documents


def test_cluster_spanning_many_tiles_merges_with_one_probe_per_member(
    spark, monkeypatch
):
    def make_text(doc_id):
        edit_positions = (doc_id % 100, (doc_id * 7 + doc_id // 100) % 100)
        return " ".join(
            f"own{doc_id}" if i in edit_positions else f"word{i}" for i in range(100)
        )

    def search_spy(self, tiled, visits, merge_groups):
        if visits is not None:
            cross_tile_counts.append(
                visits.filter("tile != host").select("row", "host").distinct().count()
            )
        return original_search(self, tiled, visits, merge_groups)

    cross_tile_counts = []
    original_search = JaccardJoin._search
    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    groups = JaccardJoin(docs, 3, 70, tile_tokens=2000).groups()
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(cross_tile_counts) <= 300


def test_sets_just_below_threshold_skip_prefix_tree_search(monkeypatch):
    def search_spy(self, probe):
        probed_rows.append(probe.row)
        return original_search(self, probe)

    probed_rows = []
    original_search = jaccard_join.PrefixTree.search
    monkeypatch.setattr(jaccard_join.PrefixTree, "search", search_spy)
    gaps = [*range(0, 396, 12), 1]
    tokens = np.concatenate(
        [np.delete(np.arange(400), range(gap, gap + 12)) for gap in gaps]
    )
    rows = np.arange(len(gaps))
    sizes = np.full(len(gaps), 388)
    sets = {"row": rows, "group": rows, "size": sizes, "is_stored": sizes > 0}
    sets |= {
        "is_probe": sizes > 0,
        "tokens": arrays.pack(arrays.lengths_to_offsets(sizes), tokens),
    }
    edges = jaccard_join._search_tile(pa.table(sets), 95, merge_groups=False)
    assert edges.to_pylist() == [{"row": 33, "other_row": 0}]
    assert probed_rows == [0, 33]
