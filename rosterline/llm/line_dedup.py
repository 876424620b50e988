"""Remove lines shared by many documents, using a perfect-hash index of document frequencies.

A line's key is the line with surrounding whitespace stripped and ASCII letters lowercased. The
index is sharded by the key's 128-bit hash. Each shard is a minimal perfect hash function plus
arrays of fingerprints and counts: about 12.4 bytes per line, regardless of line length.

Most lines occur in only one document and are not stored. A lookup with no matching fingerprint
returns 1, so the index still gives the count of every line in the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from rosterline.llm import arrays
from rosterline.llm.expressions import let, text_or_empty
from rosterline.llm.perfect_hash import PerfectHash
from rosterline.llm.side_tables import SideTable, write_side_table
from rosterline.operators.joins import lookup_join
from rosterline.session import materialize

_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, fingerprints binary, counts binary"
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of the document frequency of each line in a corpus."""

    table: SideTable
    shards: int

    def prober(
        self, shards_in_memory: int
    ) -> Callable[[pa.Array, pa.Array], np.ndarray]:
        """Return a lookup from high and low hash halves to document counts. Call inside a task."""
        load_shard = lru_cache(shards_in_memory)(self._load)

        def probe(high: pa.Array, low: pa.Array) -> np.ndarray:
            keys = _keys(high, low)
            shard_ids = high.to_numpy() % self.shards
            doc_counts = np.ones(len(keys), np.int64)
            for shard in np.unique(shard_ids).tolist():
                perfect_hash, fingerprints, counts = load_shard(shard)
                key_indices = np.flatnonzero(shard_ids == shard)
                slots = perfect_hash.slots(keys[key_indices])
                key_indices = key_indices[slots >= 0]
                slots = slots[slots >= 0]
                matches = fingerprints[slots] == keys[key_indices, 1]
                doc_counts[key_indices[matches]] = counts[slots[matches]]
            return doc_counts

        return probe

    def _load(self, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
        row = self.table.part(shard)
        level_sizes = row["level_sizes"].combine_chunks().flatten().to_pylist()
        return (
            PerfectHash(level_sizes, arrays.unpack(row["bits"], np.uint64)[1]),
            arrays.unpack(row["fingerprints"], np.uint64)[1],
            arrays.unpack(row["counts"], np.uint32)[1],
        )


def index_lines(docs: DataFrame, lines_per_shard: int = 250_000) -> LineIndex:
    """Count the documents containing each line and index the lines that occur in more than one."""
    lines = docs.select(inline(_hashed_lines(text_or_empty()))).filter("is_first")
    counts = materialize(lines.groupBy("high", "low").count().filter("count > 1"))
    num_shards = counts.count() // lines_per_shard + 1
    by_shard = counts.withColumn("shard", pmod("high", lit(num_shards))).groupBy(
        "shard"
    )
    return LineIndex(
        write_side_table(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), "shard"),
        num_shards,
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    shards_in_memory: int = 24,
) -> DataFrame:
    """Drop every occurrence of lines whose key appears in at least ``min_documents`` documents.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text`` for each row. Blank lines are
    always kept, and a null or empty text is one blank line. Duplicate rows are counted separately.

    The ``index`` is built from ``docs`` unless one is given. If it has at most
    ``shards_in_memory`` shards (3 MB each), it is probed map-side with no further shuffle.
    Otherwise the line hashes are shuffled by shard. Both strategies give the same result.
    """
    if min_documents < 2:
        raise ValueError(
            "every line occurs in one document; min_documents must be at least 2"
        )
    index = index or index_lines(docs)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    if index.shards <= shards_in_memory:
        marked = _probe_map_side(texts, index, min_documents)
    else:
        marked = _probe_with_shuffle(texts, index, min_documents)

    def remove_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return struct(
            size(lines).cast("long").alias("n_lines"),
            size("dropped").cast("long").alias("n_dropped"),
            array_join(transform(kept_indices, lambda i: lines[i]), "\n").alias(
                "kept_text"
            ),
        )

    return marked.select(
        "doc_id", inline(array(let(split("text", "\n"), remove_lines)))
    )


def _probe_map_side(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add the indices of the common lines as ``dropped``. Every task reads every shard."""

    @arrow_udf("array<int>")
    def common_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        probe = index.prober(index.shards)
        for batch in batches:
            hashed = arrays.map_slices(_hash_lines, batch, _SLICE_BYTES)
            line_numbers, high, low, _ = hashed.values.flatten()
            is_common = probe(high, low) >= min_documents
            offsets = arrays.lengths_to_offsets(is_common)[hashed.offsets.to_numpy()]
            yield arrays.to_list_array(offsets, line_numbers.filter(is_common))

    return texts.withColumn("dropped", common_lines("text"))


def _probe_with_shuffle(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add the indices of the common lines as ``dropped``. A task holds one shard at a time."""

    @arrow_udf("long")
    def count_of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        probe = index.prober(1)
        for high, low in batches:
            yield pa.array(probe(high, low))

    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    salt = xxhash64("doc_id").alias("salt")
    lines = texts.select("digest", salt, inline(_hashed_lines("text")))
    # Unlike hash partitioning, range partitioning splits a skewed shard across enough tasks.
    partitioned = (
        lines.withColumn("shard", pmod("high", lit(index.shards)))
        .repartitionByRange("shard", "salt", "digest")
        .sortWithinPartitions("shard")
    )
    # Mark the UDF nondeterministic so Spark does not push it and its filter below the shuffle.
    counted = partitioned.withColumn(
        "count", count_of.asNondeterministic()("high", "low")
    )
    common = counted.filter(col("count") >= min_documents)
    dropped = common.groupBy("digest").agg(collect_set("number").alias("dropped"))
    marked = lookup_join(texts, dropped, ["digest"])
    return marked.withColumn("dropped", coalesce("dropped", array()))


def _hashed_lines(text: Column | str) -> Column:
    @arrow_udf("array<struct<number: int, high: long, low: long, is_first: boolean>>")
    def hashed_lines(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(_hash_lines, texts, _SLICE_BYTES)

    return hashed_lines(text)


def _hash_lines(texts: pa.Array) -> pa.ListArray:
    """Return each non-blank line's number, key hash and first-occurrence flag within its text."""
    line_numbers = []
    hashes = []
    is_first = []
    offsets = [0]
    for text in texts.cast(pa.binary()).to_pylist():
        seen = set()
        # On bytes, lower() and strip() only affect ASCII characters.
        for line_number, line in enumerate(text.lower().split(b"\n")):
            if key := line.strip():
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_128_digest(key))
                is_first.append(hashes[-1] not in seen)
                seen.add(hashes[-1])
        offsets.append(len(line_numbers))
    high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
    fields = [
        pa.array(line_numbers, pa.int32()),
        high,
        low,
        pa.array(is_first, pa.bool_()),
    ]
    lines = pa.StructArray.from_arrays(fields, ["number", "high", "low", "is_first"])
    return arrays.to_list_array(np.array(offsets), lines)


def _keys(high: pa.Array, low: pa.Array) -> np.ndarray:
    return np.column_stack([high.to_numpy(), low.to_numpy()]).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _keys(lines["high"], lines["low"])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = np.minimum(lines["count"].to_numpy(), np.iinfo(np.uint32).max).astype(
        np.uint32
    )
    return pa.table(
        {
            "shard": lines["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits.tobytes()],
            "fingerprints": [keys[slot_order, 1].tobytes()],
            "counts": [counts[slot_order].tobytes()],
        }
    )
