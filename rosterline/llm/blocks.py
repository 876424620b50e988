"""A corpus materialized in blocks, for operators that aggregate over every word.

Shuffling one row per word moves many times the size of the corpus. Instead, texts are written once
in compressed blocks of a few megabytes and never shuffled. Each block sends its distinct keys to
reducers as packed arrays and receives a one-byte reply per key. See ``exchange`` for the routing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import StructType

from rosterline.llm import arrays, exchange
from rosterline.llm.side_tables import SideTable, write_side_table
from rosterline.session import materialize

BLOCK_BYTES = 3 * 2**20

_INPUT_COLUMNS = ("doc_id", "text")

# Each reducer handles as many keys as this amount of text produces.
_TEXT_BYTES_PER_REDUCER = 6 * 2**20

# A row id packs the input partition id, the block index in the partition and the row index in the block.
_BLOCK_BITS = 20
_ROW_BITS = (BLOCK_BYTES // arrays.ROW_BYTES).bit_length()

# A count record is 32 bits: a truncated key, with log2 of its count in the low bits.
_COUNT_BITS = 5
_COUNT_MASK = 2**_COUNT_BITS - 1


@dataclass(frozen=True)
class Block:
    """An executor-side batch of consecutive documents."""

    number: int
    rows: pa.RecordBatch

    @property
    def row_numbers(self) -> np.ndarray:
        """Row ids that are unique across the corpus."""
        return (self.number << _ROW_BITS) + np.arange(self.rows.num_rows)

    def mail(self, table: SideTable) -> pa.Table:
        """Read this block's rows from a side table."""
        return table.part(self.number >> _BLOCK_BITS, block=self.number)

    def is_marked(self, marked_rows: SideTable) -> np.ndarray:
        """Return a mask of the rows whose ids were passed to ``Corpus.mark``."""
        return np.isin(self.row_numbers, self.mail(marked_rows)["row"].to_numpy())

    def answers(self, replies: SideTable) -> np.ndarray:
        """Return one reply byte per record this block sent in ``Corpus.ask``, in the order sent."""
        return arrays.unpack(
            self.mail(replies).sort_by("receiver")["payload"], np.uint8
        )[1]

    def commonness(self, key_counts: SideTable, keys: np.ndarray) -> np.ndarray:
        """Return the approximate log2 corpus frequency of the keys this block passed to ``Corpus.tally``.

        A key has the same value in every block. Zero guarantees that the key occurs only once.
        """
        return self.answers(key_counts)[np.unique(keys, return_inverse=True)[1]]


class Corpus:
    """Documents materialized as blocks in shared storage, so every pass reads the same blocks."""

    def __init__(self, docs: DataFrame):
        docs = docs.withColumns(
            {"doc_id": col("doc_id").cast("long"), "text": col("text").cast("string")}
        )
        # Give passthrough columns positional aliases so that their names resolve unambiguously.
        self._names = docs.columns
        docs = docs.toDF(
            *(
                name if name in _INPUT_COLUMNS else f"_{i}"
                for i, name in enumerate(self._names)
            )
        )
        self._schema = docs.schema
        self._blocks = materialize(
            docs.mapInArrow(_to_blocks, "block long, bytes long, rows binary")
        )
        total_bytes = self._blocks.agg(F.sum("bytes")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._owners = max(parallelism, total_bytes // _TEXT_BYTES_PER_REDUCER)

    def map(
        self, func: Callable[[Block], pa.RecordBatch], schema: str | StructType
    ) -> DataFrame:
        """Apply ``func`` to each block and return the results as a DataFrame."""

        def map_blocks(batches):
            for batch in batches:
                for block_id, compressed in zip(
                    batch["block"].to_pylist(), batch["rows"]
                ):
                    yield func(Block(block_id, _decompress(compressed.as_buffer())))

        return self._blocks.select("block", "rows").mapInArrow(map_blocks, schema)

    def mark(self, row_ids: DataFrame) -> SideTable:
        """Write the ids in the ``row`` column to a side table keyed by block; see ``Block.is_marked``."""
        return _write_messages(
            row_ids.select("row", shiftright("row", _ROW_BITS).alias("block"))
        )

    def without(self, row_ids: DataFrame) -> DataFrame:
        """Return the documents whose row id is not in the ``row`` column of ``row_ids``."""
        marked_rows = self.mark(row_ids)
        filtered = self.map(
            lambda block: block.rows.filter(~block.is_marked(marked_rows)), self._schema
        )
        return filtered.toDF(*self._names)

    def ask(
        self,
        build_records: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        aggregator: exchange.Aggregator,
    ) -> SideTable:
        """Aggregate records by key and write one reply per record; see ``Block.answers``.

        ``build_records`` returns a block's 64-bit keys in ascending order and one record per key,
        in the aggregator's format.
        """
        route = exchange.route(aggregator, self._owners)
        requests = self.map(
            lambda block: route.send(block.number, *build_records(block)),
            exchange.MESSAGES,
        )
        return _write_messages(
            route.replies(requests).withColumnRenamed("sender", "block")
        )

    def tally(self, extract_keys: Callable[[Block], np.ndarray]) -> SideTable:
        """Count 64-bit hashes across the corpus; see ``Block.commonness``.

        Reducers receive truncated keys, so about 1% of unique keys collide and count as duplicates.
        """

        def build_count_records(block: Block):
            keys, counts = np.unique(extract_keys(block), return_counts=True)
            return keys, _CountAggregator.records(keys, counts)

        return self.ask(build_count_records, _CountAggregator())


class _CountAggregator:
    """Approximate count aggregator for ``Corpus.tally``.

    Counts are rounded down to powers of two, which still distinguishes unique keys from duplicates.
    """

    dtype = np.dtype(np.uint32)

    @staticmethod
    def records(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint32) << _COUNT_BITS) | np.log2(counts).astype(
            np.uint32
        )

    def ranks(self, records: np.ndarray) -> np.ndarray:
        return arrays.dense_ranks(records >> _COUNT_BITS)

    def merge(self, records: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        counts = np.bincount(ranks, 1 << (records & _COUNT_MASK))
        keys = np.empty(len(counts), self.dtype)
        keys[ranks] = records >> _COUNT_BITS
        return self.records(keys, np.minimum(counts, 2**_COUNT_MASK))

    def answer(self, records: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return (totals & _COUNT_MASK).astype(np.uint8)


def _write_messages(messages: DataFrame) -> SideTable:
    with_origin = messages.withColumn("origin", shiftright("block", _BLOCK_BITS))
    return write_side_table(with_origin, "origin", "block")


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = arrays.rebatch_by_text_bytes(batches, BLOCK_BYTES)
    for block_id, batch in enumerate(
        chunks, TaskContext.get().partitionId() << _BLOCK_BITS
    ):
        text_bytes = batch["text"].nbytes
        yield pa.record_batch(
            {"block": [block_id], "bytes": [text_bytes], "rows": [_compress(batch)]}
        )


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(data: pa.Buffer) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(data, options=options).read_next_batch()
