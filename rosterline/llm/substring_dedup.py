"""Substring deduplication: use recompression to remove passages seen earlier in the corpus.

Each Spark round further compresses the runs and pairs of every document, then shuffles the new
symbols to find which recur in the corpus. A window with a unique symbol in its interior cannot be
a duplicate and is pruned. The windows whose symbols recur at every level are then verified with a
128-bit fingerprint of their words, and all but the first occurrence of each are removed.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterline.llm import arrays
from rosterline.llm.blocks import Block, Corpus
from rosterline.llm.recompression import Recompression
from rosterline.llm.side_tables import SideTable

_RESULT_SCHEMA = """
    doc_id long, n_words long, n_removed long, kept_text string,
    removed_spans array<struct<start: long, end: long>>
"""


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 20, rounds: int = 3
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that has an earlier occurrence.

    Earlier means in a document with a lower id, or at a lower position in the same one. Windows are
    compared on the original input. Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``
    (the remaining words, joined by spaces) and ``removed_spans`` (half-open ranges of word
    positions) for each row.

    Rows with equal or null ids do not count as earlier than one another. Nothing is removed from a
    null text or one shorter than a window. More ``rounds`` leave fewer windows to verify and never
    change the result; after about ``log2(width)`` rounds no interior is left to examine.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus(docs.select("doc_id", "text"))
    tallies: tuple[SideTable, ...] = ()
    for _ in range(rounds):
        tallies += (corpus.tally(partial(_new_symbols, width, tallies)),)
    duplicate_flags = corpus.ask(
        partial(_emit_window_occurrences, width, tallies), _FirstOccurrenceAggregator()
    )
    return corpus.map(
        partial(_remove_duplicate_spans, width, tallies, duplicate_flags),
        _RESULT_SCHEMA,
    )


class _RecompressedBlock:
    """A block's words, recompressed for one round per symbol frequency table in ``tallies``.

    Recomputing those rounds is cheaper than storing each round's symbols.
    """

    def __init__(self, block: Block, width: int, tallies: Sequence[SideTable]):
        self.offsets, self.words = arrays.split_words(block.rows["text"])
        self.tokens = arrays.hash_strings(self.words)
        window_counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        self.symbols = Recompression(
            self.tokens, arrays.concat_ranges(self.offsets[:-1], window_counts), width
        )
        for frequency_table in tallies:
            self.symbols.rule_out(
                block.commonness(frequency_table, self.symbols.next_round()) == 0
            )


class _FirstOccurrenceAggregator:
    """Finds the lowest ``doc_id`` per distinct window and flags higher ids as duplicates."""

    dtype = np.dtype([("high", np.uint64), ("low", np.uint64), ("doc_id", np.int64)])

    def ranks(self, records: np.ndarray) -> np.ndarray:
        order = np.lexsort((records["low"], records["high"]))
        is_first = arrays.run_starts(records["high"][order], records["low"][order])
        ranks = np.empty(len(records), np.int64)
        ranks[order] = np.cumsum(is_first) - 1
        return ranks

    def merge(self, records: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        merged = np.empty(ranks.max() + 1, self.dtype)
        merged[ranks] = records
        np.minimum.at(merged["doc_id"], ranks, records["doc_id"])
        return merged

    def answer(self, records: np.ndarray, aggregates: np.ndarray) -> np.ndarray:
        return (records["doc_id"] > aggregates["doc_id"]).astype(np.uint8)


class _CandidateWindows:
    """A block's candidate windows, sorted by fingerprint and then from earliest to latest."""

    def __init__(self, block: Block, text: _RecompressedBlock, width: int):
        starts = text.symbols.candidates()
        rows = np.searchsorted(text.offsets, starts, side="right") - 1
        ids = block.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()[rows]
        high, low = _fingerprints(text.tokens, starts, width)
        order = np.lexsort((ids, low, high))
        self._starts = starts[order]
        self._rows = rows[order]
        self._ids = ids[order]
        self._is_first = arrays.run_starts(high[order], low[order])
        first_indices = order[self._is_first]
        self.claims = np.rec.fromarrays(
            [high[first_indices], low[first_indices], ids[first_indices]],
            _FirstOccurrenceAggregator.dtype,
        )

    def repeats(self, is_cross_block_duplicate: np.ndarray) -> np.ndarray:
        """Return duplicate window starts, given which ``claims`` occur earlier in another block."""
        ranks = np.cumsum(self._is_first) - 1
        in_earlier_document = is_cross_block_duplicate[ranks] | (
            self._ids > self.claims["doc_id"][ranks]
        )
        in_same_document = ~arrays.run_starts(ranks, self._rows)
        return self._starts[in_earlier_document | in_same_document]


def _fingerprints(tokens: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute two multilinear hashes per window, independent of the recompression symbols."""
    coefficients = arrays.mix64(np.arange(1, 2 * width + 1, dtype=np.uint64)) | 1
    sums = np.zeros((2, len(starts)), np.uint64)
    for offset, pair in enumerate(coefficients.reshape(width, 2, 1)):
        sums += pair * tokens[starts + offset]
    return arrays.mix64(sums)


def _new_symbols(width: int, tallies: Sequence[SideTable], block: Block) -> np.ndarray:
    return _RecompressedBlock(block, width, tallies).symbols.next_round()


def _emit_window_occurrences(width: int, tallies: Sequence[SideTable], block: Block):
    occurrences = _CandidateWindows(
        block, _RecompressedBlock(block, width, tallies), width
    ).claims
    return occurrences["high"], occurrences


def _remove_duplicate_spans(
    width: int, tallies: Sequence[SideTable], beaten: SideTable, block: Block
):
    text = _RecompressedBlock(block, width, tallies)
    duplicate_starts = _CandidateWindows(block, text, width).repeats(
        block.answers(beaten).astype(bool)
    )
    is_removed = arrays.coverage_mask(
        duplicate_starts, duplicate_starts + width, len(text.tokens)
    )
    kept_offsets = arrays.lengths_to_offsets(~is_removed)[text.offsets]
    kept_words = arrays.to_list_array(
        kept_offsets, text.words.filter(~is_removed).cast(pa.string())
    )
    return pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "n_words": np.diff(text.offsets),
            "n_removed": np.diff(text.offsets) - np.diff(kept_offsets),
            "kept_text": pc.binary_join(kept_words, " "),
            "removed_spans": _positions_to_spans(
                np.flatnonzero(is_removed), text.offsets
            ),
        }
    )


def _positions_to_spans(positions: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Merge consecutive positions into spans per document, relative to its first word."""
    rows = np.searchsorted(offsets, positions, side="right") - 1
    run_starts = np.flatnonzero(
        arrays.run_starts(rows, positions - np.arange(len(positions)))
    )
    starts = positions[run_starts] - offsets[rows[run_starts]]
    ends = starts + np.diff(run_starts, append=len(positions))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return arrays.to_list_array(np.searchsorted(positions[run_starts], offsets), spans)
