"""Documents as sets of shingles (word n-grams), globally ordered from rarest to most frequent."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm import arrays
from rosterline.llm.blocks import Block, Corpus
from rosterline.llm.prefix_tree import prefix_length
from rosterline.operators.joins import lookup_join
from rosterline.session import materialize

# A token is a shingle hash with its frequency level in the high bits, so rare tokens sort first.
_HASH_BITS = 57

_SETS_SCHEMA = """
    row long, size long, shared long, least_hash long, tokens binary, prefix array<long>
"""


def find_canonical_rows(corpus: Corpus) -> DataFrame:
    """Return each ``row`` with its ``doc_id``, its text's ``digest`` and its canonical row.

    Among rows with the same text, ``original`` is the first row and ``copy_of`` is the lowest id.
    """

    def compute_digests(block: Block) -> pa.RecordBatch:
        texts = block.rows["text"].fill_null("").cast(pa.binary()).to_pylist()
        digests = [xxhash.xxh3_128_digest(text) for text in texts]
        return pa.record_batch(
            {
                "row": block.row_numbers,
                "doc_id": block.rows["doc_id"],
                "digest": digests,
            }
        )

    rows = materialize(
        corpus.map(compute_digests, "row long, doc_id long, digest binary")
    )
    canonical_rows = rows.groupBy("digest").agg(
        F.min("row").alias("original"), F.min("doc_id").alias("copy_of")
    )
    return materialize(lookup_join(rows, canonical_rows, ["digest"], "inner"))


def ordered_sets(
    corpus: Corpus, excluded_rows: DataFrame, width: int, percent: int
) -> DataFrame:
    """Build the ordered shingle set of each row that is not in ``excluded_rows``.

    Every set has a ``row`` and ``size``. If enough of its shingles occur elsewhere for it to be
    ``percent`` similar to another set, those are counted in ``shared`` and packed into ``tokens``.
    It then also has the token ``prefix`` that any similar set must intersect, and their MinHash
    ``least_hash``, which similar sets tend to share. All other sets, the majority, have a
    ``shared`` count of 0.
    """
    exclusion_marks = corpus.mark(excluded_rows)

    def get_block_shingles(block: Block):
        keep_mask = ~block.is_marked(exclusion_marks)
        return block.row_numbers[keep_mask], *shingle_sets(
            block.rows["text"].filter(keep_mask), width
        )

    frequency_table = corpus.tally(lambda block: get_block_shingles(block)[2])

    def build_block_sets(block: Block) -> pa.RecordBatch:
        rows, offsets, hashes = get_block_shingles(block)
        return _build_ordered_sets(
            rows, offsets, hashes, block.commonness(frequency_table, hashes), percent
        )

    return materialize(corpus.map(build_block_sets, _SETS_SCHEMA))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's distinct shingles, after ASCII lowercasing.

    If a text has fewer than ``width`` words, they form its only shingle.
    """
    word_offsets, words = arrays.split_words(pc.ascii_lower(texts))
    lengths = np.diff(word_offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    text_starts = word_offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words) + width * (len(lengths) + 1), np.uint64)
    padded[arrays.concat_ranges(text_starts, lengths)] = arrays.hash_strings(words)
    hashes = padded[:-width]
    for shift in range(1, width):
        hashes = arrays.hash_combine(hashes, padded[shift : shift - width])
    counts = np.maximum(lengths - width + 1, lengths > 0)
    offsets = arrays.lengths_to_offsets(counts)
    hashes = hashes[arrays.concat_ranges(text_starts, counts)]
    _sort_segments(offsets, hashes)
    is_distinct = arrays.run_starts(arrays.parent_indices(offsets), hashes)
    return arrays.lengths_to_offsets(is_distinct)[offsets], hashes[is_distinct]


def _build_ordered_sets(
    rows, offsets, hashes, frequency_levels, percent: int
) -> pa.RecordBatch:
    sizes = np.diff(offsets)
    shared_counts = np.diff(arrays.lengths_to_offsets(frequency_levels > 0)[offsets])
    prefix_lengths = np.clip(
        prefix_length(sizes, shared_counts, percent), 0, shared_counts
    )
    shared_counts[prefix_lengths == 0] = 0
    is_token = (frequency_levels > 0) & np.repeat(shared_counts > 0, sizes)
    short_hashes = (hashes[is_token] >> (64 - _HASH_BITS)).astype(np.int64)
    tokens = (frequency_levels[is_token].astype(np.int64) << _HASH_BITS) | short_hashes
    offsets = arrays.lengths_to_offsets(shared_counts)
    _sort_segments(offsets, tokens)
    prefix_tokens = tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
    return pa.record_batch(
        {
            "row": rows,
            "size": sizes,
            "shared": shared_counts,
            "least_hash": pa.array(
                np.append(short_hashes, 0)[offsets[:-1]], mask=shared_counts == 0
            ),
            "tokens": arrays.pack(offsets, tokens),
            "prefix": arrays.to_list_array(
                arrays.lengths_to_offsets(prefix_lengths), prefix_tokens
            ),
        }
    )


def _sort_segments(offsets: np.ndarray, values: np.ndarray) -> None:
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
