"""SentencePiece unigram encoding with Viterbi search, and decoding.

A text is segmented into the pieces that maximize the total log score (Kudo, "Subword
Regularization", 2018). Pieces never cross word boundaries, so a task deduplicates the words of its
texts and segments them together in a vectorized search.

No Unicode normalization is applied. Out-of-vocabulary characters and literal whitespace markers
in the input fall back to byte pieces, so every text round-trips losslessly.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from rosterline.llm import arrays
from rosterline.llm.double_array import DoubleArrayTrie

# SentencePiece's whitespace marker and its surface form for unknown tokens.
SPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_FALLBACK_PENALTY = 10.0

_ENCODED_SCHEMA = "token_ids array<int>, log_score double, n_byte_tokens long"
_SLICE_BYTES = 2 * 2**20
_SPACE = ord(" ")


class UnigramTokenizer:
    """A unigram tokenizer built from ``pieces`` (id to text and log score) and 256 byte piece ids.

    Any other id below ``size`` is either a control token or ``unknown_id``.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        size: int,
        unknown_id: int = 0,
    ):
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        piece_bytes = {
            id_: text.replace(SPACE_MARKER, " ").encode()
            for id_, (text, _) in pieces.items()
        }
        if any(re.search(rb"[^ ] ", text) for text in piece_bytes.values()):
            raise ValueError("pieces that span several words are not supported")
        self._trie = DoubleArrayTrie({text: id_ for id_, text in piece_bytes.items()})
        self._byte_ids = np.array(byte_ids, np.int32)
        self._unknown_id = unknown_id
        self._scores = np.zeros(size)
        self._scores[list(pieces)] = [score for _, score in pieces.values()]
        # Apply the fallback penalty once per character, on its UTF-8 start byte.
        start_byte_ids = self._byte_ids[_is_utf8_start_byte(np.arange(256))]
        self._scores[start_byte_ids] = self._scores.min() - _FALLBACK_PENALTY
        piece_bytes |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        piece_bytes[unknown_id] = _UNKNOWN_SURFACE.encode()
        self._spellings = pa.array(
            [piece_bytes.get(id_, b"") for id_ in range(size)], pa.binary()
        )

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, the ``encode`` fields and ``round_trip`` for each row.

        ``round_trip`` is true if the ids decode to the original text. Null text yields null ids and
        counts. Texts stream through one worker in slices, so prefer this method for a whole corpus.
        """

        def tokenize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.rebatch_by_text_bytes(batches, _SLICE_BYTES):
                encoded = pa.RecordBatch.from_struct_array(self._encode(batch["text"]))
                ids = encoded["token_ids"]
                is_lossless = pc.equal(self._decode(ids), batch["text"]).fill_null(True)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                        **dict(zip(encoded.column_names, encoded.columns)),
                        "round_trip": is_lossless,
                    }
                )

        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        schema = f"doc_id long, n_tokens long, {_ENCODED_SCHEMA}, round_trip boolean"
        return texts.mapInArrow(tokenize_batches, schema)

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of ``token_ids``, ``log_score`` and ``n_byte_tokens``.

        A space is prepended, as in SentencePiece. Empty text yields no tokens and null text yields
        null. Ties between paths are broken in favor of the longer final piece.
        """

        @arrow_udf(_ENCODED_SCHEMA)
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return arrays.map_slices(self._encode, texts, _SLICE_BYTES)

        return encode_pieces(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, replacing markers with spaces and dropping the leading space.

        Null input yields null. Control tokens are skipped, null and out-of-vocabulary ids decode as
        the unknown token, and invalid UTF-8 bytes become U+FFFD.
        """

        @arrow_udf("string")
        def decode_pieces(ids: pa.Array) -> pa.Array:
            return self._decode(ids)

        return decode_pieces(token_ids)

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        return pa.array([self._spell(row.values) for row in ids], pa.string())

    def _spell(self, ids: pa.Array | None) -> str | None:
        if ids is None:
            return None
        ids = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id
        )
        _, text_bytes = arrays.unpack(self._spellings.take(valid_ids), np.uint8)
        return text_bytes.tobytes().removeprefix(b" ").decode(errors="replace")

    def _encode(self, texts: pa.Array) -> pa.StructArray:
        text_offsets, words = _pretokenize(texts)
        dict_encoded = pc.dictionary_encode(words)
        paths = arrays.map_slices(self._segment, dict_encoded.dictionary, _SLICE_BYTES)
        pieces = paths.take(dict_encoded.indices)
        ids = pieces.values.to_numpy()
        offsets = pieces.offsets.to_numpy()[text_offsets]
        scores = np.bincount(
            arrays.parent_indices(offsets), self._scores[ids], len(texts)
        )
        byte_token_counts = np.diff(
            arrays.lengths_to_offsets(np.isin(ids, self._byte_ids))[offsets]
        )
        return pa.StructArray.from_arrays(
            [
                arrays.to_list_array(offsets, ids),
                scores.astype(float),
                byte_token_counts,
            ],
            ["token_ids", "log_score", "n_byte_tokens"],
            mask=texts.is_null(),
        )

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids on each word's Viterbi path."""
        offsets, data = arrays.unpack(words, np.uint8)
        word_indices = arrays.parent_indices(offsets).astype(np.int32)
        starts, ends, ids = self._lattice(data, offsets[1:][word_indices])
        # Each n-byte word has its own n + 1 nodes. Sort edges by end position within the word.
        depths = ends - offsets[word_indices[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        shift = word_indices[starts[order]]
        src = starts[order] + shift
        dst = ends[order] + shift
        ids = ids[order]
        node_offsets = offsets + np.arange(len(offsets))

        best_scores = np.full(node_offsets[-1], -np.inf)
        best_scores[node_offsets[:-1]] = 0
        scores = self._scores[ids]
        for low, high in pairwise(
            arrays.lengths_to_offsets(np.bincount(depths)).tolist()
        ):
            np.maximum.at(
                best_scores,
                dst[low:high],
                best_scores[src[low:high]] + scores[low:high],
            )

        best_edges = np.flatnonzero(best_scores[src] + scores == best_scores[dst])
        backpointers = np.arange(len(best_scores), dtype=np.int32)
        np.minimum.at(backpointers, dst[best_edges], src[best_edges])
        best_edges = best_edges[src[best_edges] == backpointers[dst[best_edges]]]
        incoming_ids = np.zeros(len(best_scores), np.int32)
        incoming_ids[dst[best_edges]] = ids[best_edges]

        on_path = np.zeros(len(best_scores), bool)
        nodes = node_offsets[1:] - 1
        while len(nodes := nodes[backpointers[nodes] != nodes]):
            on_path[nodes] = True
            nodes = backpointers[nodes]
        return arrays.to_list_array(
            arrays.lengths_to_offsets(on_path)[node_offsets], incoming_ids[on_path]
        )

    def _lattice(self, data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return edges for all matching pieces, plus byte edges for out-of-vocabulary characters."""
        edges = self._trie.matches(data, word_ends)
        char_indices = np.cumsum(_is_utf8_start_byte(data), dtype=np.int32)
        first_char = char_indices[edges[0]]
        last_char = char_indices[edges[1] - 1]
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[first_char[first_char == last_char]] = True
        oov_indices = np.flatnonzero(~has_piece[char_indices]).astype(np.int32)
        return np.concatenate(
            [edges, [oov_indices, oov_indices + 1, self._byte_ids[data[oov_indices]]]],
            axis=1,
        )


def load_tokenizer(model_file: str) -> UnigramTokenizer:
    """Load a SentencePiece model with byte fallback. The file is read only on the driver.

    Unigram scores are already log probabilities. BPE scores are only ranks, so they are converted
    to log probabilities using Zipf's law. The token ids still match the BPE model's, but the
    segmentation may differ from the one its merges produce.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    pieces = dict(zip(ids, zip(model.id_to_piece(ids), scores.tolist())))
    byte_ids = [id_ for id_ in range(len(model)) if model.is_byte(id_)]
    return UnigramTokenizer(pieces, byte_ids, len(model), model.unk_id())


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _pretokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Prepend a space to each non-empty text and split it before every run of spaces."""
    texts = texts.cast(pa.string()).fill_null("")
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    offsets, data = arrays.unpack(prefixed, np.uint8)
    is_space = data == _SPACE
    is_boundary = np.append(is_space & arrays.run_starts(is_space), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, offsets), arrays.pack(boundaries, data)
