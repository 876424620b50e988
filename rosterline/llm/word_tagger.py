"""Word-level language identification with a conditional random field (CRF).

A word's features are its character n-grams, its affixes and its membership in each language's
lexicon. Learned transition weights let neighboring words resolve ambiguous ones.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterline.llm import arrays, crf

_HASHED_FEATURES = 2**16
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_WORDS = 200
_SLICE_BYTES = 2**19

# Mean number of words between language switches in the training text, which is split into sequences.
_MEAN_SPAN_WORDS = 20
_SEQUENCE_WORDS = 64
_BATCH_WORDS = 8192
_TRAINING_STEPS = 60
_FEATURE_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, normalized to lowercase letters. Words without letters are dropped."""

    distinct: pa.Array
    which: np.ndarray
    offsets: np.ndarray
    # Each word's index in its original text, counting words without letters.
    positions: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split the texts into words and normalize them."""
        offsets, words = arrays.split_words(texts)
        raw = pc.dictionary_encode(words)
        letters = pc.replace_substring_regex(raw.dictionary, r"\P{L}+", "")
        normalized = pc.dictionary_encode(pc.utf8_lower(letters))
        word_ids = normalized.indices.to_numpy()[raw.indices.to_numpy()]
        has_letters = (pc.binary_length(normalized.dictionary).to_numpy() > 0)[word_ids]
        positions = np.arange(len(word_ids)) - np.repeat(offsets[:-1], np.diff(offsets))
        filtered_offsets = arrays.lengths_to_offsets(has_letters)[offsets]
        return cls(
            normalized.dictionary,
            word_ids[has_letters],
            filtered_offsets,
            positions[has_letters],
        )


class WordTagger:
    """A CRF tagger over ``languages``, each with a lexicon of common words."""

    def __init__(self, languages: Sequence[str], lexicons: Sequence[Sequence[str]]):
        self.languages = list(languages)
        self.transitions = np.zeros((len(languages), len(languages)))
        self._lexicons = [pa.array(lexicon, pa.string()) for lexicon in lexicons]
        self._weights = np.zeros(
            (len(languages), _HASHED_FEATURES + len(languages)), np.float32
        )

    @classmethod
    def train(
        cls, texts: Sequence[str], languages: Sequence[str], seed: int = 0
    ) -> Self:
        """Train on monolingual texts by splicing them into code-switched sequences."""
        classes, text_labels = np.unique(
            np.array(languages, object), return_inverse=True
        )
        words = Words.of(pa.array(texts, pa.string()))
        labels = text_labels[arrays.parent_indices(words.offsets)]
        counters = [
            Counter(words.which[labels == label].tolist())
            for label in range(len(classes))
        ]
        top_ids = [
            [id_ for id_, _ in counter.most_common(_LEXICON_WORDS)]
            for counter in counters
        ]
        tagger = cls(
            classes, [[words.distinct[id_].as_py() for id_ in ids] for ids in top_ids]
        )
        if len(labels):
            order = _shuffle_language_spans(labels, np.random.default_rng(seed))
            batches = np.array_split(order, len(order) // _BATCH_WORDS + 1)
            tagger._fit(
                [
                    (words.distinct.take(words.which[batch]), labels[batch])
                    for batch in batches
                ]
            )
        return tagger

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal language probabilities, conditioned on its whole text."""
        emissions = np.empty((len(words.distinct), len(self.languages)))
        for batch_slice in arrays.slices_by_bytes(words.distinct, _SLICE_BYTES):
            batch = words.distinct[batch_slice]
            emissions[batch_slice] = self._emissions(*self._features(batch), len(batch))
        return crf.Posterior(
            emissions[words.which], self.transitions, words.offsets
        ).marginals()

    def _fit(self, batches: list[tuple[pa.Array, np.ndarray]]) -> None:
        """Maximize the conditional log-likelihood with AdaGrad."""
        parameters = [
            (self._weights, _FEATURE_LEARNING_RATE),
            (self.transitions, _TRANSITION_LEARNING_RATE),
        ]
        accumulators = [np.ones_like(weights) for weights, _ in parameters]
        for words, labels in islice(cycle(batches), max(_TRAINING_STEPS, len(batches))):
            gradients = self._gradients(words, labels)
            for (weights, lr), accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                weights += lr * gradient / np.sqrt(accumulator)

    def _gradients(
        self, words: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute feature and transition gradients from observed minus expected counts."""
        dict_encoded = pc.dictionary_encode(words)
        word_ids = dict_encoded.indices.to_numpy()
        n_words = len(dict_encoded.dictionary)
        word_indices, features = self._features(dict_encoded.dictionary)
        offsets = np.append(np.arange(0, len(labels), _SEQUENCE_WORDS), len(labels))
        emissions = self._emissions(word_indices, features, n_words)[word_ids]
        posterior = crf.Posterior(emissions, self.transitions, offsets)

        residuals = np.eye(len(self.languages))[labels] - posterior.marginals()
        word_grads = [np.bincount(word_ids, column, n_words) for column in residuals.T]
        feature_grads = [
            np.bincount(features, grad[word_indices], self._weights.shape[1])
            for grad in word_grads
        ]
        observed = np.zeros_like(self.transitions)
        non_initial = crf.non_initial_indices(offsets)
        np.add.at(observed, (labels[non_initial - 1], labels[non_initial]), 1)
        return (
            feature_grads - _WEIGHT_DECAY * self._weights,
            observed - posterior.expected_transitions(),
        )

    def _emissions(
        self, word_indices: np.ndarray, features: np.ndarray, n_words: int
    ) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(word_indices, weights[features], n_words)
                for weights in self._weights
            ]
        )

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word indices and feature indices."""
        lengths = pc.utf8_length(words).to_numpy()
        offsets = arrays.lengths_to_offsets(lengths)
        utf32_bytes = (
            arrays.unpack(words, np.uint8)[1].tobytes().decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
        char_to_word = arrays.parent_indices(offsets)
        chars_left = offsets[1:][char_to_word] - np.arange(len(code_points))

        hashed = []
        ngram_hashes = np.zeros_like(code_points)
        for length in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = arrays.hash_combine(
                ngram_hashes, np.roll(code_points, 1 - length)
            )
            if length <= _MAX_NGRAM_LENGTH:
                hashed.append(
                    (
                        char_to_word[chars_left >= length],
                        ngram_hashes[chars_left >= length],
                    )
                )
            # Use different bits of the same hash to distinguish prefixes, suffixes and n-grams.
            eligible_words = np.flatnonzero(lengths >= length)
            hashed.append((eligible_words, ngram_hashes[offsets[eligible_words]] >> 20))
            hashed.append(
                (
                    eligible_words,
                    ngram_hashes[offsets[eligible_words + 1] - length] >> 40,
                )
            )
        pairs = [
            (indices, (hashes % _HASHED_FEATURES).astype(np.int32))
            for indices, hashes in hashed
        ]
        for feature, lexicon in enumerate(self._lexicons, _HASHED_FEATURES):
            matches = np.flatnonzero(pc.is_in(words, lexicon))
            pairs.append((matches, np.full(len(matches), feature, np.int32)))
        word_indices, features = zip(*pairs)
        return np.concatenate(word_indices), np.concatenate(features)


def _shuffle_language_spans(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a permutation of word indices that shuffles random-length monolingual spans."""
    is_span_start = arrays.run_starts(labels) | (
        rng.random(len(labels)) < 1 / _MEAN_SPAN_WORDS
    )
    starts = np.flatnonzero(is_span_start)
    order = rng.permutation(len(starts))
    return arrays.concat_ranges(
        starts[order], np.diff(starts, append=len(labels))[order]
    )
