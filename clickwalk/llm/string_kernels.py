"""Gap-weighted subsequence kernels and a support vector machine that approximates them using landmarks.

Two strings are similar if they share subsequences, whose weight decays with every skipped symbol (Lodhi et
al., "Text Classification using String Kernels", 2002). At the character level, "idiot" is similar to "idxiot". At the
word level (Cancedda et al., "Word-Sequence Kernels", 2003), "go to hell" is similar to "go straight to hell".
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickwalk.llm.arrays import chunk_by_size, explode_indices, runs, scramble

# An array of words, or a matrix with one sequence of word hashes per row.
Strings = pa.Array | np.ndarray

# The SVM margin, before adding the bias, of a string that matches no landmark.
NO_MATCH_MARGIN = -1.0

# Each occurrence is packed into one sort key: subsequence hash, then word index, then gap count.
_GAP_BITS, _WORD_BITS = 3, 13
_LOW_BITS = _GAP_BITS + _WORD_BITS
# Every word has at least its two boundary markers, so a chunk's word indices fit in _WORD_BITS.
_CHUNK_LETTERS = 1 << 12
_CHUNK_WINDOWS = 1 << 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NEWTON_STEPS = 25


class SparseFeatures(NamedTuple):
    """Sparse feature vectors in coordinate format: ``subsequence`` hash, ``string`` index and ``value``."""

    subsequence: np.ndarray
    string: np.ndarray
    value: np.ndarray


class KernelExpansion(NamedTuple):
    """A weighted sum of strings in the kernel's feature space, sorted by subsequence."""

    subsequence: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class GapWeightedKernel(ABC):
    """Base class for kernels over subsequences of the given ``lengths``.

    An occurrence that skips g symbols has weight ``decay ** g``, or 0 if g exceeds ``max_gaps`` (at most 7).
    """

    lengths: tuple[int, ...]
    decay: float = 0.6
    max_gaps: int = 2

    @abstractmethod
    def _features(self, strings: Strings) -> Iterator[tuple[slice, SparseFeatures]]:
        """Yield sparse feature vectors in chunks of up to a few thousand strings."""

    def _sorted_features(self, strings: Strings) -> SparseFeatures:
        parts = [
            part._replace(string=part.string + chunk.start)
            for chunk, part in self._features(strings)
        ]
        empty = SparseFeatures(
            np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0)
        )
        columns = [np.concatenate(column) for column in zip(empty, *parts, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return SparseFeatures(*(column[order] for column in columns))

    def matrix(self, strings: Strings, landmarks: Strings) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and ``landmarks``."""
        landmark_features = self._sorted_features(landmarks)
        result = np.zeros((len(strings), len(landmarks)))
        for chunk, features in self._features(strings):
            start, end = (
                np.searchsorted(
                    landmark_features.subsequence, features.subsequence, side
                )
                for side in ("left", "right")
            )
            feature_idx, match_idx = explode_indices(end - start)
            match_idx += start[feature_idx]
            flat_idx = (
                features.string[feature_idx] * len(landmarks)
                + landmark_features.string[match_idx]
            )
            products = np.bincount(
                flat_idx,
                features.value[feature_idx] * landmark_features.value[match_idx],
                result[chunk].size,
            )
            result[chunk] = products.reshape(result[chunk].shape)
        return result

    def expansion(
        self, landmarks: Strings, coefficients: np.ndarray
    ) -> KernelExpansion:
        """Precompute the weighted sum of the landmarks so that :meth:`apply` need not evaluate each one."""
        features = self._sorted_features(landmarks)
        starts, _ = runs(features.subsequence)
        weights = np.add.reduceat(
            features.value * coefficients[features.string], starts
        )
        # Append a sentinel so that a binary search for any larger hash stays in bounds.
        return KernelExpansion(
            np.append(features.subsequence[starts], ~np.uint64(0)),
            np.append(weights, 0.0),
        )

    def apply(self, strings: Strings, expansion: KernelExpansion) -> np.ndarray:
        """Compute ``matrix(strings, landmarks) @ coefficients`` from a precomputed expansion."""
        result = np.zeros(len(strings))
        for chunk, features in self._features(strings):
            starts, lengths = runs(features.subsequence)
            distinct = features.subsequence[starts]
            match_idx = np.searchsorted(expansion.subsequence, distinct)
            weights = np.repeat(
                expansion.weight[match_idx]
                * (expansion.subsequence[match_idx] == distinct),
                lengths,
            )
            result[chunk] = np.bincount(
                features.string, weights * features.value, len(result[chunk])
            )
        return result


@dataclass(frozen=True)
class SubsequenceKernel(GapWeightedKernel):
    """Normalized character-level kernel over words, with a boundary marker added at each end."""

    lengths: tuple[int, ...] = (3, 4)

    def _chunk_features(self, words: pa.Array, sizes: np.ndarray) -> SparseFeatures:
        delimited = "".join(
            f"^{word}$" for word in words.to_numpy(zero_copy_only=False)
        )
        char_hashes = scramble(np.frombuffer(delimited.encode("utf-32-le"), np.uint32))
        char_hashes = np.pad(char_hashes, (0, max(self.lengths) + self.max_gaps))
        word, position = explode_indices(sizes)
        remaining = sizes[word] - position
        word_bits = word.astype(np.uint64) << _GAP_BITS

        # One entry per gap pattern: (characters spanned, hashes at every start position).
        patterns, occurrences = [(1, char_hashes[: len(word)])], []
        for length in range(2, max(self.lengths) + 1):
            patterns = [
                (span, hashes * _HASH_MULTIPLIER + char_hashes[span - 1 :][: len(word)])
                for prev_span, hashes in patterns
                for span in range(prev_span + 1, length + self.max_gaps + 1)
            ]
            if length in self.lengths:
                occurrences += [
                    (hashes << _LOW_BITS | word_bits | np.uint64(span - length))[
                        remaining >= span
                    ]
                    for span, hashes in patterns
                ]
        keys = np.sort(np.concatenate(occurrences)).view(np.int64)
        starts, _ = runs(keys >> _GAP_BITS)
        weights = (self.decay ** np.arange(1 << _GAP_BITS))[
            keys & ((1 << _GAP_BITS) - 1)
        ]
        value = np.add.reduceat(weights, starts)
        keys = keys[starts]
        word = (keys >> _GAP_BITS) & ((1 << _WORD_BITS) - 1)
        norms = np.sqrt(np.bincount(word, value * value))
        return SparseFeatures(
            keys.view(np.uint64) >> _LOW_BITS, word, value / norms[word]
        )

    def _features(self, strings: pa.Array) -> Iterator[tuple[slice, SparseFeatures]]:
        sizes = pc.utf8_length(strings).to_numpy().astype(np.int64) + 2
        for chunk in chunk_by_size(sizes, _CHUNK_LETTERS):
            yield chunk, self._chunk_features(strings[chunk], sizes[chunk])


@dataclass(frozen=True)
class PhraseKernel(GapWeightedKernel):
    """Word-level kernel over *windows*: the hashes of a word and the preceding words in its sentence, zero-padded.

    Only subsequences that end at the last word count, so each occurrence in a sentence belongs to exactly one window.
    """

    lengths: tuple[int, ...] = (2, 3)

    @property
    def width(self) -> int:
        """The number of words in a window."""
        return max(self.lengths) + self.max_gaps

    def windows(
        self, word_hashes: np.ndarray, sentence_ids: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the window ending at each index in ``ends``, with words outside its sentence set to 0."""
        positions = ends[:, None] + np.arange(1 - self.width, 1)
        in_sentence = (positions >= 0) & (
            sentence_ids.take(positions, mode="clip") == sentence_ids[ends][:, None]
        )
        return word_hashes.take(positions, mode="clip") * in_sentence

    def _features(self, strings: np.ndarray) -> Iterator[tuple[slice, SparseFeatures]]:
        last = self.width - 1
        patterns = [
            positions
            for length in self.lengths
            for positions in combinations(range(last), length - 1)
        ]
        for start in range(0, len(strings), _CHUNK_WINDOWS):
            windows = strings[start : start + _CHUNK_WINDOWS]
            parts = []
            for positions in patterns:
                if (gaps := last - positions[0] - len(positions)) <= self.max_gaps:
                    valid_rows = np.flatnonzero(windows[:, positions[0]])
                    hashes = windows[valid_rows, last]
                    for position in positions:
                        hashes = (
                            hashes * _HASH_MULTIPLIER + windows[valid_rows, position]
                        )
                    parts.append(
                        (
                            hashes >> 1,
                            valid_rows,
                            np.full(len(valid_rows), self.decay**gaps),
                        )
                    )
            yield slice(start, start + len(windows)), SparseFeatures(
                *map(np.concatenate, zip(*parts, strict=True))
            )


@dataclass(frozen=True)
class KernelSVM:
    """A fitted support vector machine."""

    kernel: GapWeightedKernel
    expansion: KernelExpansion
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: GapWeightedKernel,
        strings: Strings,
        labels: np.ndarray,
        landmarks: Strings,
        cost: float,
    ) -> KernelSVM:
        """Minimize the squared hinge loss by Newton's method, using a Nystroem approximation over the landmarks."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.column_stack(
            [kernel.matrix(strings, landmarks) @ whitening, np.ones(len(labels))]
        )
        is_support = np.ones(len(labels), bool)
        ridge = np.eye(features.shape[1]) / (2 * cost)
        for _ in range(_NEWTON_STEPS):
            support = features[is_support]
            weights = np.linalg.solve(
                support.T @ support + ridge,
                support.T @ (labels[is_support] - NO_MATCH_MARGIN),
            )
            was_support = is_support
            is_support = labels * (features @ weights + NO_MATCH_MARGIN) < 1
            if (was_support == is_support).all():
                break
        return cls(
            kernel,
            kernel.expansion(landmarks, whitening @ weights[:-1]),
            weights[-1] + NO_MATCH_MARGIN,
        )

    def margins(self, strings: Strings) -> np.ndarray:
        """Return the decision function value for each string. Positive values predict the positive class."""
        return self.kernel.apply(strings, self.expansion) + self.bias
