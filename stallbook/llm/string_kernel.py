"""The gap-weighted subsequence kernel on short strings (Lodhi et al., 2002), with Nyström landmarks.

Similarity is based on shared three-character subsequences (triples). Each skipped character multiplies the weight of
an occurrence by the decay factor, so "stuupid" and "st-upid" stay close to "stupid". Strings are padded with start
and end markers. The kernel is normalised so that a string's similarity to itself is 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_START, _END = "\x02", "\x03"
_MAX_BATCH_CELLS = 1 << 17

# Lookup tables cover every triple of landmark characters. Above this alphabet size, rare characters share codes.
_MAX_ALPHABET = 127


class Landmarks:
    """Evaluates the kernel against a small set of landmark strings that span a classifier's feature space."""

    def __init__(self, strings: Sequence[str], decay: float):
        self._decay = decay
        code_points, counts = np.unique(
            _code_points([_START, _END, *strings]), return_counts=True
        )
        # Code 0 is reserved for characters that appear in no landmark and therefore never match.
        self._codes = np.zeros(code_points.max() + 2, np.int32)
        self._codes[code_points[np.argsort(-counts, kind="stable")]] = (
            1 + np.arange(len(code_points)) % _MAX_ALPHABET
        )

        batches = list(_iter_subsequences(strings, self._codes, decay))
        self._triples = np.unique(
            np.concatenate([triples.ravel() for _, triples, _, _ in batches])
        )
        self._row_of = np.full(
            (self._codes.max() + 1) ** 3, len(self._triples), np.int32
        )
        self._row_of[self._triples] = np.arange(len(self._triples))
        self._weights = np.zeros((len(self._triples) + 1, len(strings)), np.float32)
        for indices, triples, gap_weights, norms in batches:
            np.add.at(
                self._weights,
                (self._row_of[triples], indices),
                gap_weights[:, None] / norms,
            )

        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(strings).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        self._whitening = (
            eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
        ).astype(np.float32)

    def kernel(self, strings: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per string and one column per landmark."""
        values = np.empty((len(strings), self._weights.shape[1]), np.float32)
        for indices, triples, gap_weights, norms in _iter_subsequences(
            strings, self._codes, self._decay
        ):
            for index, rows, norm in zip(indices, self._row_of[triples.T], norms):
                values[index] = gap_weights @ self._weights[rows] / norm
        return values

    def features(self, strings: Sequence[str]) -> np.ndarray:
        """Return Nyström features, whose inner products approximate the kernel and are exact for landmarks."""
        return self.kernel(strings) @ self._whitening

    def function(self, coefficients: np.ndarray, intercept: float) -> KernelFunction:
        """Precompute `features(strings) @ coefficients + intercept` so its cost is independent of landmark count."""
        table = np.zeros(len(self._row_of), np.float32)
        table[self._triples] = self._weights[:-1] @ (
            self._whitening @ coefficients.astype(np.float32)
        )
        return KernelFunction(self._codes, self._decay, table, intercept)


@dataclass(frozen=True)
class KernelFunction:
    """A weighted sum of landmark kernels, stored as a lookup table with one weight per character triple."""

    codes: np.ndarray
    decay: float
    table: np.ndarray
    offset: float

    def __call__(self, strings: Sequence[str]) -> np.ndarray:
        values = np.empty(len(strings))
        for indices, triples, gap_weights, norms in _iter_subsequences(
            strings, self.codes, self.decay
        ):
            values[indices] = gap_weights @ self.table.take(triples) / norms
        return values + self.offset


def _iter_subsequences(
    strings: Sequence[str], codes: np.ndarray, decay: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield indices, triples (one column per string), gap weights and norms for batches of equal-length strings."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
    starts = np.cumsum(lengths) - lengths
    code_points = _code_points([_START, (_END + _START).join(strings), _END])
    alphabet_size = codes.max() + 1
    for length in np.unique(lengths):
        first, middle, last = np.array(list(combinations(range(length), 3))).T
        gap_weights = (decay ** (last - first - 2)).astype(np.float32)
        indices = np.flatnonzero(lengths == length)
        for batch_indices in np.array_split(
            indices, 1 + len(indices) * len(gap_weights) // _MAX_BATCH_CELLS
        ):
            characters = code_points[starts[batch_indices] + np.arange(length)[:, None]]
            encoded = codes.take(characters, mode="clip")
            triples = (
                (encoded * alphabet_size**2)[first]
                + (encoded * alphabet_size)[middle]
                + encoded[last]
            )
            yield batch_indices, triples, gap_weights, np.sqrt(
                _self_kernel(characters, decay)
            )


def _self_kernel(characters: np.ndarray, decay: float) -> np.ndarray:
    """Compute K(s, s) per column by summing matches, each weighted by the decayed matches before and after it."""
    length, num_strings = characters.shape
    matches = (characters[:, None] == characters).astype(np.float32)
    distance = np.subtract.outer(np.arange(length), np.arange(length))
    decays = np.where(distance > 0, decay ** (distance - 1.0), 0).astype(np.float32)
    before, after = (
        weights @ (weights @ matches).reshape(length, -1)
        for weights in (decays, decays.T.copy())
    )
    return (
        (matches.reshape(length, -1) * before * after)
        .reshape(length**2, num_strings)
        .sum(axis=0)
    )


def _code_points(strings: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(strings).encode("utf-32-le"), np.int32)
