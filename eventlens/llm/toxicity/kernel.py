"""The subsequence string kernel of Lodhi et al., "Text Classification using String Kernels" (2002).

The similarity of two spans is based on their shared three-character subsequences. An occurrence's
weight is multiplied by the decay for each character it skips, so "idxiot" stays close to "idiot".
Spans are padded with start and end symbols, and the kernel is normalised so that k(x, x) = 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.ragged import Ragged, lengths_to_offsets

SUBSEQUENCE_LENGTH = 3

# The letters a to z each have their own symbol. Other characters are hashed by code point into 36
# buckets, which avoids collisions within the accented Latin, Greek or Cyrillic alphabet.
PLAIN_LETTERS = 26
SHARED_SYMBOLS = 36
START = 62
END = 63
SYMBOLS = 64
NUM_SUBSEQUENCES = SYMBOLS**SUBSEQUENCE_LENGTH

# Number of subsequence occurrences per batch, sized to fit in the CPU cache.
WORKING_SET_SIZE = 1 << 17


@cache
def _subsequence_positions_and_weights(
    length: int, decay: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and decay weight of every subsequence in a span of the given length."""
    positions = np.array(list(combinations(range(length), SUBSEQUENCE_LENGTH)))
    gaps = positions[:, -1] - positions[:, 0] - (SUBSEQUENCE_LENGTH - 1)
    return positions.T, (decay**gaps).astype(np.float32)


def _encode_spans(spans: pa.Array) -> Ragged:
    text = Ragged.from_binary(spans).values.tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
    is_ascii_lower = (code_points >= ord("a")) & (code_points <= ord("z"))
    symbols = np.where(
        is_ascii_lower,
        code_points - ord("a"),
        PLAIN_LETTERS + code_points % SHARED_SYMBOLS,
    )
    return Ragged(symbols, lengths_to_offsets(pc.utf8_length(spans).to_numpy()))


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalised subsequence kernel for short, non-empty strings."""

    decay: float

    def _norms(self, symbols: np.ndarray) -> np.ndarray:
        """Return each span's unnormalised sqrt(k(x, x)), using the standard dynamic program."""
        length = len(symbols)
        gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
        decay_matrix = np.where(gaps >= 0, self.decay ** np.abs(gaps), 0).astype(
            np.float32
        )
        suffix_kernel = matches = (symbols[:, None] == symbols[None, :]).astype(
            np.float32
        )
        for _ in range(SUBSEQUENCE_LENGTH - 1):
            suffix_kernel = matches * (
                decay_matrix @ np.tensordot(decay_matrix, suffix_kernel, 1)
            )
        return np.sqrt(suffix_kernel.sum(axis=(0, 1)))

    def _features(self, spans: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, subsequence keys, weights and norms per batch of equal-length spans."""
        encoded = _encode_spans(spans)
        lengths = encoded.lengths
        for length in np.unique(lengths).tolist():
            positions, weights = _subsequence_positions_and_weights(
                length + 2, self.decay
            )
            bucket_rows = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                bucket_rows, -(-len(bucket_rows) * len(weights) // WORKING_SET_SIZE)
            ):
                unpadded = encoded.values[
                    encoded.offsets[rows] + np.arange(length)[:, None]
                ]
                symbols = np.pad(
                    unpadded, ((1, 1), (0, 0)), constant_values=(START, END)
                )
                keys = symbols[positions[0]]
                for position in positions[1:]:
                    keys = keys * SYMBOLS + symbols[position]
                yield rows, keys, weights, self._norms(symbols)

    def combine(self, spans: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the spans' feature vectors as a lookup table by subsequence."""
        table = np.zeros(NUM_SUBSEQUENCES)
        for rows, keys, weights, norms in self._features(spans):
            np.add.at(table, keys, np.outer(weights, coefficients[rows] / norms))
        return table

    def apply(self, spans: pa.Array, table: np.ndarray) -> np.ndarray:
        """Return each span's weighted sum of kernel values against the spans combined in `table`."""
        sums = np.empty(len(spans))
        for rows, keys, weights, norms in self._features(spans):
            sums[rows] = weights @ table.take(keys) / norms
        return sums

    def matrix(self, spans: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per span and one column per landmark."""
        landmark_keys = np.flatnonzero(self.combine(landmarks, np.ones(len(landmarks))))
        key_to_index = np.full(NUM_SUBSEQUENCES, len(landmark_keys))
        key_to_index[landmark_keys] = np.arange(len(landmark_keys))
        landmark_vectors = np.zeros(
            (len(landmark_keys) + 1, len(landmarks)), np.float32
        )
        for rows, keys, weights, norms in self._features(landmarks):
            np.add.at(
                landmark_vectors,
                (key_to_index[keys], rows),
                np.outer(weights, 1 / norms),
            )

        result = np.empty((len(spans), len(landmarks)))
        for rows, keys, weights, norms in self._features(spans):
            for row, feature_indices, norm in zip(rows, key_to_index[keys.T], norms):
                result[row] = weights @ landmark_vectors[feature_indices] / norm
        return result
