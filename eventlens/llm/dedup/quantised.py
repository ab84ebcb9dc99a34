"""Int8 quantisation of unit vectors, with error bounds on cosine similarity.

A unit vector u is stored as u' = scale * code, along with its error norm e = ||u - u'||. Since
<u, v> - <u', v'> = <u - u', v> + <u', v - v'> and ||u'|| <= 1 + e, the Cauchy-Schwarz inequality
puts the cosine within e_u + e_v + e_u * e_v of the quantised dot product <u', v'>.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_CODE = 127

# Added to every error norm; far larger than the total floating-point error in the bounds.
ROUNDING_TOLERANCE = 1e-6

# Up to this many dimensions, dot products of codes are exact in float32.
MAX_EXACT_FLOAT32_DIMS = 2**24 // MAX_CODE**2

MAX_PRODUCTS_PER_BATCH = 1 << 19


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Convert the vectors to float64 and scale them by powers of two so squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1)


def exact_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise cosine similarity of two matrices in double precision."""
    left, right = _rescale(left), _rescale(right)
    return _row_dot_products(left, right) / np.sqrt(
        _row_dot_products(left, left) * _row_dot_products(right, right)
    )


class Tile(NamedTuple):
    """A block of quantised vectors: their int8 codes, scales and error norms."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Tile":
        """Normalise and quantise the vectors, which must be finite and non-zero."""
        unit_vectors = _rescale(vectors)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(unit_vectors - scales[:, None] * codes, axis=1)
            + ROUNDING_TOLERANCE
        )
        return cls(codes, scales, errors)

    def take(self, rows: np.ndarray) -> "Tile":
        """Return a tile containing only the selected rows."""
        return Tile(self.codes[rows], self.scales[rows], self.errors[rows])


def iter_candidate_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of pairs whose cosine similarity may reach the threshold.

    Each batch holds the left row indices, the right row indices and a mask of the pairs guaranteed
    to reach it. Comparing a tile with itself yields each pair of distinct rows once.
    """
    # NumPy only has fast matrix multiplication for floats, so the integer codes are cast to float.
    dtype = np.float32 if left.codes.shape[1] <= MAX_EXACT_FLOAT32_DIMS else np.float64
    right_codes_t = right.codes.astype(dtype).T
    right_scales = right.scales.astype(dtype)
    max_error_bounds = left.errors + right.errors.max() * (1 + left.errors)
    row_thresholds = ((threshold - max_error_bounds) / left.scales).astype(dtype)

    batch_size = max(1, MAX_PRODUCTS_PER_BATCH // len(right.codes))
    for start in range(0, len(left.codes), batch_size):
        products = left.codes[start : start + batch_size].astype(dtype) @ right_codes_t
        products *= right_scales
        flat_idx = np.flatnonzero(
            products >= row_thresholds[start : start + batch_size, None]
        )
        left_idx, right_idx = np.divmod(
            flat_idx + start * len(right.codes), len(right.codes)
        )
        margin = products.ravel()[flat_idx] * left.scales[left_idx] - threshold
        error_bound = left.errors[left_idx] + right.errors[right_idx] * (
            1 + left.errors[left_idx]
        )
        is_candidate = (margin >= -error_bound) & (
            left is not right or left_idx < right_idx
        )
        yield left_idx[is_candidate], right_idx[is_candidate], (margin >= error_bound)[
            is_candidate
        ]
