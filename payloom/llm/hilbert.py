"""Map documents onto a Hilbert curve so that similar documents tend to get nearby keys."""

import numpy as np

from payloom.arrays import RaggedArray, mix64

_KEY_BITS = 60


def compute_hilbert_keys(terms: RaggedArray, dimensions: int) -> np.ndarray:
    """Return the Hilbert key for each row of term ids.

    Each row is an L2-normalized vector of the square roots of its term counts. A random projection,
    with a hash-derived sign per term and dimension, gives approximately normal coordinates. The
    logistic function then spreads them approximately uniformly over the grid.
    """
    unique_terms, counts = terms.with_values(terms.values.astype(np.uint32)).counted()
    weights = np.sqrt(counts, dtype=np.float32)
    hashes = mix64(unique_terms.values).view(np.int8).reshape(-1, 8)
    projected = [
        unique_terms.with_values(np.copysign(weights, hashes[:, axis])).sums(np.float64)
        for axis in range(dimensions)
    ]
    normalized = np.array(projected) / np.sqrt(np.maximum(terms.lengths, 1))
    bits = min(_KEY_BITS // dimensions, 30)
    uniform = (1 + np.tanh(0.851 * normalized)) / 2
    return hilbert_index((uniform * (2**bits - 1)).astype(np.int64), bits)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return each point's Hilbert index by Skilling's method. The input has one row per axis."""
    axes = coordinates.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)

    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis >> bit ^ index) & 1
    return index
