"""Binary quantization of randomly rotated vectors, and distance estimates with error bounds.

Uses the estimator from Gao and Long, "RaBitQ", 2024. Each vector is stored as the sign bits of its
rotated residual from a centroid, the residual's norm, and the cosine similarity between the sign
vector and the rotated residual.
"""

from dataclasses import dataclass

import numpy as np

# Queries are quantized to this many bits per coordinate, which adds under 2% to the error.
_QUERY_BITS = 4


def random_rotation(dimensions: int, least_bits: int, seed: int) -> np.ndarray:
    """Return a random distance-preserving matrix with orthonormal rows.

    The output dimension is padded to a multiple of 64 so that codes fill whole 64-bit words.
    """
    num_bits = -(-max(dimensions, least_bits) // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(num_bits, dimensions)))
    return (q * np.sign(np.diag(r))).T


def _normalize_and_rotate(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return rotated unit vectors and original norms. Zero vectors map to the normalized all-ones vector."""
    norms = np.linalg.norm(residuals, axis=1, keepdims=True)
    fallback = np.full((len(residuals), rotation.shape[1]), rotation.shape[1] ** -0.5)
    return (
        np.divide(residuals @ rotation, norms, out=fallback, where=norms > 0),
        norms[:, 0],
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


@dataclass(frozen=True)
class BitCodes:
    """Binary codes for a block of vectors. ``words`` has shape (num_bits / 64, num_vectors)."""

    centre: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    cosines: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, rotation: np.ndarray) -> "BitCodes":
        """Encode vectors relative to their centroid."""
        centroid = vectors.mean(0)
        unit_vectors, norms = _normalize_and_rotate(vectors - centroid, rotation)
        cosines = np.minimum(
            np.abs(unit_vectors).sum(1) / np.sqrt(rotation.shape[1]), 1
        )
        return cls(centroid, _pack_bits(unit_vectors > 0).T.copy(), norms, cosines)

    def squared_distances(
        self, queries: np.ndarray, rotation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated squared distances and bounds on their standard deviation.

        Both arrays have shape (num_queries, num_vectors).
        """
        num_bits = rotation.shape[1]
        unit_vectors, query_norms = _normalize_and_rotate(
            queries - self.centre, rotation
        )
        min_value = unit_vectors.min(1, keepdims=True)
        step = np.maximum(np.ptp(unit_vectors, axis=1, keepdims=True), 1e-12) / (
            2**_QUERY_BITS - 1
        )
        quantized = np.rint((unit_vectors - min_value) / step).astype(np.uint8)

        masked_sums = np.zeros((len(queries), len(self.lengths)), np.uint32)
        for bit_plane in reversed(range(_QUERY_BITS)):
            masked_sums <<= 1
            for query_word, code_word in zip(
                _pack_bits(quantized >> bit_plane & 1).T, self.words
            ):
                masked_sums += np.bitwise_count(query_word[:, None] & code_word)
        signed_sums = 2.0 * masked_sums - quantized.sum(1, keepdims=True)
        code_sums = 2.0 * np.bitwise_count(self.words).sum(0) - num_bits
        inner_products = (step * signed_sums + min_value * code_sums) / (
            np.sqrt(num_bits) * self.cosines
        )

        variance = (1 - self.cosines**2) / (num_bits - 1) + step**2 / 12
        scale = 2 * np.outer(query_norms, self.lengths)
        estimates = query_norms[:, None] ** 2 + self.lengths**2 - scale * inner_products
        return estimates, scale * np.sqrt(variance) / self.cosines
