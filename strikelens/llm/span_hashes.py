"""Vectorized XXH64 over many short spans of one buffer, avoiding per-span call overhead."""

import numpy as np
from xxhash import xxh64_intdigest

# The five XXH64 primes, and the input length at which it switches to stripe processing.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def hash_spans(
    data: bytes, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 of each ``data[start:stop]``, batching short spans by length."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = np.minimum(stops - starts, _STRIPE_BYTES).astype(np.uint8)
    bucket_bounds = np.bincount(sizes, minlength=_STRIPE_BYTES).cumsum()[:_STRIPE_BYTES]
    *size_buckets, long_indices = np.split(sizes.argsort(kind="stable"), bucket_bounds)
    hashes = np.empty(len(starts), np.uint64)
    for size, indices in enumerate(size_buckets):
        if len(indices):
            hashes[indices] = _hash_short(uint64_view, starts[indices], size, seed)
    long_spans = zip(starts[long_indices].tolist(), stops[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxh64_intdigest(data[start:stop], seed) for start, stop in long_spans),
        np.uint64,
    )
    return hashes


def _hash_short(
    uint64_view: np.ndarray, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + _P5 + size) % 2**64, np.uint64)
    for offset in range(0, size - 7, 8):
        lane = _rotate_left(uint64_view[starts + offset] * _P2, 31) * _P1
        state = _rotate_left(state ^ lane, 27) * _P1 + _P4
    tail = uint64_view[starts + size // 8 * 8]
    if size % 8 >= 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail = tail >> 32
    for _ in range(size % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail = tail >> 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
