"""A compressed set of offsets that selects its k-th member without enumerating the others.

As in Lemire et al., "Consistently faster and smaller compressed bitmaps with Roaring", 2016, each
chunk of 65,536 offsets is stored in the smallest of three container types: arrays suit line
breaks, bitmaps suit word boundaries, and runs suit character boundaries or many blank lines.
"""

from bisect import bisect_right
from collections.abc import Iterable

import numpy as np

CHUNK_SIZE = 2**16


class ArrayContainer:
    """Stores members as a sorted array of 16-bit integers."""

    def __init__(self, flags: np.ndarray):
        self._members = np.flatnonzero(flags).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member at the zero-based ``rank``."""
        return int(self._members[rank])


class BitmapContainer:
    """Stores one bit per offset in the chunk."""

    def __init__(self, flags: np.ndarray):
        padded_flags = np.pad(flags, (0, CHUNK_SIZE - len(flags)))
        self._words = np.packbits(padded_flags, bitorder="little").view("<u8")

    def select(self, rank: int) -> int:
        """Return the member at the zero-based ``rank``."""
        word_idx, rank = _locate_rank(np.bitwise_count(self._words), rank)
        word = int(self._words[word_idx])
        for _ in range(rank):
            word &= word - 1
        return 64 * word_idx + (word & -word).bit_length() - 1


class RunContainer:
    """Run-length encodes members as the first and last offset of each consecutive run."""

    def __init__(self, flags: np.ndarray):
        run_bounds = np.flatnonzero(np.diff(flags, prepend=False, append=False))
        self._firsts = run_bounds[::2].astype(np.uint16)
        self._lasts = (run_bounds[1::2] - 1).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member at the zero-based ``rank``."""
        run_idx, rank = _locate_rank(
            (self._lasts - self._firsts).astype(np.int64) + 1, rank
        )
        return int(self._firsts[run_idx]) + rank


class BoundarySet:
    """A Roaring-style bitmap built from one flag array per chunk. Empty chunks are not stored."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        self.containers = []
        self._starts = []
        self._cumulative = [0]
        for chunk_idx, flags in enumerate(chunks):
            if cardinality := int(np.count_nonzero(flags)):
                num_runs = int(flags[0]) + np.count_nonzero(flags[1:] > flags[:-1])
                byte_sizes = {
                    ArrayContainer: 2 * cardinality,
                    BitmapContainer: CHUNK_SIZE // 8,
                    RunContainer: 4 * num_runs,
                }
                self.containers.append(min(byte_sizes, key=byte_sizes.get)(flags))
                self._starts.append(chunk_idx * CHUNK_SIZE)
                self._cumulative.append(len(self) + cardinality)

    def __len__(self) -> int:
        return self._cumulative[-1]

    def select(self, rank: int) -> int:
        """Return the offset at the zero-based ``rank``, using binary search to find its container."""
        if not 0 <= rank < len(self):
            raise IndexError(f"There is no rank {rank} among {len(self)} offsets")
        idx = bisect_right(self._cumulative, rank) - 1
        return self._starts[idx] + self.containers[idx].select(
            rank - self._cumulative[idx]
        )


def _locate_rank(group_sizes: np.ndarray, rank: int) -> tuple[int, int]:
    """Return the index of the group that contains ``rank``, and the rank within that group."""
    cumulative_sizes = np.cumsum(group_sizes, dtype=np.int64)
    idx = int(np.searchsorted(cumulative_sizes, rank, side="right"))
    return idx, rank - int(cumulative_sizes[idx]) + int(group_sizes[idx])
