"""Tokenize and dictionary-encode texts within a task, so each distinct word is processed once."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Splitting needs about ten times the text's size in memory, so it runs in small chunks.
_BYTES_PER_SPLIT = 2 * 2**20


def by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each about ``max_bytes`` or one oversized text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    trimmed = pc.utf8_trim_whitespace(texts)
    return pc.utf8_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts: ``codes`` index into ``distinct``.

    The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``, in their original order.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        tokenize: Callable[[pa.Array], pa.ListArray] = _split_on_whitespace,
    ) -> "Words":
        """Tokenize and encode one or more texts, splitting on whitespace by default."""
        dictionaries, codes, counts = [], [], [[0]]
        for chunk in by_size(texts, _BYTES_PER_SPLIT):
            word_lists = tokenize(texts[chunk])
            encoded = word_lists.flatten().dictionary_encode()
            codes.append(encoded.indices.to_numpy() + sum(map(len, dictionaries)))
            counts.append(np.diff(word_lists.offsets))
            dictionaries.append(encoded.dictionary)
        words = cls(
            pa.concat_arrays(dictionaries),
            np.concatenate(codes),
            np.concatenate(counts).cumsum(),
        )
        return words.respelt(words.distinct)

    def respelt(self, replacements: pa.Array) -> "Words":
        """Map each distinct word to its replacement and deduplicate the resulting dictionary."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, given per distinct word, over the words of each text."""
        has_words = np.diff(self.bounds) > 0
        totals = np.zeros(len(has_words))
        values = word_values.take(self.codes)
        totals[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=float
        )
        return totals
