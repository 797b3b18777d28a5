"""Byte-level BPE tokenizers, loaded from a ``tokenizers`` file or a ``tiktoken`` rank file.

Both first split a text into pre-tokens using a pattern with no lookbehind and at most two
characters of lookahead, and no token spans two pre-tokens. This is what makes splicing exact.
"""

import base64
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from strikelens.llm.word_batches import Words, by_size

# Byte-level BPE pre-tokens: contractions, letters, digits, other symbols and whitespace.
_PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PATTERN_LOOKAHEAD = 2
# A space after a non-whitespace character always starts a pre-token.
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
# Characters whose class (letter, digit, space) is the same across regex engines and Unicode versions.
_LATIN_1 = re.compile(r"[\n -~¡-ÿ]*")
# Most words are a plain run of letters, which is a single pre-token.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Texts are split next to these characters, so special tokens must not contain them.
_SPLIT_CHARS = frozenset(" \n.,")
# The vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]
_TEXT_BATCH_BYTES = 16 * 2**20


class Encoder(Protocol):
    """A tokenizer whose pre-tokens depend on at most ``lookahead`` characters after them."""

    lookahead: int

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""

    def count_each(self, pre_tokens: Iterable[str]) -> Iterator[int]:
        """Return the token count of each input, which must be a single pre-token."""

    def boundaries(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return pre-token start offsets plus the end offset, and the token count before each."""


def load_encoder(path: str | Path) -> Callable[[], Encoder]:
    """Read a tokenizer file eagerly and return a factory that builds the encoder on any worker."""
    path = Path(path)
    if path.suffix == ".tiktoken":
        return partial(_TiktokenEncoder, path.read_text("ascii"))
    if path.suffix == ".json" and _supports_splicing(
        json.loads(content := path.read_text("utf-8"))
    ):
        return partial(_HuggingFaceEncoder, content)
    raise ValueError(
        f"{path.name} is not a plain byte-level BPE, so splices can't be proven."
    )


def count_texts(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    """Return the token count of each text, encoding each distinct word only once per batch."""
    counts = np.zeros(len(texts), np.int64)
    for text_slice in by_size(texts, _TEXT_BATCH_BYTES):
        words = Words.of(texts[text_slice], _split_into_words)
        tokens_per_word = np.empty(len(words.distinct))
        for word_slice in by_size(words.distinct, 2**20):
            tokens_per_word[word_slice] = _count_tokens_per_word(
                encoder, words.distinct[word_slice]
            )
        counts[text_slice] = words.total(tokens_per_word)
    return counts


def _count_tokens_per_word(encoder: Encoder, words: pa.Array) -> np.ndarray:
    """Count tokens per word. Plain words skip pre-tokenization, which costs more than encoding."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(False)
    word_strings = words.to_numpy(False)
    counts = np.empty(len(words))
    counts[is_plain] = np.fromiter(encoder.count_each(word_strings[is_plain]), float)
    counts[~is_plain] = np.fromiter(map(encoder.count, word_strings[~is_plain]), float)
    return counts


def _split_into_words(texts: pa.Array) -> pa.LargeListArray:
    """Split the texts at positions that leave their pre-tokenization unchanged."""
    _, offsets, content = pa.concat_arrays([texts.cast(pa.large_string())]).buffers()
    text_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    is_split = _safe_split_mask(np.frombuffer(content, np.uint8, text_offsets[-1]))
    is_split[text_offsets] = True
    word_offsets = np.flatnonzero(is_split)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), content
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return whether UTF-8 ``data`` can be safely split before each byte and at its end.

    A split is safe before a space or newline that follows non-whitespace, between such a newline
    and a letter, and between a letter and a period or comma. Non-ASCII whitespace is a two-byte
    sequence starting with C2, or a three-byte sequence starting with E1, E2 or E3.
    """
    padded = np.append(data, np.zeros(3, np.uint8))
    is_split = (padded == ord(" ")) | (padded == ord("\n"))
    is_split[1:] &= padded[:-1] > ord(" ")
    is_split[2:] &= padded[:-2] != 0xC2
    is_split[3:] &= (padded[:-3] < 0xE1) | (padded[:-3] > 0xE3)

    def is_letter(ascii_pos: np.ndarray, latin1_pos: np.ndarray) -> np.ndarray:
        """Check for an ASCII letter at ``ascii_pos`` or a two-byte Latin-1 one at ``latin1_pos``."""
        lower = padded[ascii_pos] | 0x20
        second_byte = padded[latin1_pos + 1] | 0x20
        is_ascii = (lower >= ord("a")) & (lower <= ord("z"))
        return is_ascii | (padded[latin1_pos] == 0xC3) & (
            second_byte != "÷".encode()[1]
        )

    line_starts = np.flatnonzero(is_split & (padded == ord("\n"))) + 1
    punct_offsets = np.flatnonzero((padded == ord(".")) | (padded == ord(",")))
    is_split[line_starts[is_letter(line_starts, line_starts)]] = True
    is_split[punct_offsets[is_letter(punct_offsets - 1, punct_offsets - 2)]] = True
    return is_split[: len(data) + 1]


def find_head_tail_boundaries(
    encoder: Encoder, texts: list[str], head_end: int, tail_start: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's ``boundaries``, at least up to ``head_end`` and from ``tail_start`` on.

    Offsets are much more expensive than counts, so the tokens in between are only counted.
    """

    def find_middle_slice(text: str) -> slice:
        first = _SPACE_AFTER_WORD.search(text, head_end, tail_start)
        last = first and _SPACE_AFTER_WORD.match(
            text, text.rfind(" ", head_end, tail_start)
        )
        return slice(first.start(), last.start()) if last else slice(0, 0)

    middle_slices = list(map(find_middle_slice, texts))
    middle_texts = pa.array(
        [text[middle] for text, middle in zip(texts, middle_slices)], pa.large_string()
    )
    for text, middle, middle_count in zip(
        texts, middle_slices, count_texts(encoder, middle_texts)
    ):
        head_offsets, head_counts = encoder.boundaries(text[: middle.start])
        tail_offsets, tail_counts = encoder.boundaries(text[middle.stop :])
        offsets, unique_indices = np.unique(
            np.append(head_offsets, tail_offsets + middle.stop), True
        )
        yield offsets, np.append(
            head_counts, tail_counts + head_counts[-1] + middle_count
        )[unique_indices]


def _supports_splicing(tokenizer_config: dict) -> bool:
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not tokenizer_config["model"].get("dropout")
        and all(map(_is_word_local_token, tokenizer_config["added_tokens"]))
    )


def _is_word_local_token(added_token: dict) -> bool:
    is_context_dependent = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return not is_context_dependent and _SPLIT_CHARS.isdisjoint(added_token["content"])


def _pre_tokenize(text: str) -> list[str]:
    return (
        [text] if text.removeprefix(" ").isalpha() else _PRE_TOKEN_PATTERN.findall(text)
    )


class _HuggingFaceEncoder:
    """Encoder for a ``tokenizers`` file. A special token's string counts as a single token."""

    def __init__(self, content: str):
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._find_added = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        ).search
        self.lookahead = _PATTERN_LOOKAHEAD + max(map(len, added_tokens), default=0)

    def count(self, text: str) -> int:
        if self._find_added(text) or not _LATIN_1.fullmatch(text):
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        # Plain text bypasses the library's pre-tokenizer, which is much slower than its model.
        count = 0
        for pre_token in _pre_tokenize(text):
            byte_level_text = (
                pre_token.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            count += len(self._tokenize(byte_level_text))
        return count

    def count_each(self, pre_tokens: Iterable[str]) -> Iterator[int]:
        return map(self.count, pre_tokens)

    def boundaries(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        start_indices = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()
        spans = encoding.offsets
        offsets = [*(spans[index][0] for index in start_indices), len(text)]
        return np.array(offsets), np.array([*start_indices, len(encoding)])


class _TiktokenEncoder:
    """Encoder for a ``tiktoken`` rank file. Several times faster, but has no special tokens."""

    lookahead = _PATTERN_LOOKAHEAD

    def __init__(self, content: str):
        lines = map(str.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        # Pre-tokenize in this module, as tiktoken's own regex overflows on very long whitespace.
        self._encode = tiktoken.Encoding(
            "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count(self, text: str) -> int:
        return sum(self.count_each(_pre_tokenize(text)))

    def count_each(self, pre_tokens: Iterable[str]) -> Iterator[int]:
        return map(len, map(self._encode, pre_tokens))

    def boundaries(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        sizes = [
            (len(pre_token), len(self._encode(pre_token)))
            for pre_token in ["", *_pre_tokenize(text)]
        ]
        return tuple(np.cumsum(sizes, 0).T)
