"""Fill-in-the-middle (FIM) transform: split a document in three and move the middle to the end.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022. All random
values derive from a hash of the seed and document id, so task retries and reruns are deterministic.
Python only computes the two split offsets; Spark slices and concatenates the text, with no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from strikelens.llm.boundary_sets import CHUNK_SIZE, BoundarySet
from strikelens.llm.columns import text_or_empty


def _is_space(code_points: np.ndarray) -> np.ndarray:
    return (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )


# For each split unit, a predicate for whether a text can be split between two code points.
UNIT_BOUNDARY_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "line": lambda before, after: before == ord("\n"),
    "word": lambda before, after: _is_space(before) & ~_is_space(after),
    "character": lambda before, after: np.ones(len(before), bool),
}
_SPLIT_FIELDS = ("n", "prefix_end", "middle_end")


@dataclass(frozen=True)
class InfillingConfig:
    """``percent`` of documents are transformed, and ``spm_percent`` of those put the suffix first.

    ``markers`` are the sentinels that precede the prefix, suffix and middle. They must not overlap
    each other or themselves; otherwise one could form by accident where two parts are concatenated,
    and the transform would not be invertible.
    """

    unit: str = "line"
    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in UNIT_BOUNDARY_RULES:
            raise ValueError(
                f"unit must be one of {', '.join(UNIT_BOUNDARY_RULES)}, not {self.unit}"
            )
        is_nested = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        suffixes = [
            marker[start:] for marker in self.markers for start in range(1, len(marker))
        ]
        if is_nested or any(
            marker.startswith(suffix)
            for marker, suffix in product(self.markers, suffixes)
        ):
            raise ValueError(f"The markers {self.markers} overlap")


def apply_fim_transform(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return ``doc_id``, unit count ``n``, ``form`` and ``output`` text for each row of ``docs``.

    Two split points are sampled from the n + 1 unit boundaries, and any part may be empty. The form
    is ``psm`` for prefix, suffix, middle, or ``spm`` for suffix, prefix, middle. ``prefix_chars``
    and ``middle_chars`` count code points. They are null for the ``plain`` form, which leaves a
    text unchanged because it is not sampled, is empty, or already contains a marker.

    A null text is treated as empty, and a null id is hashed as the empty string. Rows with the same
    id get the same random values, so duplicate rows stay identical. Texts are never truncated,
    other columns are ignored, and empty input gives an empty result.
    """
    first_rand, second_rand, rate_rand, order_rand = _seeded_random_ints(config.seed)
    text = col("text")
    form = col("form")
    split = col("cut")
    has_marker = greatest(*(text.contains(marker) for marker in config.markers))
    is_plain = (text == "") | has_marker | (rate_rand % 100 >= config.percent)
    order = when(order_rand % 100 < config.spm_percent, "spm").otherwise("psm")

    middle_chars = split["middle_end"] - split["prefix_end"]
    parts = (
        substr(text, lit(1), split["prefix_end"]),
        substr(text, split["middle_end"] + 1),
        substr(text, split["prefix_end"] + 1, middle_chars),
    )
    prefix, suffix, middle = map(concat, map(lit, config.markers), parts)
    output = (
        when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("cut", _cuts(text, first_rand, second_rand, config.unit))
        .withColumn("form", when(is_plain, "plain").otherwise(order))
        .select(
            "doc_id",
            split["n"].alias("n"),
            "form",
            when(form != "plain", split["prefix_end"]).alias("prefix_chars"),
            when(form != "plain", middle_chars).alias("middle_chars"),
            output.alias("output"),
        )
    )


def invert_fim_transform(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` of ``apply_fim_transform``."""

    def extract_part(marker: str) -> Column:
        after_marker = substring_index(output, marker, -1)
        return reduce(
            lambda acc, delimiter: substring_index(acc, delimiter, 1),
            config.markers,
            after_marker,
        )

    prefix, suffix, middle = map(extract_part, config.markers)
    return when(form == "plain", output).otherwise(concat(prefix, middle, suffix))


def boundaries(text: str, unit: str) -> BoundarySet:
    """Return the code point offsets at which ``text`` can be split, including its start and end."""

    def iter_chunk_masks() -> Iterator[np.ndarray]:
        padded = f"\0{text}\0"
        for start in range(0, len(text) + 1, CHUNK_SIZE):
            code_points = np.frombuffer(
                padded[start : start + CHUNK_SIZE + 1].encode("utf-32-le"), "<u4"
            )
            is_boundary = UNIT_BOUNDARY_RULES[unit](code_points[:-1], code_points[1:])
            is_boundary[0] |= start == 0
            is_boundary[-1] |= start + CHUNK_SIZE > len(text)
            yield is_boundary

    return BoundarySet(iter_chunk_masks())


def _seeded_random_ints(seed: int) -> list[Column]:
    """Derive four unsigned 32-bit integers from the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]


def _cuts(text: Column, first_rand: Column, second_rand: Column, unit: str) -> Column:
    def pick_split_points(doc_text: pa.Scalar, *rands: int) -> tuple[int, int, int]:
        offsets = boundaries(doc_text.as_py(), unit)
        low, high = sorted(rand % len(offsets) for rand in rands)
        return len(offsets) - 1, offsets.select(low), offsets.select(high)

    @arrow_udf(", ".join(f"{name} bigint" for name in _SPLIT_FIELDS))
    def split_points_udf(
        texts: pa.Array, first_rands: pa.Array, second_rands: pa.Array
    ) -> pa.Array:
        rows = map(
            pick_split_points, texts, first_rands.to_pylist(), second_rands.to_pylist()
        )
        return pa.array(list(rows), pa.struct(dict.fromkeys(_SPLIT_FIELDS, pa.int64())))

    return split_points_udf(text, first_rand, second_rand)
