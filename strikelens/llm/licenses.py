"""License detection using MinHash LSH over sliding windows, verified by shingle containment.

Templates are split into passages short enough that any occurrence fits entirely in one window. If
a text meets the containment threshold for a template, it also meets it for at least one passage,
which gives a lower bound on the Jaccard similarity of that passage and its window. Each passage is
indexed with enough bands to collide at that lower bound with probability ``1 - miss_rate``. Every
passage of a long template is another chance to collide, so the bands are divided among them.

A collision gives the template's estimated start position, and only that excerpt is verified.
"""

import math
import random
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from strikelens.llm.columns import (
    bind_once,
    typed_literal,
    document_key,
    normalized_words,
    shingle_hashes,
    shingles,
    text_or_empty,
)
from strikelens.llm.containment import min_shared_shingles
from strikelens.llm.staging import (
    INDEX_BROADCAST_BYTES,
    broadcast_if_small,
    join_index,
    update_documents,
)
from strikelens.operators.ordering import top_n_per_group
from strikelens.operators.projection import with_struct_fields
from strikelens.workspace import materialize_parquet

_CELL_WORDS = 64
# Two-row bands produce fewer false positives. Use them if a passage needs at most this many.
_MAX_TWO_ROW_BANDS = 64
# A template's total band budget, as a multiple of the bands a single passage would need.
_BAND_RESERVE = 2
# A band has two permutations, each defined by a mask and two shifts. A mask of 0 means unused.
_BAND_FIELDS = {"mask1": "bigint", "near1": "int", "far1": "int"}
_BAND_FIELDS |= {"mask2": "bigint", "near2": "int", "far2": "int"}
_BANDS_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _BAND_FIELDS.items())}>>"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Matching and LSH settings for a license scan.

    A template matches an excerpt that contains at least ``threshold`` of its distinct shingles.
    Excerpts are 25% longer than the template and start at intervals of 1/8 of its length. Shingles
    are short because notices can be short: "All rights reserved" has three words. Windows start
    every ``stride`` shingles and are ``2 * stride`` shingles long.
    """

    shingle_words: int = 3
    threshold: float = 0.8
    miss_rate: float = 1e-4
    stride: int = 8
    broadcast_bytes: int = INDEX_BROADCAST_BYTES

    def least_similarity(self, passage_size: int) -> float:
        """Return the minimum Jaccard similarity of a matching passage and its enclosing window."""
        min_shared = math.ceil(self.threshold * passage_size - 1e-9)
        return min_shared / (2 * self.stride + passage_size - min_shared)

    def banding(self, passage_size: int) -> tuple[int, int]:
        """Return ``(rows, bands)`` with ``(1 - least_similarity ** rows) ** bands <= miss_rate``."""
        similarity = self.least_similarity(passage_size)
        one_row_bands, two_row_bands = (
            math.ceil(math.log(self.miss_rate) / math.log1p(-(similarity**rows)))
            for rows in (1, 2)
        )
        return (
            (2, two_row_bands)
            if two_row_bands <= _MAX_TWO_ROW_BANDS
            else (1, one_row_bands)
        )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, ``matches`` and ``best_license`` for each input row.

    ``templates`` has ``family``, ``license`` and ``text``; phrases in double braces are required
    for a match. Licenses resemble and reference each other, so a match is flagged ``outranked`` if
    it lies within one with more shared shingles, or as many and higher containment. ``licenses``
    lists the remaining matches, including ties, and ``best_license`` is the first of those with the
    most shared shingles. ``matches`` contains the best match for each template.

    Case and punctuation are ignored, and texts are never truncated. Null texts and texts without
    words get empty lists, as do all texts if there are no templates. Null and duplicate ids are
    preserved, templates are deduplicated, and empty input gives an empty result. A template shorter
    than one shingle matches only as a heading, at the very start of a text.
    """
    # One occurrence of a template matches several excerpts; only the best gives its true extent.
    excerpt_matches = _flag_outranked_matches(
        materialize_parquet(find_template_matches(docs, templates, config)), "template"
    )
    matches = _flag_outranked_matches(
        excerpt_matches.filter(~col("outranked")).drop("outranked")
    )
    sort_key = struct(
        "outranked", -col("shared"), -col("containment"), "license", "first_word"
    )
    match = struct("first_word", "family", "license", "containment", "outranked")
    per_document = (
        top_n_per_group(matches, ["doc", "template"], [sort_key], 1)
        .groupBy("doc")
        .agg(
            collect_set(when(~col("outranked"), col("license"))).alias("licenses"),
            collect_set(match).alias("matches"),
            F.min(sort_key)["license"].alias("best_license"),
        )
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        array_columns = {
            n: sort_array(coalesce(result[n], array())) for n in ("licenses", "matches")
        }
        return array_columns | {"best_license": result["best_license"]}

    return update_documents(
        docs.select("doc_id", "text"), per_document, build_output_columns
    ).drop("text")


def find_template_matches(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return one row per verified template match.

    Each row has the document key ``doc``, the ``template`` with its ``family`` and ``license``, the
    number of ``shared`` shingles, their ``containment`` and the ``first_word`` position.

    A match extends ``reach`` positions either side of its ``centre``, which is estimated from the
    median position of the shared shingles to be robust to spurious matches in an adjacent license.
    """
    prepared = materialize_parquet(_prepare_templates(templates, config))
    template_lookup = prepared.drop("hashes")
    excerpts = _extract_excerpts(
        docs, find_band_collisions(docs, prepared, config), config
    )
    positions = col("places")
    words = col("excerpt")
    has_phrases = bind_once(
        _join_with_padding(words),
        lambda text: forall("phrases", lambda p: text.contains(p)),
    )
    meets_threshold = F.size("common") >= min_shared_shingles(
        F.size("wanted"), config.threshold
    )
    first_word = greatest(
        col("begin") + get(positions, 0) - config.shingle_words + 1, lit(0)
    )
    excerpt_shingles = shingles(words, config.shingle_words)
    containment = F.size("common") / F.size("wanted")
    candidates = with_struct_fields(
        join_index(excerpts, template_lookup, ["template"], config.broadcast_bytes),
        struct(array_intersect("wanted", excerpt_shingles).alias("common")),
    )
    positions_struct = struct(
        _first_positions(col("common"), excerpt_shingles).alias("places")
    )
    return (
        with_struct_fields(
            candidates.filter(meets_threshold & has_phrases), positions_struct
        )
        .select(
            *"doc template family license".split(),
            F.size("common").alias("shared"),
            containment.alias("containment"),
            first_word.alias("first_word"),
            (
                col("begin")
                + _median_of_sorted(positions)
                + containment * col("median_to_centre")
            ).alias("centre"),
            (containment * col("length") / 2).alias("reach"),
        )
        .distinct()
    )


def find_band_collisions(
    docs: DataFrame, templates: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return the LSH band collisions between ``doc`` windows and ``template`` passages.

    ``length`` is the template's shingle count, and ``anchor`` is its start position assuming the
    passage begins at the start of the window. Windows and bands are exploded into rows, but within
    a single codegen stage that emits only the collisions.
    """
    index = materialize_parquet(_build_passage_bands(templates, config))
    # Safe to collect: the config limits this to a few hundred bands, regardless of the templates.
    bands = [row.asDict() for row in index.select(*_BAND_FIELDS).distinct().collect()]
    bands.sort(key=lambda band: band["mask2"] != 0)
    hashes = shingle_hashes(_padded_words(config), config.shingle_words)
    last_start = greatest(F.size("hashes") - config.stride - 1, lit(0))
    window_starts = explode(F.sequence(lit(0), last_start, lit(config.stride)))
    hash_columns = _members(F.size("hashes"), 2 * config.stride)
    band_keys = (
        docs.select(document_key().alias("doc"), hashes.alias("hashes"))
        .withColumn("start", window_starts)
        .withColumns(hash_columns)
        .select(
            "doc", "start", *hash_columns, inline(typed_literal(bands, _BANDS_SCHEMA))
        )
        .withColumns({name: _coalesce_zero(col(name)) for name in _BAND_FIELDS})
        .select("doc", "start", _band_key(hash_columns).alias("key"))
    )
    return join_index(
        band_keys, index.drop(*_BAND_FIELDS), ["key"], config.broadcast_bytes
    ).select(
        "doc", "template", "length", (col("start") - col("offset")).alias("anchor")
    )


def _padded_words(config: LicenseScanConfig) -> Column:
    """Return the words of ``text``, left-padded with empty strings so each word ends a shingle."""
    padding = array_repeat(lit(""), config.shingle_words - 1)
    return concat(padding, normalized_words(text_or_empty()))


def _join_with_padding(words: Column) -> Column:
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _prepare_templates(templates: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Return each distinct non-empty ``template`` with its ``wanted`` shingles and ``phrases``."""
    width = config.shingle_words
    template_words = normalized_words(text_or_empty())
    heading = F.slice(_padded_words(config), -width, width)
    words = when(F.size(template_words) < width, heading).otherwise(template_words)
    required_phrases = regexp_extract_all("text", lit(r"\{\{([^}]+)\}\}"))
    distinct_templates = (
        templates.select("family", "license", "text")
        .filter(F.size(template_words) > 0)
        .distinct()
    )
    distinct_shingles = array_distinct("shingles")
    length = F.size("shingles")
    return distinct_templates.withColumn("shingles", shingles(words, width)).select(
        xxhash64("family", "license", "text").alias("template"),
        "family",
        "license",
        transform(
            required_phrases,
            lambda phrase: _join_with_padding(normalized_words(phrase)),
        ).alias("phrases"),
        distinct_shingles.alias("wanted"),
        length.alias("length"),
        (
            (length - 1) / 2
            - _median_of_sorted(_first_positions(distinct_shingles, col("shingles")))
        ).alias("median_to_centre"),
        shingle_hashes(words, width).alias("hashes"),
    )


def _extract_excerpts(
    docs: DataFrame, collisions: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return each candidate ``excerpt`` for a ``template``, as the words starting at ``begin``."""
    step = ceil(col("length") / 8).cast("int")
    first_start, last_start = (
        (floor((col("anchor") + offset) / step) * step).cast("int")
        for offset in (-step, 2 * config.stride + step)
    )
    search_range = struct(
        "template",
        greatest(first_start, lit(0)).alias("first"),
        greatest(last_start, lit(0)).alias("last"),
        step.alias("step"),
        (col("length") + 2 * step + config.shingle_words - 1).alias("n_words"),
    )
    ranges_by_doc = materialize_parquet(
        collisions.groupBy("doc").agg(collect_set(search_range).alias("to_check"))
    )
    return (
        docs.select(document_key().alias("doc"), "text")
        .join(broadcast_if_small(ranges_by_doc, config.broadcast_bytes), "doc")
        .select("doc", "to_check", _padded_words(config).alias("words"))
        .select("doc", "words", inline("to_check"))
        .withColumn("begin", explode(F.sequence("first", "last", "step")))
        .withColumn("excerpt", F.slice("words", col("begin") + 1, "n_words"))
        .select("doc", "template", "begin", "excerpt")
    )


def _first_positions(targets: Column, sequence: Column) -> Column:
    """Return the first index in ``sequence`` of each of ``targets``, in ascending order.

    Every target must occur in ``sequence``. Sorting puts a negative marker for each target just
    before its first occurrence, which avoids a quadratic search.
    """

    def with_positions(
        values: Column, position_fn: Callable[[Column], Column]
    ) -> Column:
        return transform(
            values, lambda v, i: struct(v.alias("value"), position_fn(i).alias("at"))
        )

    def filter_after_markers(positions: Column) -> Column:
        return F.filter(positions, lambda _, i: get(positions, i - 1) < 0)

    merged = concat(
        with_positions(targets, lambda i: -1 - i), with_positions(sequence, lambda i: i)
    )
    return sort_array(bind_once(sort_array(merged)["at"], filter_after_markers))


def _median_of_sorted(sorted_values: Column) -> Column:
    return get(sorted_values, shiftright(F.size(sorted_values), 1))


def _flag_outranked_matches(matches: DataFrame, *partition_columns: str) -> DataFrame:
    """Flag matches whose center is covered by a better match with equal ``partition_columns``."""
    center = col("centre")
    radius = col("reach")
    score = struct("shared", "containment")
    center_cell, first_cell, last_cell = (
        floor((center + offset) / _CELL_WORDS) for offset in (0, -radius, radius)
    )
    scored_span = struct(center, radius, score.alias("merit"))

    def outranks(other: Column) -> Column:
        return (other["merit"] > score) & (
            F.abs(other["centre"] - center) <= other["reach"]
        )

    return (
        matches.withColumn("cell", explode(F.sequence(first_cell, last_cell)))
        .withColumn(
            "rivals",
            collect_set(scored_span).over(
                Window.partitionBy("doc", "cell", *partition_columns)
            ),
        )
        .filter(col("cell") == center_cell)
        .select(*matches.columns, exists("rivals", outranks).alias("outranked"))
    )


def _generate_bands(rows_per_band: int, band_count: int) -> list[dict[str, int]]:
    """Return the first ``band_count`` bands of a random sequence seeded by ``rows_per_band``."""
    rng = random.Random(rows_per_band)

    def draw_permutation(row: int) -> list[int]:
        params = [rng.randrange(-(2**63), 2**63) | 1, *rng.sample(range(1, 56), 2)]
        return params if row < rows_per_band else [0, 0, 0]

    return [
        dict(zip(_BAND_FIELDS, draw_permutation(0) + draw_permutation(1)))
        for _ in range(band_count)
    ]


def _build_passage_bands(templates: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Split templates into passages of nearly equal length and compute their band keys."""
    max_passage_size = config.stride + 1
    bands_by_size = [
        _generate_bands(*config.banding(size))
        for size in range(1, max_passage_size + 1)
    ]
    size = F.size("hashes")
    passage_count = ceil(F.size("hashes") / max_passage_size)
    start, stop = (
        floor((col("passage") + offset) * size / passage_count).cast("int")
        for offset in (0, 1)
    )
    hash_columns = _members(stop, max_passage_size)
    all_bands = typed_literal(bands_by_size, f"array<{_BANDS_SCHEMA}>")[
        F.size(array_distinct(array(*hash_columns))) - 1
    ]
    passage_bands = F.slice(
        all_bands,
        1,
        ceil(_BAND_RESERVE * F.size(all_bands) / passage_count).cast("int"),
    )
    return (
        templates.withColumn("passage", explode(F.sequence(lit(0), passage_count - 1)))
        .withColumn("start", start)
        .withColumns(hash_columns)
        .select(
            "template",
            start.alias("offset"),
            "length",
            *hash_columns,
            inline(passage_bands),
        )
        .select(
            "template",
            "offset",
            "length",
            *_BAND_FIELDS,
            _band_key(hash_columns).alias("key"),
        )
    )


def _members(stop: Column, width: int) -> dict[str, Column]:
    """Return ``width`` columns of hashes from ``start``, padded with the hash at ``stop - 1``."""
    positions = (least(col("start") + i, stop - 1) for i in range(width))
    return {
        f"member_{i}": _coalesce_zero(get("hashes", position))
        for i, position in enumerate(positions)
    }


def _band_key(hash_columns: Iterable[str]) -> Column:
    """Combine a band's one or two MinHash values into a single join key.

    Hashes are permuted with shifts and XOR because Spark would check every product for overflow.
    """

    def min_hash(row: int) -> Column:
        mask, *shifts = (col(f"{name}{row}") for name in ("mask", "near", "far"))

        def permute(name: str) -> Column:
            shifted1, shifted2 = (
                call_function("shiftleft", col(name), shift) for shift in shifts
            )
            return col(name).bitwiseXOR(shifted1).bitwiseXOR(shifted2).bitwiseXOR(mask)

        return when(mask == 0, 0).otherwise(least(*map(permute, hash_columns)))

    return min_hash(1).bitwiseXOR(min_hash(2))


def _coalesce_zero(value: Column) -> Column:
    """Make ``value`` non-nullable, avoiding codegen null checks and a second pass for the join."""
    return coalesce(value, lit(0))
