"""Detect and redact PII using pattern-based candidate spans scored by boosted trees.

Spans that pass strict validation are always accepted. Broader patterns add overlapping candidates,
which are accepted if their calibrated probability meets a threshold. Candidate generation, scoring
and redaction form a single SQL expression, so documents are neither shuffled nor sent to Python.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from strikelens.llm.boosting import CalibratedTrees, fit_calibrated_trees
from strikelens.llm.columns import (
    bind_once,
    blocks,
    typed_literal,
    prefix_scan,
    text_or_empty,
)
from strikelens.llm.pii_candidates import (
    PII_KINDS,
    candidate_spans,
    find_strict_spans,
    span_features,
)

_DEFAULT_THRESHOLD = 0.5
_BLOCK_CHARS = 1024


def train_span_model(
    examples: DataFrame, tree_count: int = 20, depth: int = 6
) -> CalibratedTrees:
    """Train a PII span classifier from each ``text`` and its ground-truth ``spans``.

    A candidate is labeled positive if a ground-truth span has the same ``kind``, ``start`` and
    ``end``. A quarter of the texts is held out for calibration.
    """
    candidates = examples.select(
        "spans",
        pmod(xxhash64("text"), 4).alias("fold"),
        lit(1.0).alias("weight"),
        explode(bind_once(text_or_empty(), candidate_spans)).alias("span"),
    )
    span_key = _fields("kind", "start", "end")
    is_positive = exists("spans", lambda span: span_key(span) == span_key(col("span")))
    labeled = candidates.withColumns(
        {"features": span_features(col("span")), "label": is_positive.eqNullSafe(True)}
    )
    return fit_calibrated_trees(labeled, tree_count, depth)


def detect_pii(
    docs: DataFrame,
    model: CalibratedTrees,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the ``redacted`` text for each input row.

    Spans have ``kind``, ``start``, ``end`` and ``probability``, and are sorted by start, then by
    ``PII_KINDS`` order. ``thresholds`` overrides the default minimum probability of 0.5 per kind.
    Candidates contained in another span are dropped. Null texts are treated as empty and have no
    spans. Null and duplicate ids are preserved, empty input gives an empty result, and runtime is
    roughly linear in text length.
    """
    threshold_by_kind = typed_literal(
        dict.fromkeys(PII_KINDS, _DEFAULT_THRESHOLD) | dict(thresholds or {}),
        "map<string, double>",
    )
    text = col("text")
    strict_spans = transform(
        find_strict_spans(text), lambda span: _build_scored_span(span, lit(1.0), True)
    )
    scored_spans = transform(
        candidate_spans(text),
        lambda span: _build_scored_span(
            span, model.probability(span_features(span)), False
        ),
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["probability"] >= threshold_by_kind[span["kind"]],
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("spans", _drop_covered_spans(concat(strict_spans, accepted_spans)))
        .select("doc_id", "spans", redact(text, col("spans")).alias("redacted"))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace ``spans``, which must be sorted by start, with ``[KIND]``, merging any overlaps."""

    def build_redacted_text(text_blocks: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            first_block, last_block = (
                floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, stop)
            )
            joined_blocks = array_join(
                transform(
                    sequence(first_block, last_block), lambda n: get(text_blocks, n)
                ),
                "",
            )
            return substr(joined_blocks, start % _BLOCK_CHARS + 1, stop - start)

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        trailing_text = slice_text(element_at(running_max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), trailing_text)

    # Seeking to a code point is a linear scan, so slice from blocks rather than the whole text.
    redacted = bind_once(
        blocks(text, _BLOCK_CHARS),
        lambda text_blocks: bind_once(
            prefix_scan(spans["end"], greatest),
            lambda ends: build_redacted_text(text_blocks, ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _fields(*names: str) -> Callable[[Column], Column]:
    return lambda span: struct(*(span[name].alias(name) for name in names))


def _build_scored_span(span: Column, probability: Column, is_certain: bool) -> Column:
    """Build a span struct that sorts after every span containing it."""
    return struct(
        span["start"].alias("start"),
        (-span["end"]).alias("negative_end"),
        array_position(lit(PII_KINDS), span["kind"]).alias("precedence"),
        span["kind"].alias("kind"),
        span["end"].alias("end"),
        probability.alias("probability"),
        lit(is_certain).alias("is_certain"),
    )


def _drop_covered_spans(scored_spans: Column) -> Column:
    def filter_uncovered(spans: Column) -> Column:
        return bind_once(
            prefix_scan(spans["end"], greatest),
            lambda running_max_ends: F.filter(
                spans,
                lambda span, i: span["is_certain"]
                | (i == 0)
                | (span["end"] > running_max_ends[i - 1]),
            ),
        )

    remaining_spans = bind_once(sort_array(scored_spans), filter_uncovered)
    sorted_spans = sort_array(
        transform(
            remaining_spans,
            _fields("start", "precedence", "kind", "end", "probability"),
        )
    )
    return transform(sorted_spans, _fields("kind", "start", "end", "probability"))
