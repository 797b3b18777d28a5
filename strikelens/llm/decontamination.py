"""Detect short test set items inside long documents using size-partitioned MinHash.

A long document has low Jaccard similarity to a short item it contains, so no single MinHash
configuration suits both. Following Zhu et al., "LSH Ensemble", 2016, items are partitioned by size
and the containment threshold is converted into separate parameters for each partition:

* A document's signature for a partition is the MinHash of each fixed-size window of shingles. That
  value collides with an item with probability equal to the fraction of the window in the item.
* Partitions with larger items allow wider windows, and therefore shorter signatures.
* A pair is verified once it has the collision count a leak at the threshold almost surely reaches.

Items with fewer words than a shingle occur by chance in clean text. They are matched exactly and
reported separately from leaks.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from strikelens.llm.columns import (
    bind_once,
    document_key,
    normalized_words,
    shingle_hashes,
    shingles,
    text_or_empty,
)
from strikelens.llm.containment import build_targets, verify_containment
from strikelens.llm.staging import (
    INDEX_BROADCAST_BYTES,
    filter_documents,
    join_index,
    update_documents,
)

# Partition n holds items with [2 ** n, 2 ** (n + 1)) distinct shingles; 31 covers any array size.
_NUM_SIZE_PARTITIONS = 31


class SignatureParams(NamedTuple):
    """A partition's signature ``window`` size and the minimum ``collisions`` for a candidate."""

    window: int
    collisions: int


@dataclass(frozen=True)
class DecontaminationConfig:
    """Parameters for detecting test set leakage.

    An item has leaked into a document that contains at least ``threshold`` of its distinct
    shingles, ignoring case and punctuation. ``miss_rate`` bounds the false negative probability for
    such a pair, regardless of word substitutions, deletions, insertions or reordering. Items
    shorter than a shingle contaminate a document only if ``short_items_count`` is set. Items are
    broadcast up to ``broadcast_bytes``; larger sets use a salted shuffle join.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    broadcast_bytes: int = INDEX_BROADCAST_BYTES
    short_items_count: bool = False

    def signing(self, partition: int) -> SignatureParams:
        """Return parameters with the widest window that meets ``miss_rate`` for a whole partition.

        Each edit to a copy loses the shingles that span it, so a leak has few contiguous runs, and
        only the windows at the two ends of a run can be partially filled.
        """
        min_shared = math.ceil(self.threshold * 2**partition - 1e-9)
        max_lost = math.floor((1 - self.threshold) * (2 ** (partition + 1) - 1) + 1e-9)
        run_ends = 2 * (
            1 + max_lost // (self.shingle_words - 1)
            if self.shingle_words > 1
            else min_shared
        )

        def min_collisions(window: int) -> int:
            full_windows = math.ceil((min_shared - run_ends * (window - 1)) / window)
            max_windows = min_shared // window + run_ends
            return max(
                full_windows,
                hoeffding_min_hits(
                    max_windows, min_shared / window / max_windows, self.miss_rate
                ),
            )

        window = 1
        while min_collisions(2 * window):
            window *= 2
        return SignatureParams(window, min_collisions(window))


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids``, the maximum ``containment`` and
    ``short_item_ids`` for each row of ``docs``.

    ``items`` has columns ``item_id`` and ``text``. Null texts and texts without words never match,
    on either side, and texts are never truncated. An item shorter than a shingle is listed wherever
    all its words appear consecutively. Duplicate items are listed once, null and duplicate document
    ids pass through, and ``containment`` is null for a document without leaks. If ``items`` is
    empty all documents are clean, and if ``docs`` is empty so is the result.
    """
    targets = _prepare_targets(items, config)
    item_id = col("item_id")
    is_leak = isnotnull("containment")
    matches = _find_verified_leaks(docs, targets, config).unionByName(
        _find_short_item_matches(docs, targets, config), allowMissingColumns=True
    )
    per_document = matches.groupBy("doc").agg(
        bool_or(is_leak | lit(config.short_items_count)).alias("contaminated"),
        sort_array(collect_set(when(is_leak, item_id))).alias("item_ids"),
        F.max("containment").alias("containment"),
        sort_array(collect_set(when(~is_leak, item_id))).alias("short_item_ids"),
    )
    flagged = update_documents(
        docs.select("doc_id", "text"),
        per_document,
        lambda match: {
            "contaminated": match["contaminated"].eqNullSafe(True),
            "item_ids": coalesce(match["item_ids"], array()),
            "containment": match["containment"],
            "short_item_ids": coalesce(match["short_item_ids"], array()),
        },
    )
    return flagged.drop("text")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, keeping all columns."""
    targets = _prepare_targets(items, config)
    contaminated = _find_verified_leaks(docs, targets, config).select("doc")
    if config.short_items_count:
        contaminated = contaminated.union(
            _find_short_item_matches(docs, targets, config).select("doc")
        )
    return filter_documents(docs, contaminated, keep=False)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return verified pairs as ``doc`` (key), ``item_id``, ``containment`` and ``first_word``."""
    return _find_verified_leaks(docs, _prepare_targets(items, config), config)


def find_candidate_pairs(
    docs: DataFrame, targets: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return the (``doc``, ``target``) pairs that meet their partition's collision threshold."""
    hashes = array_distinct("hashes")
    partition = length(F.bin(size(hashes))) - 1
    params = zip(
        SignatureParams._fields, zip(*map(config.signing, range(_NUM_SIZE_PARTITIONS)))
    )
    targets_with_params = targets.withColumns(
        {name: lit(list(values))[partition] for name, values in params}
    )
    windows = sorted(
        row.window for row in targets_with_params.select("window").distinct().collect()
    )
    index = targets_with_params.select(
        "target", *SignatureParams._fields, explode(hashes).alias("hash")
    )
    signatures = compute_signatures(docs, config.shingle_words, windows)
    return (
        join_index(signatures, index, ["window", "hash"], config.broadcast_bytes)
        .groupBy("doc", "target", "collisions")
        .count()
        .filter(col("count") >= col("collisions"))
    )


def compute_signatures(
    docs: DataFrame, shingle_words: int, windows: list[int]
) -> DataFrame:
    """Return the minimum shingle ``hash`` of each window, per ``doc`` and ``window`` size."""
    hashes = shingle_hashes(normalized_words(text_or_empty()), shingle_words)
    starts = sequence(lit(1), greatest(size("hashes"), lit(1)), "window")
    min_hash = zeroifnull(array_min(F.slice("hashes", "start", "window")))
    return (
        docs.select(document_key().alias("doc"), hashes.alias("hashes"))
        .withColumn("window", explode(lit(windows).cast("array<int>")))
        .withColumn("start", explode(starts))
        .select("doc", "window", min_hash.alias("hash"))
    )


def hoeffding_min_hits(trials: int, hit_prob: float, miss_rate: float) -> int:
    """Return a lower bound on successes in independent trials, at confidence ``1 - miss_rate``.

    Hoeffding's lower-tail bound needs only the mean success probability, ``hit_prob``.
    """

    def log_tail_bound(hits: int) -> float:
        misses = trials - hits
        hit_term = hits * math.log(hit_prob * trials / hits) if hits else 0
        return hit_term + misses * math.log((1 - hit_prob) * trials / misses)

    below_mean = range(math.ceil(hit_prob * trials))
    return bisect_left(below_mean, math.log(miss_rate), key=log_tail_bound)


def _prepare_targets(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Build targets with their shingle ``width``, which is below the default for short items."""
    targets = build_targets(items, struct("item_id"), config.shingle_words)
    return targets.withColumn("width", size(split(get("shingles", 0), " ")))


def _find_verified_leaks(
    docs: DataFrame, targets: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    long_targets = targets.filter(col("width") == config.shingle_words)
    verified = verify_containment(
        docs,
        long_targets,
        find_candidate_pairs(docs, long_targets, config),
        shingle_words=config.shingle_words,
        threshold=config.threshold,
        broadcast_bytes=config.broadcast_bytes,
    )
    return verified.select("doc", "target.item_id", "containment", "first_word")


def _find_short_item_matches(
    docs: DataFrame, targets: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return ``doc`` and ``item_id`` per short item match. Reads no text if no item is short."""
    short_targets = targets.filter(col("width") < config.shingle_words)
    widths = [row.width for row in short_targets.select("width").distinct().collect()]
    index = short_targets.select("target.item_id", explode("shingles").alias("shingle"))

    def shingles_by_width(words: Column) -> Column:
        return array(*(shingles(words, width) for width in widths)).cast(
            "array<array<string>>"
        )

    all_shingles = flatten(
        bind_once(normalized_words(text_or_empty()), shingles_by_width)
    )
    doc_shingles = docs.filter(lit(bool(widths))).select(
        document_key().alias("doc"), "text"
    )
    doc_shingles = doc_shingles.select(
        "doc", explode_outer(all_shingles).alias("shingle")
    )
    return join_index(doc_shingles, index, ["shingle"], config.broadcast_bytes).drop(
        "shingle"
    )
