"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Abuse differs by language and community, so a short list of insults is supplemented by a lexicon
learned from the labels. Lexicon weights are computed out-of-fold to avoid target leakage: if an
example's own label influenced its features, the trees would overfit to the lexicon.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from strikelens.llm.boosting import CalibratedTrees, fit_calibrated_trees
from strikelens.llm.columns import (
    text_digest,
    normalized_words,
    shingle_hashes,
    text_or_empty,
)
from strikelens.llm.text_batches import limit_arrow_batch_size
from strikelens.llm.toxicity_features import (
    LEXICON_TIERS,
    Lexicon,
    extract_distinct_terms,
    extract_text_features,
)
from strikelens.llm.word_batches import by_size
from strikelens.operators.ordering import (
    with_running_extreme,
    with_row_numbers,
    top_n_per_group,
)
from strikelens.workspace import materialize_parquet

_NUM_FOLDS = 8
_MAX_TEXT_BYTES_PER_BATCH = 8 * 2**20
_NUM_MIN_HASHES = 8
_NEAR_DUPLICATE_SIMILARITY = 0.8
_EXAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    The lexicon has one variant per held-out fold, plus a final variant fitted on all examples.
    """

    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self) -> Column:
        """Return the probability that the ``text`` column is toxic."""
        return self.trees.probability(
            _build_feature_column(self.lexicon, lit(_NUM_FOLDS))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    tree_count: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to the binary ``toxic`` column of ``labels``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id, which also bounds
    the lexicon size. Near-duplicates share the weight of one example, so that ordinary words in a
    heavily duplicated text are not learned as toxic. Texts with the same label are near-duplicates
    if they share 80% of their 5-word shingles. Null labels are ignored, and a document with both
    labels is treated as toxic. With only one class, every score equals that label; with no labels,
    every score is 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = materialize_parquet(_build_training_examples(docs, labels, max_examples))
    toxic_weight, total_weight = examples.agg(
        _sum_weight_where(col("label") == 1), _sum_weight_where(lit(True))
    ).first()
    lexicon = _learn_lexicon(
        examples, base_rate=(toxic_weight + 1) / (total_weight + 2)
    )
    features_df = examples.withColumn(
        "features", _build_feature_column(lexicon, col("fold"))
    )
    # Labels are noisy, and small leaves would overfit to the style of mislabelled texts.
    min_leaf_size = 1 + math.isqrt(round(total_weight)) // 2
    return ToxicityModel(
        lexicon, fit_calibrated_trees(features_df, tree_count, depth, min_leaf_size)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    The score depends only on the document's full text and requires no shuffle. A null text is
    scored as the empty string, whose features are all 0. Null and duplicate ids pass through, and
    empty input produces an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score() < threshold)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample training examples with ``text``, ``label``, ``fold`` and ``weight`` columns.

    Near-duplicates with the same label are assigned to the same fold.
    """
    labels = labels.filter(col("toxic").isin(0, 1))
    sample_key = pmod(xxhash64("doc_id"), max(labels.count(), 1))
    sampled_labels = (
        labels.filter(sample_key < 2 * limit)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    labelled_docs = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("key", text_digest(concat_ws(" ", "doc_id", "text")))
    )
    min_hashes = F.slice(
        sort_array(_distinct_shingle_hashes()), 1, _NUM_MIN_HASHES
    ).alias("least_hashes")
    texts = materialize_parquet(
        top_n_per_group(labelled_docs, ["key"], ["doc_id"], 1).select(
            "key", "text", "label", min_hashes
        )
    )
    fold = pmod(xxhash64(get("least_hashes", 0)), _NUM_FOLDS).alias("fold")
    return texts.join(broadcast(_compute_duplicate_weights(texts)), "key").select(
        "text", "label", fold, "weight"
    )


def _compute_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Return each ``key`` with a ``weight`` of 1 / the size of its near-duplicate group.

    Sorting by MinHash signature makes similar texts adjacent. A new group starts at each text that
    is not a near-duplicate of the previous one.
    """
    ordered = with_row_numbers(texts.drop("text"), [], ["label", "least_hashes", "key"])
    ordered = materialize_parquet(
        ordered.select("pos", "label", get("least_hashes", 0).alias("least"), "key")
    )
    flagged = ordered.join(
        broadcast(_find_near_duplicates(texts, ordered)), "key", "left"
    )
    group_start = when(isnull("is_copy"), col("pos"))
    slice_id = floor(col("pos") / _EXAMPLES_PER_SLICE)
    forward_filled = with_running_extreme(
        flagged, [], ["pos"], {"opened": group_start}, greatest=True, slices=slice_id
    )
    grouped = forward_filled.select(
        "key", coalesce(group_start, col("opened")).alias("group")
    )
    group_weights = grouped.groupBy("group").agg((1 / count("key")).alias("weight"))
    return grouped.join(broadcast(group_weights), "group").select("key", "weight")


def _find_near_duplicates(texts: DataFrame, ordered: DataFrame) -> DataFrame:
    """Return the ``key`` and an ``is_copy`` flag for each near-duplicate of the previous text.

    A shared passage can make unrelated texts adjacent, so candidates are verified by Jaccard
    similarity over all shingles.
    """
    previous = ordered.withColumn("pos", col("pos") + 1).withColumnRenamed(
        "key", "earlier"
    )
    pair_members = ordered.join(broadcast(previous), ["pos", "label", "least"]).select(
        col("key").alias("later"), explode(array("key", "earlier")).alias("key")
    )
    left, right = get("pair", 0), get("pair", 1)
    jaccard = size(array_intersect(left, right)) / size(array_union(left, right))
    return materialize_parquet(
        texts.join(broadcast(pair_members), "key")
        .select("later", _distinct_shingle_hashes().alias("hashes"))
        .groupBy("later")
        .agg(collect_list("hashes").alias("pair"))
        .filter(jaccard >= _NEAR_DUPLICATE_SIMILARITY)
        .select(col("later").alias("key"), lit(True).alias("is_copy"))
    )


def _distinct_shingle_hashes() -> Column:
    return array_distinct(shingle_hashes(normalized_words(col("text")), 5))


def _sum_weight_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("weight"))))


def _learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Weight each term by how far the lower bound of its toxicity rate exceeds ``base_rate``."""

    @arrow_udf("array<string>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        chunks = by_size(texts, _MAX_TEXT_BYTES_PER_BATCH)
        return pa.concat_arrays(
            [extract_distinct_terms(texts[chunk]) for chunk in chunks]
        )

    weights = []
    for held_out_fold in range(_NUM_FOLDS + 1):
        is_train = col("fold") != held_out_fold
        toxic_rate = _wilson_lower_bound(
            _sum_weight_where(is_train & (col("label") == 1)),
            _sum_weight_where(is_train),
        )
        weights.append((toxic_rate - base_rate) / (1 - base_rate))
    predictive_terms = (
        examples.select(
            "label", "fold", "weight", explode(extract_terms("text")).alias("term")
        )
        .groupBy("term")
        .agg(array(*weights).alias("weights"))
        .filter(array_max("weights") >= LEXICON_TIERS[0])
        .toArrow()
    )
    weight_matrix = (
        predictive_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return Lexicon(
        predictive_terms["term"].combine_chunks(),
        np.where(weight_matrix < LEXICON_TIERS[0], 0, weight_matrix),
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, with z = 2."""
    margin = sqrt(successes * (trials - successes) / greatest(trials, lit(1)) + 1)
    return (successes + 2 - 2 * margin) / (trials + 4)


def _build_feature_column(lexicon: Lexicon, variant: Column) -> Column:
    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, variants: pa.Array) -> pa.Array:
        chunks = by_size(texts, _MAX_TEXT_BYTES_PER_BATCH)
        chunk_features = (
            extract_text_features(texts[chunk], lexicon, variants[chunk].to_numpy())
            for chunk in chunks
        )
        rows = np.concatenate(
            [np.column_stack(list(columns.values())) for columns in chunk_features]
        )
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(offsets, rows.ravel())

    return extract_features(text_or_empty(), variant)
