"""Language identification using unigram models over a fixed vocabulary of word pieces.

Each language has its own probability for every piece. The likelihood of a text is the sum over all
its segmentations, computed with the forward algorithm (Kudo, "Subword Regularization", 2018). No
piece spans two words, so the sum factorizes over words and each distinct word is scored once.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from strikelens.llm.columns import text_or_empty
from strikelens.llm.segmentation import Lattice, PieceVocabulary
from strikelens.llm.word_batches import Words, by_size
from strikelens.workspace import materialize_parquet

UNDETERMINED = "und"
# Together with the vocabulary size, this bounds the model size. Exceeding it raises an error.
MAX_LANGUAGES = 512
# Probability mass spread uniformly over all pieces, to cover those unseen in a language.
_SMOOTHING_WEIGHT = 1e-3
_PUNCTUATION_AND_DIGITS = string.punctuation + string.digits
_TEXT_BATCH_BYTES = 16 * 2**20
_WORD_BATCH_BYTES = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has shape (pieces, languages); ``log_priors`` has shape (languages,)."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        words = _words(texts)
        word_log_likelihoods = np.zeros((len(words.distinct), len(self.languages)))
        lengths = np.zeros(len(words.distinct))
        for word_slice in by_size(words.distinct, _WORD_BATCH_BYTES):
            lattice = Lattice(self.vocabulary, words.distinct[word_slice])
            word_log_likelihoods[word_slice] = lattice.log_likelihoods(
                self.log_probabilities
            )
            lengths[word_slice] = lattice.lengths
        log_joint = (
            np.stack([words.total(column) for column in word_log_likelihoods.T], 1)
            + self.log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)
        has_letters = words.total(lengths) > 0
        label_indices = np.where(has_letters, log_joint.argmax(1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, posterior * has_letters], ["lang_pred", "score"]
        )


def train_language_model(
    examples: DataFrame, vocabulary: PieceVocabulary, passes: int = 3
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` by expectation maximization (EM).

    Every word of every example is used, and rows are not deduplicated. Rows with a null text or
    language are dropped. The texts are read once; the EM ``passes`` run over their word counts.
    """
    examples = examples.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    language_counts = sorted(
        examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples hold more than {MAX_LANGUAGES} languages.")
    languages = [language for language, _ in language_counts]
    word_counts = materialize_parquet(
        examples.mapInArrow(_count_words, "lang string, word string, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    log_probabilities = np.full(
        (vocabulary.size, len(languages)), -np.log(vocabulary.size)
    )
    for _ in range(passes):
        expected_counts = _compute_expected_counts(
            word_counts, vocabulary, languages, log_probabilities
        )
        piece_probs = expected_counts / np.maximum(expected_counts.sum(0), 1)
        log_probabilities = np.log(
            (1 - _SMOOTHING_WEIGHT) * piece_probs + _SMOOTHING_WEIGHT / vocabulary.size
        )
    return LanguageModel(
        vocabulary,
        languages,
        np.log([n for _, n in language_counts]),
        log_probabilities,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row of ``docs``.

    Texts are scored without truncation or a shuffle. The result is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. Ties go to the first language in
    alphabetical order. Null and duplicate ids pass through, and empty input gives an empty result.
    """
    if not model.languages:
        return docs.select("doc_id").withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    # Scale the batch size down because the word likelihood matrix has one column per language.
    batch_bytes = _TEXT_BATCH_BYTES // (1 + len(model.languages) // 16)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.predict(texts[text_slice])
                for text_slice in by_size(texts, batch_bytes)
            ]
        )

    return docs.select("doc_id", predict(text_or_empty()).alias("best")).select(
        "doc_id", "best.*"
    )


def _words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return words.respelt(
        pc.utf8_lower(pc.ascii_trim(words.distinct, _PUNCTUATION_AND_DIGITS))
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for text_slice in by_size(batch["text"], _TEXT_BATCH_BYTES):
            words = _words(batch["text"][text_slice])
            counts = np.bincount(words.codes)
            labels = pa.repeat(language, len(counts))
            yield pa.record_batch({"lang": labels, "word": words.distinct, "n": counts})


def _compute_expected_counts(
    word_counts: DataFrame,
    vocabulary: PieceVocabulary,
    languages: list[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Return the expected count of each piece per language, over all segmentations (the E-step)."""
    log_probs_by_language = dict(zip(languages, log_probabilities.T.copy()))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(vocabulary.size))
        for language, batch in _split_by_language(batches):
            for word_slice in by_size(batch["word"], _WORD_BATCH_BYTES):
                lattice = Lattice(vocabulary, batch["word"][word_slice])
                weights = batch["n"][word_slice].to_numpy()[lattice.edge_words]
                edge_posteriors = lattice.edge_shares(log_probs_by_language[language])
                totals[language] += np.bincount(
                    lattice.pieces, weights * edge_posteriors, vocabulary.size
                )
        for language, total in totals.items():
            used_pieces = np.flatnonzero(total)
            language_column = np.full(len(used_pieces), languages.index(language))
            yield pa.record_batch(
                {
                    "piece": used_pieces,
                    "language": language_column,
                    "uses": total[used_pieces],
                }
            )

    aggregated = (
        word_counts.mapInArrow(
            aggregate_partition, "piece bigint, language bigint, uses double"
        )
        .groupBy("piece", "language")
        .agg(F.sum("uses"))
        .toArrow()
    )
    piece_ids, language_ids, counts = (
        column.to_numpy() for column in aggregated.columns
    )
    expected_counts = np.zeros_like(log_probabilities)
    expected_counts[piece_ids, language_ids] = counts
    return expected_counts
