"""Queries that run each corpus operator on the full tables in a data directory, with defaults."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from strikelens.llm.columns import document_key, text_or_empty
from strikelens.llm.decontamination import flag_contaminated
from strikelens.llm.infilling import apply_fim_transform, invert_fim_transform
from strikelens.llm.language_id import identify_languages, train_language_model
from strikelens.llm.license_templates import load_standard_templates
from strikelens.llm.licenses import scan_licenses
from strikelens.llm.line_dedup import drop_repeated_lines
from strikelens.llm.list_digests import compute_id_list_digests
from strikelens.llm.neighbours import build_index, find_nearest_neighbours
from strikelens.llm.packing import pack_documents
from strikelens.llm.pii import detect_pii, train_span_model
from strikelens.llm.pii_candidates import STRICT_GENERATORS
from strikelens.llm.pii_examples import generate_synthetic_examples
from strikelens.llm.prefix_trie import PrefixTrie, build_prefix_trie
from strikelens.llm.quality import (
    predict_quality,
    compute_document_stats,
    train_quality_model,
)
from strikelens.llm.segmentation import PieceVocabulary
from strikelens.llm.simhash import (
    assign_near_duplicate_clusters,
    find_near_duplicate_groups,
)
from strikelens.llm.tables import read_table
from strikelens.llm.token_counts import count_tokens
from strikelens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from strikelens.llm.vocabularies import resolve_vocabulary_file

CONTEXT_TOKENS = 1024


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    vocabulary = PieceVocabulary.from_sentencepiece(
        resolve_vocabulary_file("piece_bpe_32k.model")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_vocabulary_file("byte_bpe_50k.json"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that contaminate each document."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark_items)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect notices of common licences in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), load_standard_templates(spark)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's PII spans, with counts and a digest of the strict matches."""
    model = train_span_model(generate_synthetic_examples(spark))
    detections = detect_pii(read_table(spark, data_dir, "documents"), model)
    strict_kinds = [generator.kind for generator in STRICT_GENERATORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strict_kinds
        ),
        sha2(serialize_spans(filter_spans(*strict_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's minimum id."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    return scored_docs.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences, keeping near duplicates apart."""
    docs = read_table(spark, data_dir, "documents")
    lengths = _compute_token_lengths(docs.withColumn("doc", document_key()), "doc")
    return pack_documents(lengths.join(assign_near_duplicate_clusters(docs), "doc"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and round-trip digests."""
    fim_docs = apply_fim_transform(read_table(spark, data_dir, "documents"))
    return fim_docs.select(
        *"doc_id n form prefix_chars middle_chars".split(),
        sha2("output", 256).alias("output_sha256"),
        sha2(invert_fim_transform(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation prefix, how many conversations share it, and the tokens saved."""
    return build_trie_report(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main rule statistics and whether it passes the quality filter."""
    doc_stats = compute_document_stats(read_table(spark, data_dir, "documents"))
    model = train_quality_model(doc_stats, read_table(spark, data_dir, "labels"))
    return predict_quality(doc_stats, model).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        *"base_failed kept anomaly_score".split(),
    )


QUERIES = (
    language_id,
    embedding_neighbours,
    token_counts,
    decontamination,
    license_scan,
    personal_data,
    simhash_groups,
    line_dedup,
    toxicity,
    sequence_packing,
    fill_in_middle,
    conversation_trie,
    quality_rules,
)


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return nodes keyed by minimum ``conv_id`` and depth, with a digest of ids ending at each."""
    digests = compute_id_list_digests(trie.ends, "node", "conv_id")
    return trie.nodes.join(digests, "node", "left").select(
        *"conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split(),
        coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on ``docs`` and the labels in ``data_dir``, holding out 20% for testing."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(_assign_fold(5) != 0))


def build_packed_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` after near-duplicate removal, clustering only identical texts."""
    clustered_docs = docs.withColumn("cluster", xxhash64(text_or_empty()))
    return pack_documents(_compute_token_lengths(clustered_docs, "cluster"))


def _compute_token_lengths(docs: DataFrame, key: str) -> DataFrame:
    """Count tokens per document. Without a ``source`` column, no documents share a source."""
    source = col("source") if "source" in docs.columns else lit(None).cast("string")
    enriched_docs = docs.withColumns(
        {"source": source, "text_hash": document_key()["text_hash"]}
    )
    vocabulary = resolve_vocabulary_file("byte_bpe_50k.tiktoken")
    return count_tokens(enriched_docs, vocabulary, keep=["source", "text_hash", key])


def _assign_fold(count: int) -> Column:
    """Hash ``doc_id`` into one of ``count`` folds, treating a null id as an empty string."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % count
