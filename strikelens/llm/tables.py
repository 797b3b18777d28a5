"""Corpus table schemas and reader. Each table is a Parquet file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic int, quality int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, which includes at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
