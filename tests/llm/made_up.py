"""Helpers for building small synthetic test corpora."""

import random
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikelens.llm.tables import SCHEMAS

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc _doc found copy score label fold count hash words line at kept digest n_tokens spans "
    "fingerprint cluster target start n_removed_lines _salt pos"
).split()


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create documents from ``(id, text, ...)`` rows, adding columns that expose name collisions."""
    docs_df = table(spark, SCHEMAS["documents"], rows).coalesce(2)
    return docs_df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def random_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words. The text is deterministic and differs between seeds."""
    rng = random.Random(str(seed))
    words = (
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))
        for _ in range(num_words)
    )
    return " ".join(map("".join, words))


def sample(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))
