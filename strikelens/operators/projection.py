"""Helpers for adding columns whose expressions are too large to inline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it only once per row.

    Predicate pushdown through a projection duplicates the expression of every column the filter
    references, however expensive. Spark can't push a filter below the generator that produces its
    column, while filters on the other columns are still pushed down.
    """
    return df.select("*", inline(array(struct)))


def with_isolated_expressions(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, compiling each expression separately and evaluating it once per row.

    Whole-stage code generation emits one Java method per stage, and the JIT compiler skips any method
    over 8000 bytes, which then runs about ten times slower. An expression that occurs twice in a
    projection triggers subexpression elimination: it gets its own method, which is called once.
    """
    temp_columns = {
        f"_new_{name}": least(expr, expr) for name, expr in expressions.items()
    }
    result_struct = F.struct(*(col(f"_new_{name}").alias(name) for name in expressions))
    return with_struct_fields(
        df.withColumns(temp_columns).drop(*expressions), result_struct
    ).drop(*temp_columns)
