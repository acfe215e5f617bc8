"""Add expensive columns without evaluating them repeatedly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns so that downstream filters and joins reuse their values instead of inlining their expressions.

    Predicate pushdown copies a projection's expressions into the filter, which would parse a payload
    or scan an array several times per row. The generator used here blocks that pushdown.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )
