"""Optimiser barriers that prevent expensive expressions from being evaluated twice.

Catalyst pushes a filter below a projection by inlining the projected expressions into the predicate.
For a column parsed from text, that doubles the work and prunes nothing. Filters on a generator's output
are not pushed down, so these helpers use a generator that yields at most one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Return the value of ``expr`` as a top-level column that downstream filters reference instead of inlining."""
    return F.explode(F.array(expr))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without pushing the predicate below their projection."""
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )
