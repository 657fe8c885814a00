"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression for ``withColumn`` so that it is not inlined into downstream filters.

    Predicate pushdown inlines a column's definition into every filter on it, which would re-parse a
    document or re-run a Python UDF for each reference. A generator blocks the pushdown and leaves
    the value unchanged.
    """
    return F.explode(F.array(expr))
