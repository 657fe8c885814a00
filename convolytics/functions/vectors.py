"""Validation checks for embedding columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """Check whether a vector has exactly ``dim`` elements, all finite. The result is never null."""
    # This also rejects null elements: array_contains yields null, not false, when there is one.
    has_no_missing = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return ((F.size(vector) == dim) & has_no_missing & is_finite).eqNullSafe(True)


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check whether a vector has a nonzero element, so that cosine similarity is defined."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)
