"""Column expressions for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that a vector is non-zero and has exactly ``dimensions`` elements, all finite. Never returns null."""
    # array_contains returns null if there is a null element but no NaN, which also fails validation.
    has_nan = F.array_contains(vector, F.lit(math.nan).cast("float"))
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return F.coalesce(
        (F.size(vector) == dimensions) & ~has_nan & ~max_abs.isin(0, math.inf),
        F.lit(False),
    )


def vector_sum(column: str, dimensions: int) -> Column:
    """Aggregate vectors by element-wise sum. One ``sum`` per dimension allows partial aggregation before the shuffle."""
    sums = ", ".join(f"sum({column}[{i}])" for i in range(dimensions))
    return F.expr(f"array({sums})").alias(column)
