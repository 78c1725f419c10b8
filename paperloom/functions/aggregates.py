"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_in_order(value: Column | str, *order_by: str) -> Column:
    """Collect a group's values into an array sorted by the ``order_by`` columns.

    Intended for groups of bounded size, such as the search hits for a question. For unbounded groups, use
    ``operators.sequences.collect_ordered_list``.
    """
    entry = F.struct(
        *order_by, (F.col(value) if isinstance(value, str) else value).alias("_value")
    )
    return F.sort_array(F.collect_list(entry))["_value"]
