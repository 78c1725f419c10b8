"""Per-query filtering and hit ranking, shared by all search methods."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.groups import top_k

# Scores are rounded to six decimal places for comparison, so floating-point summation order cannot reorder ties.
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class SearchFilter:
    """Restricts each query to the chunks that match all of its filter values.

    ``values`` maps a chunk column to an expression over the queries; a literal applies to every query. Both sides are
    compared as strings. A null filter value matches any chunk, and a null chunk value matches only a null filter value.
    """

    values: Mapping[str, Column | str]

    @classmethod
    def on(cls, *columns: str) -> SearchFilter:
        """Build a filter that compares each given chunk column with the query's ``filter_<column>``."""
        return cls({column: f"filter_{column}" for column in columns})

    def scope(self) -> Column:
        return _to_string_array(self.values.keys()).alias("scope")

    def wanted(self) -> Column:
        return _to_string_array(self.values.values()).alias("wanted")


NO_FILTER = SearchFilter.on()
YEAR_FILTER = SearchFilter.on("year")


def _to_string_array(values: Iterable[Column | str]) -> Column:
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return F.array(*[column.cast("string") for column in columns]).cast("array<string>")


def quantize_score(score_col: str) -> Column:
    """Scale a score by ``SCORE_SCALE`` and round it to the nearest integer."""
    return F.floor(F.col(score_col) * SCORE_SCALE + 0.5)


def top_k_hits(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query by ``score``, with a 1-based ``rank``. Ties are broken by ``id``."""
    ranked_df = top_k(
        scored_df, ["query_id"], [quantize_score("score").desc(), "id"], k
    )
    return ranked_df.select("query_id", "rank", *scored_df.drop("query_id").columns)
