"""Per-group row selection and hot key detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Transformation = Callable[[DataFrame], DataFrame]

# Up to this k, Spark's window group limit optimization trims each group to k rows before the shuffle.
_MAX_NATIVE_TOP_K = 1000
_TOP_K_SALTS = 256

# Approximate row count at which a key is hot. Keys are counted in a sample sized so such a key appears about 100 times.
CROWDED_ROWS = 50_000
MAX_LISTED_KEYS = 10_000
_HOT_KEY_SAMPLE_HITS = 100


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, with nulls lowest. Aggregates before the shuffle.

    The remaining columns break ties, so the result is deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return latest.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1. Each task emits at most ``k`` rows per key."""

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > _MAX_NATIVE_TOP_K:
        df = rank_and_limit(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_K_SALTS))
        ).drop(rank_col)
    return rank_and_limit(df, *keys)


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none. Scans the keys.

    This lets an operator use a cheaper plan for all other keys. If there are too many hot keys to collect, the
    predicate matches every row.
    """
    key_hash = F.xxhash64(*keys)
    sampled = df.select(key_hash.alias("digest")).sample(
        min(_HOT_KEY_SAMPLE_HITS / CROWDED_ROWS, 1.0), seed=0
    )
    frequent_keys = (
        sampled.groupBy("digest")
        .count()
        .filter(F.col("count") >= min(_HOT_KEY_SAMPLE_HITS, CROWDED_ROWS))
    )
    hot_key_hashes = [row["digest"] for row in frequent_keys.head(MAX_LISTED_KEYS + 1)]
    if len(hot_key_hashes) > MAX_LISTED_KEYS:
        return F.lit(True)
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def transform_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    default_fn: Transformation,
    hot_key_fn: Transformation,
) -> DataFrame:
    """Apply ``hot_key_fn`` to rows with hot keys. The rest use ``default_fn``, which may send a whole key to one task."""
    is_hot_key = detect_hot_keys(df, keys)
    if is_hot_key is None:
        return default_fn(df)
    return default_fn(df.filter(~is_hot_key)).unionByName(
        hot_key_fn(df.filter(is_hot_key))
    )
