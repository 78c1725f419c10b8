"""Column profiles that help a model match the terms of a question to stored values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from paperloom.functions.text import fingerprint, terms
from paperloom.functions.times import format_utc_timestamp
from paperloom.operators.groups import top_k
from paperloom.operators.joins import lookup, join_on_rarest_item, with_opaque_column

# Paper columns sampled as examples for the model, and columns whose values it can look up.
EXAMPLE_COLUMNS = (
    "paper_id",
    "title",
    "summary",
    "pdf_url",
    "published",
    "processed",
    "volume_path",
    "ingest_ts",
)
DICTIONARY_COLUMNS = ("title", "summary", "pdf_url", "volume_path")

_BUCKETS_PER_EXAMPLE = 8

# 2^15 HyperLogLog registers give a standard error of 0.6% in 16 KB per column.
_SKETCH_BITS = 15


class TableProfile(NamedTuple):
    """Table context for a model: sample values from ``column_examples`` and a ``value_dictionary`` for lookups."""

    examples: DataFrame
    dictionary: DataFrame


def _unpivot_cells(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per non-null cell, with its ``column_name`` and its ``value`` as a string."""

    def to_string(name: str) -> Column:
        is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
        return (
            format_utc_timestamp(name) if is_timestamp else F.col(name).cast("string")
        )

    cells = [
        F.struct(F.lit(name).alias("column_name"), to_string(name).alias("value"))
        for name in columns
    ]
    return df.select(F.inline(F.array(*cells)), *id_columns).filter(
        F.col("value").isNotNull()
    )


def column_examples(df: DataFrame, columns: Sequence[str], count: int = 5) -> DataFrame:
    """Sample up to ``count`` distinct values per column, numbered in code point order.

    Taking the values with the smallest hashes gives an unbiased sample that is independent of row order and duplicates.
    """
    cells_df = _unpivot_cells(df, columns)
    value_hash = F.xxhash64("value")
    # Any ``count`` distinct hashes give an upper bound on those sampled. Prefiltering by it avoids shuffling the rest.
    bucket_mins_df = cells_df.groupBy(
        "column_name", F.pmod(value_hash, F.lit(_BUCKETS_PER_EXAMPLE * count))
    ).agg(F.min(value_hash).alias("bar"))
    thresholds_df = (
        top_k(bucket_mins_df, ["column_name"], ["bar"], count)
        .filter(F.col("rank") == count)
        .select("column_name", "bar")
    )
    candidates_df = (
        cells_df.join(F.broadcast(thresholds_df), "column_name", "left")
        .filter(value_hash <= F.coalesce("bar", value_hash))
        .distinct()
    )
    sampled_df = top_k(candidates_df, ["column_name"], [value_hash, "value"], count)
    return top_k(sampled_df, ["column_name"], ["value"], count, "position").select(
        "column_name", "position", "value"
    )


def value_dictionary(papers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null value of the given columns, with its row count and distinct paper count."""
    return (
        _unpivot_cells(papers, columns, "paper_id")
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("paper_id").alias("papers"),
        )
    )


def find_mentioned_values(
    questions: DataFrame, text_column: str, dictionary: DataFrame
) -> DataFrame:
    """Join each question to the ``value_dictionary`` rows whose value appears in it as a contiguous run of terms."""

    def with_phrase_and_ngrams(df: DataFrame, column: str, side: str) -> DataFrame:
        """Add the space-joined terms and the n-gram join keys: bigrams, plus unigrams that could be a whole value."""
        tokens = F.col("terms")
        num_tokens = F.size("terms")
        bigrams = F.zip_with(
            F.slice(tokens, 1, num_tokens - 1),
            F.slice(tokens, 2, num_tokens),
            lambda a, b: F.concat_ws(" ", a, b),
        )
        ngrams = F.when(
            (num_tokens == 1) | F.lit(side == "asked"), F.concat(tokens, bigrams)
        ).otherwise(bigrams)
        phrase = F.concat_ws(" ", F.lit(""), tokens, F.lit(""))
        tokenized_df = with_opaque_column(df, "terms", terms(column)).filter(
            num_tokens > 0
        )
        return tokenized_df.withColumns(
            {f"{side}_phrase": phrase, f"{side}_items": F.array_distinct(ngrams)}
        ).drop("terms")

    keyed_df = questions.withColumn("asked_key", fingerprint(text_column))
    question_ngrams_df = with_phrase_and_ngrams(
        keyed_df.select("asked_key", text_column).distinct(), text_column, "asked"
    ).drop(text_column)
    value_ngrams_df = with_phrase_and_ngrams(
        dictionary.withColumn("stored_key", fingerprint("column_name", "value")),
        "value",
        "stored",
    )
    candidates_df = join_on_rarest_item(
        question_ngrams_df,
        "asked_key",
        "asked_items",
        value_ngrams_df,
        "stored_key",
        "stored_items",
    )
    matches_df = candidates_df.filter(
        F.contains("asked_phrase", "stored_phrase")
    ).select("asked_key", *dictionary.columns)
    return lookup(keyed_df, matches_df, ["asked_key"], "inner").drop("asked_key")


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute exact non-null and null counts and an approximate distinct count for each column.

    Array columns are profiled by element. A single scan builds a HyperLogLog sketch per column, and only the
    sketches are shuffled.
    """

    def hash_column(name: str) -> Column:
        def hash_value(value: Column) -> Column:
            return F.when(value.isNotNull(), F.xxhash64(value))

        is_array = isinstance(df.schema[name].dataType, ArrayType)
        hashes = (
            F.transform(name, hash_value)
            if is_array
            else F.array(hash_value(F.col(name)))
        )
        return F.struct(F.lit(name).alias("column_name"), hashes.alias("digests"))

    stats_df = (
        df.select(F.inline(F.array(*map(hash_column, df.columns))))
        .select("column_name", F.explode("digests").alias("digest"))
        .groupBy("column_name")
        .agg(
            F.count("digest").alias("filled_values"),
            F.count_if(F.col("digest").isNull()).alias("null_values"),
            F.hll_sketch_estimate(F.hll_sketch_agg("digest", _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
    )
    column_names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return column_names_df.join(stats_df, "column_name", "left").fillna(0)


def get_latest_version(
    df: DataFrame, table_name: str, version_column: str
) -> DataFrame:
    """Return one row with the table's maximum version as a string (null if empty) and that version's row count."""
    return (
        df.groupBy(F.col(version_column).alias("version"))
        .count()
        .agg(
            F.lit(table_name).alias("table_name"),
            F.max("version").cast("string").alias("version"),
            F.coalesce(F.max_by("count", "version"), F.lit(0)).alias("version_rows"),
        )
    )
