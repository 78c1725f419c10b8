"""Summary statistics for a ``length`` column.

Exact quantiles stay cheap at any scale because Spark's percentile aggregates keep one counter per distinct
value: n distinct lengths require at least n(n-1)/2 characters, so 100 TB has fewer than 15 million of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.documents import explode_elements, extract_text_elements
from paperloom.session import materialize

# Lower bounds of the length buckets, in characters.
BUCKET_BOUNDS = (0, 100, 200, 300, 500, 1000)
HISTOGRAM_BINS = 30
WHISKER_IQR_MULTIPLIER = 1.5

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


def _length(text_col: str) -> Column:
    return F.length(text_col).cast("bigint").alias("length")


def chunk_lengths(documents: DataFrame) -> DataFrame:
    """Return the length in code points of every text element, before cleaning."""
    return extract_text_elements(documents).select(_length("content"))


def length_summary(
    lengths: DataFrame, by: Sequence[str] = (), count: str = "chunks"
) -> DataFrame:
    """Compute the count, min, max, mean and upper median (e.g. 3 for the lengths 1, 2, 3 and 4)."""
    upper_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY length DESC)")
    return lengths.groupBy(*by).agg(
        F.count("*").alias(count),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.avg("length").alias("mean_length"),
        upper_median.cast("bigint").alias("median_length"),
    )


def element_lengths_by_batch(documents: DataFrame) -> DataFrame:
    """Compute ``length_summary`` per batch and element type, with each type's ``share`` of its batch."""
    lengths = explode_elements(documents).select(
        "processed", "type", _length("content")
    )
    summary = materialize(
        length_summary(lengths, ["processed", "type"], count="elements")
    )
    totals = summary.groupBy("processed").agg(F.sum("elements").alias("total"))
    share = (F.col("elements") / F.col("total")).alias("share")
    return summary.join(totals, "processed").select(
        "processed",
        "type",
        "elements",
        share,
        "min_length",
        "max_length",
        "mean_length",
        "median_length",
    )


def length_buckets(
    lengths: DataFrame, bounds: Sequence[int] = BUCKET_BOUNDS
) -> DataFrame:
    """Compute the count and percentage per half-open bucket, including empty ones. The last has no upper bound."""

    def aggregate_bucket(lower: int, upper: int | None) -> Column:
        label = f"{lower}+"
        in_bucket = F.col("length") >= lower
        if upper is not None:
            label = f"{lower}-{upper}"
            in_bucket = in_bucket & (F.col("length") < upper)
        return F.struct(
            F.lit(label).alias("bucket"),
            F.lit(lower).alias("lower_bound"),
            F.count_if(in_bucket).alias("chunks"),
            F.try_divide(F.count_if(in_bucket) * 100.0, F.count("*")).alias("percent"),
        )

    buckets = map(aggregate_bucket, bounds, [*bounds[1:], None])
    return lengths.agg(F.array(*buckets).alias("buckets")).select(F.inline("buckets"))


def _frequencies(lengths: DataFrame) -> DataFrame:
    """Count the occurrences of each length. Materialized so that two-pass statistics scan the documents only once."""
    return materialize(lengths.groupBy("length").agg(F.count("*").alias("chunks")))


def length_histogram(lengths: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram from the minimum to the maximum length. Returns no rows if there are no lengths."""
    frequencies = _frequencies(lengths)
    low, high = frequencies.agg(F.min("length"), F.max("length")).first()
    all_bins = lengths.sparkSession.range(0 if low is None else bins).select(
        F.col("id").cast("int").alias("bin")
    )
    if low == high:
        low = (low or 0) - 0.5
        high = (high or 0) + 0.5
        bin_index = F.lit(bins // 2)
    else:
        bin_index = F.least(
            F.call_function("div", (F.col("length") - low) * bins, F.lit(high - low)),
            F.lit(bins - 1),
        )
    counts = frequencies.groupBy(bin_index.cast("int").alias("bin")).agg(
        F.sum("chunks").alias("chunks")
    )
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") * float(high - low) / bins + low).alias("lower_edge"),
        ((F.col("bin") + 1) * float(high - low) / bins + low).alias("upper_edge"),
        F.coalesce("chunks", F.lit(0)).alias("chunks"),
    )


def length_boxplot(lengths: DataFrame) -> DataFrame:
    """Compute interpolated quartiles, plus whiskers and outlier counts based on Tukey's fences."""
    frequencies = _frequencies(lengths)
    quartiles = frequencies.agg(
        F.percentile("length", [0.25, 0.5, 0.75], F.col("chunks"))
    ).first()[0]
    q1, median, q3 = (F.lit(value).cast("double") for value in quartiles or [None] * 3)
    low_fence = q1 - (q3 - q1) * WHISKER_IQR_MULTIPLIER
    high_fence = q3 + (q3 - q1) * WHISKER_IQR_MULTIPLIER
    length = F.col("length")
    inlier_length = F.when(length.between(low_fence, high_fence), length)

    def count_chunks_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("chunks"))), F.lit(0))

    return frequencies.agg(
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.min(inlier_length).alias("lower_whisker"),
        F.max(inlier_length).alias("upper_whisker"),
        count_chunks_where(length < low_fence).alias("low_outliers"),
        count_chunks_where(length > high_fence).alias("high_outliers"),
    )


def approximate_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return aggregate expressions for the named quantiles of a column, all read from one mergeable sketch."""
    sketch = F.percentile_approx(column, list(quantiles.values()), _SKETCH_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]


def text_length_quantiles(chunks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact chunk count, exact maximum length and approximate length quantiles per group."""
    return (
        chunks.select(*by, _length("text"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("chunks"),
            F.max("length").alias("max_length"),
            *approximate_quantiles(
                "length", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
            ),
        )
    )
