"""Confidence intervals for means using the Poisson bootstrap (Hanley and MacGibbon 2006).

The standard bootstrap needs all n values in one place to resample them. Giving each value an independent Poisson weight
avoids that and yields nearly the same result. The weights of equal values sum to a single Poisson draw, so values are
counted first, and a billion binary scores need only two rows of draws. Draws are seeded by a hash of the group and
value, and sums are exact, so the bounds are independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.matrices import to_list_array
from paperloom.session import ship_package

CONFIDENCE = 0.95
REPLICATES = 2000

_VALUES_PER_BATCH = 256


def mean_confidence_intervals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    confidence: float = CONFIDENCE,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Compute the ``count`` and ``mean`` of non-null values per key, with confidence bounds ``low`` and ``high``.

    Values are rounded to twelve decimal places and must be below one million. Keys with only nulls are omitted.
    """
    if not 0 < confidence < 1:
        raise ValueError("the confidence level must lie between 0 and 1")
    ship_package(df.sparkSession)

    @F.arrow_udf("array<bigint>")
    def draw_weights(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        """Yield each value's observed count, followed by one Poisson weight per replicate."""
        for counts, seeds in batches:
            count_rng_pairs = zip(
                counts.to_numpy(),
                map(np.random.default_rng, seeds.to_numpy().view(np.uint64)),
            )
            while chunk := list(islice(count_rng_pairs, _VALUES_PER_BATCH)):
                yield to_list_array(
                    np.array(
                        [
                            np.append(count, rng.poisson(count, replicates))
                            for count, rng in chunk
                        ]
                    )
                )

    decimal_value = F.col(value_col).cast("decimal(18, 12)").alias("_value")
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, decimal_value).count()
    )
    weighted_values = value_counts.select(
        "*",
        F.posexplode(draw_weights("count", F.xxhash64(*keys, "_value"))).alias(
            "_draw", "_weight"
        ),
    )
    weighted_sum = F.sum(
        F.col("_value") * F.col("_weight").cast("decimal(15, 0)")
    ).cast("double")
    means = weighted_values.groupBy(*keys, "_draw").agg(
        F.sum("_weight").alias("count"),
        F.try_divide(weighted_sum, F.sum("_weight")).alias("mean"),
    )
    is_observed = F.col("_draw") == 0
    tail_prob = (1 - confidence) / 2
    bounds = F.percentile(
        F.when(~is_observed, F.col("mean")), [tail_prob, 1 - tail_prob]
    )
    observed_stats = [
        F.max(F.when(is_observed, F.col(name))).alias(name)
        for name in ("count", "mean")
    ]
    return means.groupBy(*keys).agg(
        *observed_stats, bounds[0].alias("low"), bounds[1].alias("high")
    )
