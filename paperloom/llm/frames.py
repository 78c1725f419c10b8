"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from paperloom.operators.joins import lookup
from paperloom.session import materialize, ship_package

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_NUM_SALTS = 1024


def configure_text_batches(spark: SparkSession) -> None:
    """Prepare a session for Python tasks on full texts, limiting Arrow batches to 4 MB unless already configured.

    Several copies of each batch are held off-heap, so Spark's default size can run a small executor out of memory.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 1 << 22)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def unpack_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the original columns from ``row`` and append ``added_cols``, replacing any with the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in original_cols], *added_cols
    )


def sample_by_hash(df: DataFrame, hash_col: Column, num_rows: int) -> DataFrame:
    """Sample about ``num_rows`` rows with the smallest 64-bit ``hash_col`` values, or all rows if there are fewer.

    Counts the DataFrame and filters on a threshold, since a sort with a limit would send ``num_rows`` rows from every
    partition to a single task.
    """
    return df.filter(hash_col / 2.0**64 + 0.5 <= num_rows / max(df.count(), 1))


def with_salt(df: DataFrame, *salt_cols: str) -> DataFrame:
    """Add ``salt``, a hash of ``salt_cols`` used to split skewed groups."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.lit(_NUM_SALTS)).cast("short")
    )


def salted_group_totals(salted_df: DataFrame, key: str, *totals: Column) -> DataFrame:
    """Aggregate ``totals`` per key and replicate the result for each ``salt`` present in that group.

    Joining back on key and salt distributes hot keys without having to detect them first. A group's totals are never
    replicated more times than it has rows.
    """
    totals_df = salted_df.groupBy(key).agg(*totals, F.collect_set("salt").alias("salt"))
    return totals_df.withColumn("salt", F.explode("salt"))


def with_totals(members: DataFrame, key: str, *totals: Column) -> DataFrame:
    """Add per-key totals to each row, like a window aggregate but salted by ``doc_id`` to avoid skew."""
    salted_df = with_salt(members, "doc_id")
    return salted_df.join(
        salted_group_totals(salted_df, key, *totals), [key, "salt"]
    ).drop("salt")


def hash_prefix(spark: SparkSession, hash_col: str) -> Column:
    """Return enough leading bits of a 64-bit hash to give each shuffle partition several slices."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return F.shiftright(hash_col, 64 - (8 * num_partitions).bit_length())


def with_preceding_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``amount`` per key, for groups of any size.

    The input's ``slice`` column must be non-decreasing in ``order_by`` order. Slices are summed in parallel, and only
    their totals are combined. Keys must not be null. The input is evaluated twice.
    """

    def exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    slice_totals = df.groupBy(*keys, "slice").agg(F.sum(amount).alias("total"))
    slice_offset = exclusive_prefix_sum(
        F.col("total"), Window.partitionBy(*keys).orderBy("slice")
    )
    offsets_df = slice_totals.select("slice", *keys, slice_offset.alias("carried"))
    local_sums_df = df.withColumn(
        "preceding",
        exclusive_prefix_sum(
            amount, Window.partitionBy("slice", *keys).orderBy(*order_by)
        ),
    )
    joined_df = lookup(local_sums_df, offsets_df, ["slice", *keys])
    return joined_df.withColumn(
        "preceding", F.col("preceding") + F.col("carried")
    ).drop("slice", "carried")


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregated DataFrame, coalesced to one file per core instead of one per shuffle partition."""
    return materialize(
        summary.coalesce(summary.sparkSession.sparkContext.defaultParallelism)
    )


def with_global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``rank``, a zero-based global row number in the given order, without moving all rows to one partition."""
    sliced_df = materialize_fn(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
    return with_preceding_total(sliced_df, [], order_by, F.lit(1)).withColumnRenamed(
        "preceding", "rank"
    )
