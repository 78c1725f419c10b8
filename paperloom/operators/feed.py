"""Paper feed transformations. Polls contain duplicates and corrections, so a paper's latest listing is authoritative."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.identifiers import short_paper_id
from paperloom.functions.times import pack_minute, packed_minute_to_timestamp
from paperloom.operators.groups import latest_by
from paperloom.operators.joins import prefilter_by_keys

# The feed's category for artificial intelligence.
DEFAULT_CATEGORY = "cs.AI"

LISTING_ORDER = ("listed_at", "entry_id")


def listings(feed: DataFrame) -> DataFrame:
    """Map feed entries to the paper table's format: short id, author names and yyyyMMddHHmm publication time."""
    return feed.select(
        short_paper_id("entry_id").alias("paper_id"),
        "title",
        F.col("authors.name").alias("authors"),
        "summary",
        "pdf_url",
        pack_minute("published").alias("published"),
        "categories",
        *LISTING_ORDER,
    )


def in_category(category: str) -> Column:
    return F.array_contains("categories", category).eqNullSafe(True)


def filter_latest_listings(listings_df: DataFrame, condition: Column) -> DataFrame:
    """Return papers whose latest listing matches ``condition``. Only the keys of non-matching listings are shuffled."""
    details = F.when(
        condition, F.struct("title", "authors", "summary", "pdf_url", "published")
    ).alias("details")
    latest = latest_by(
        listings_df.select("paper_id", *LISTING_ORDER, details),
        ["paper_id"],
        LISTING_ORDER,
    )
    return latest.filter(F.col("details").isNotNull()).select("paper_id", "details.*")


def get_papers_submitted_between(
    feed: DataFrame, start: int, end: int, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return the category's papers published from ``start`` to ``end`` (yyyyMMddHHmm), using the feed as of ``end``.

    Only papers with a listing in that range are resolved, starting from the earliest such listing. Both bounds are
    pushed down to the scan, so older polls in a columnar feed are skipped.
    """
    snapshot = feed.filter(pack_minute("listed_at") <= end)
    start_ts = packed_minute_to_timestamp(start)
    in_range = in_category(category) & F.col("published").between(start, end)
    candidates = listings(
        snapshot.filter(start_ts.isNull() | (F.col("published") >= start_ts))
    ).filter(in_range)
    min_listed_micros = candidates.agg(F.unix_micros(F.min("listed_at"))).first()[0]
    recent_feed = snapshot.filter(
        F.col("listed_at")
        >= F.timestamp_micros(F.lit(min_listed_micros).cast("bigint"))
    )
    return filter_latest_listings(
        prefilter_by_keys(listings(recent_feed), candidates, ["paper_id"]), in_range
    )


def get_papers_submitted_before(
    feed: DataFrame, end: int, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return the category's papers published before ``end`` (yyyyMMddHHmm), including late-arriving listings."""
    return filter_latest_listings(
        listings(feed), in_category(category) & (F.col("published") < end)
    )
