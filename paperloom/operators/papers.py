"""Queries over the append-only paper table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.times import unpack_date
from paperloom.operators.groups import latest_by

_WRITE_ORDER = ("processed", "ingest_ts")


def get_current_papers(papers: DataFrame, *columns: str) -> DataFrame:
    """Return ``paper_id`` and the given columns from the latest record of each paper."""
    return latest_by(
        papers.select("paper_id", *columns, *_WRITE_ORDER), ["paper_id"], _WRITE_ORDER
    ).drop(*_WRITE_ORDER)


def select_paper_metadata(papers: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the paper metadata denormalized onto every chunk: title, summary, comma-separated authors and date."""
    return papers.select(
        "paper_id",
        "title",
        "summary",
        F.concat_ws(", ", "authors").alias("authors"),
        *unpack_date(F.col("published")),
        *extra_columns,
    )


def get_current_metadata(papers: DataFrame) -> DataFrame:
    """Apply ``select_paper_metadata`` to the latest record of each paper."""
    return select_paper_metadata(
        get_current_papers(papers, "title", "summary", "authors", "published")
    )


def get_newest_papers(papers: DataFrame, count: int, *columns: str) -> DataFrame:
    """Return the ``count`` most recently published papers with a 1-based ``rank``. Ties go to the smaller id."""
    dated_df = get_current_papers(papers, "published", *columns).filter(
        F.col("published").isNotNull()
    )
    newest_df = dated_df.orderBy(F.desc("published"), "paper_id").limit(count)
    sorted_papers = F.sort_array(
        F.collect_list(
            F.struct((-F.col("published")).alias("_age"), *newest_df.columns)
        )
    )
    return (
        newest_df.agg(sorted_papers.alias("papers"))
        .select(F.posexplode("papers").alias("place", "paper"))
        .select((F.col("place") + 1).alias("rank"), "paper.*")
        .drop("_age")
    )


def explode_authors(papers: DataFrame) -> DataFrame:
    """Return one row per paper and distinct non-null ``author``."""
    exploded_df = papers.withColumn(
        "author", F.explode(F.array_distinct("authors"))
    ).drop("authors")
    return exploded_df.filter(F.col("author").isNotNull())


def get_newest_paper_authors(papers: DataFrame, count: int) -> DataFrame:
    """Return the authors of the ``count`` most recently published papers, with their paper counts and ids."""
    return (
        explode_authors(get_newest_papers(papers, count, "authors"))
        .groupBy("author")
        .agg(
            F.count("*").alias("papers"),
            F.sort_array(F.collect_list("paper_id")).alias("paper_ids"),
        )
    )


def summarize_author_activity(papers: DataFrame) -> DataFrame:
    """Return each author's paper count, first and last publication times, and latest paper."""
    published = F.col("published")
    newest_first = F.when(published.isNotNull(), F.struct(-published, "paper_id"))
    return (
        explode_authors(get_current_papers(papers, "authors", "published"))
        .groupBy("author")
        .agg(
            F.count("*").alias("papers"),
            F.min(published).alias("first_published"),
            F.max(published).alias("last_published"),
            F.min_by("paper_id", newest_first).alias("latest_paper_id"),
        )
    )
