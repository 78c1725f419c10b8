"""Reports on chunk lengths and on the paper table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.jobs.generation import parse_table_requests
from paperloom.jobs.model_client import ModelClient
from paperloom.jobs.monitoring import store_value_dictionary
from paperloom.models import offline
from paperloom.operators import lengths, paper_requests, papers, profiles
from paperloom.operators.joins import union_all
from paperloom.operators.misspellings import MAX_DISTANCE, find_fuzzy_mentions
from paperloom.sources.dataset import Dataset
from paperloom.sources.lake import Lake


def _load_chunk_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return lengths.chunk_lengths(Dataset(spark, folder).read_spread("parsed_docs"))


def chunk_length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and proportion of text chunks in each of six length buckets."""
    return lengths.length_buckets(_load_chunk_lengths(spark, folder))


def chunk_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of chunk lengths."""
    return lengths.length_histogram(_load_chunk_lengths(spark, folder))


def chunk_length_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for chunk lengths."""
    return lengths.length_boxplot(_load_chunk_lengths(spark, folder))


def element_lengths_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts and length statistics per batch and element type, to detect parser drift."""
    return lengths.element_lengths_by_batch(
        Dataset(spark, folder).read_spread("parsed_docs")
    )


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate chunk length quantiles per publication month over the whole index."""
    return lengths.text_length_quantiles(
        Dataset(spark, folder).read("indexed_chunks"), ["year", "month"]
    )


def column_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return five example values for each paper column."""
    return profiles.column_examples(
        Dataset(spark, folder).read("papers"), profiles.EXAMPLE_COLUMNS
    )


def value_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the distinct values of the paper table's text columns, with their frequencies."""
    papers_df = Dataset(spark, folder).read("papers")
    return store_value_dictionary(
        Lake.scratch(spark), papers_df, profiles.DICTIONARY_COLUMNS
    )


def match_question_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dictionary values mentioned in each question about the paper table, ignoring case and punctuation."""
    questions = (
        Dataset(spark, folder).read("table_questions").select("question_id", "question")
    )
    matches = profiles.find_mentioned_values(
        questions, "question", value_dictionary(spark, folder)
    )
    return matches.select("question_id", "column_name", "value", "papers")


def match_misspelt_values(
    spark: SparkSession, folder: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fuzzy-match misspelt terms in each question about the paper table to dictionary values."""
    questions = (
        Dataset(spark, folder).read("table_questions").select("question_id", "question")
    )
    fuzzy_matches = find_fuzzy_mentions(
        questions, "question", value_dictionary(spark, folder), max_distance
    )
    return fuzzy_matches.select(
        "question_id", "column_name", "value", "distance", "papers"
    )


def paper_table_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result rows for each free-form question and follow-up, with the parsed request as JSON in ``reading``.

    A question that the model cannot parse yields a single row with ``kind`` set to 'unsupported'.
    """
    dataset = Dataset(spark, folder)
    client = ModelClient.for_trial(spark, offline.WRITER)
    papers_df = dataset.read("papers")
    questions = dataset.read("table_questions").drop("request")
    parsed = parse_table_requests(
        questions, client, papers_df.agg(F.max("processed")).first()[0]
    )
    requests = parsed.select(
        "question_id", "request", F.to_json("request").alias("reading"), "request.kind"
    )
    kind = (
        F.when(F.col("status") == "not_understood", "unsupported")
        .otherwise(F.lower("kind"))
        .alias("kind")
    )
    result_columns = "paper_id", "title", "published", "author", "papers"
    return paper_requests.with_answers(requests, papers_df).select(
        "question_id", "reading", kind, *result_columns
    )


def table_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result rows for each recorded paper table request, resolving follow-ups from their conversation."""
    dataset = Dataset(spark, folder)
    questions = paper_requests.with_resolved_requests(
        dataset.read("table_questions").drop("question")
    )
    return paper_requests.with_answers(questions, dataset.read("papers"))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each paper column, to decide whether a value dictionary is worth maintaining."""
    return profiles.approximate_profile(Dataset(spark, folder).read("papers"))


def latest_table_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each stored table, so that a run can record which data it used."""
    dataset = Dataset(spark, folder)
    return union_all(
        [
            profiles.get_latest_version(dataset.read("papers"), "papers", "processed"),
            profiles.get_latest_version(
                dataset.read("parsed_docs"), "parsed_docs", "processed"
            ),
            profiles.get_latest_version(
                dataset.read("chunk_changes"), "chunks", "commit_version"
            ),
        ]
    )


def latest_papers(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the most recently published papers."""
    latest_df = papers.get_newest_papers(
        Dataset(spark, folder).read("papers"), limit, "title"
    )
    return latest_df.select("rank", "paper_id", "title", "published")


def latest_paper_authors(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return the authors of the most recently published papers."""
    return papers.get_newest_paper_authors(Dataset(spark, folder).read("papers"), limit)


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paper count and latest paper for each author."""
    return papers.summarize_author_activity(Dataset(spark, folder).read("papers"))
