"""Batch evaluation of structured requests against the paper table.

A request's non-date filters form its *subject*. Papers are matched once per distinct subject and ranked newest first.
Each request then maps to a range of ranks, so a (request, paper) row is only produced when the paper is in the
request's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import distinct_terms, fingerprint, strip, terms
from paperloom.operators.joins import lookup, join_on_rarest_item, union_all
from paperloom.operators.papers import explode_authors, get_current_papers
from paperloom.operators.sequences import (
    sequence_slices,
    with_preceding_max,
    with_preceding_sum,
)
from paperloom.session import materialize

# Supported result types for a request.
REQUEST_KINDS = ("papers", "authors", "count")

# A paper's age is the bitwise complement of its publication minute. Undated papers sort as the oldest.
_YOUNGEST, _UNDATED = -(2**63), 2**63 - 1
_OPENING, _PAPER, _CLOSING = range(3)
_BLOCK_BITS = 6


def with_resolved_requests(questions: DataFrame) -> DataFrame:
    """Forward-fill null ``request`` fields within each conversation. Empty requests are not filled and become null."""
    request = F.col("request")
    field_names = questions.schema["request"].dataType.names
    fill_columns = {
        f"_{name}": F.when(
            request[name].isNotNull(),
            F.struct("question_id", request[name].alias("value")),
        )
        for name in field_names
    }
    slices = sequence_slices("question_id")
    history_df = with_preceding_max(
        questions, ["conversation_id"], slices, ["question_id"], **fill_columns
    )
    resolved = F.struct(
        *[
            F.coalesce(request[name], f"_{name}.value").alias(name)
            for name in field_names
        ]
    )
    return history_df.withColumn(
        "request", F.when(F.to_json(request) != "{}", resolved)
    ).drop(*fill_columns)


def with_answers(questions: DataFrame, papers: DataFrame) -> DataFrame:
    """Join each question to the result rows of its ``request``, and serialize the request to JSON.

    Every question gets at least one row. ``status`` is 'answered', 'no_rows', or 'not_understood' if the request is
    null, has an unknown kind or asks for fewer than one paper.
    """
    request = F.col("request").withField("kind", F.lower("request.kind"))
    is_valid = request["kind"].isin(*REQUEST_KINDS) & (
        F.coalesce(request["newest"], F.lit(1)) > 0
    )
    validated_df = materialize(
        questions.withColumn("request", F.when(is_valid, request))
    )
    results_df = answer_requests(
        validated_df.filter(F.col("request").isNotNull()), papers
    )
    is_empty = F.col("paper_id").isNull() & F.col("papers").isNull()
    status = (
        F.when(F.col("request").isNull(), "not_understood")
        .when(is_empty, "no_rows")
        .otherwise("answered")
    )
    return lookup(validated_df, results_df, ["request"]).select(
        *validated_df.drop("request").columns,
        F.to_json("request").alias("request"),
        status.alias("status"),
        *results_df.drop("request").columns,
    )


def answer_requests(requests: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the result rows for each distinct ``request``, a struct of ``schemas.REQUEST_FIELDS``.

    A request selects papers whose id, URL or path equals its ``paper_id``, whose title or summary contains all its
    topic terms, and that were published within its date range, optionally limited to the ``newest`` of these. The
    author filter matches a full name or one word of it, case-insensitively. The result is one row per paper
    (``paper_id``, ``title``, ``published``), one row per ``author`` with a ``papers`` count, or a single row with the
    ``papers`` count.
    """
    request = F.col("request")
    kind = F.col("request.kind")
    required_keys = _build_search_keys(
        request["topic"],
        F.array(_normalize_name(request["author"])),
        F.array(strip(request["paper_id"])),
    )
    distinct_df = (
        requests.select("request")
        .distinct()
        .withColumn("needed", F.sort_array(required_keys))
    )
    requests = materialize(distinct_df.withColumn("subject", fingerprint("needed")))
    current_df = materialize(
        get_current_papers(
            papers, "title", "summary", "authors", "published", "pdf_url", "volume_path"
        )
    )
    ranked_df = materialize(
        _rank_papers_and_bounds(
            requests, materialize(_match_papers_to_subjects(requests, current_df))
        )
    )

    start = F.min("place")
    end = F.least(F.max("place"), F.min("place") + F.first(request["newest"]))
    ranges_df = ranked_df.dropna(subset=["request"]).groupBy("request", "subject")
    ranges_df = ranges_df.agg(
        start.alias("first"), (end - 1).alias("last"), (end - start).alias("papers")
    )
    selected_df = _range_join_papers(
        ranges_df.filter((kind != "count") & (F.col("papers") > 0)),
        ranked_df.dropna(subset=["paper_id"]),
    )
    selected_df = lookup(selected_df, current_df, ["paper_id"])
    return union_all(
        [
            selected_df.filter(kind == "papers").select(
                "request", "paper_id", "title", "published"
            ),
            explode_authors(selected_df.filter(kind == "authors"))
            .groupBy("request", "author")
            .agg(F.count("*").alias("papers")),
            ranges_df.filter(kind == "count").select("request", "papers"),
        ]
    )


def _normalize_name(name: Column) -> Column:
    return F.nullif(F.array_join(terms(name), " "), F.lit(""))


def _build_search_keys(text: Column, names: Column, identifiers: Column) -> Column:
    """Build an array of distinct search keys such as 'vector', 'by:ann lee' and 'is:2603.00001v1'."""

    def add_prefix(values: Column, prefix: str) -> Column:
        return F.transform(
            F.coalesce(F.array_compact(values), F.array()),
            lambda value: F.concat(F.lit(prefix), value),
        )

    return F.array_distinct(
        F.concat(
            distinct_terms(text),
            add_prefix(names, "by:"),
            add_prefix(identifiers, "is:"),
        )
    )


def _match_papers_to_subjects(
    requests: DataFrame, current_papers: DataFrame
) -> DataFrame:
    subjects_df = requests.select("subject", "needed").distinct()
    names = F.concat(
        F.transform("authors", _normalize_name), terms(F.concat_ws(" ", "authors"))
    )
    search_keys = _build_search_keys(
        F.concat_ws(" ", "title", "summary"),
        names,
        F.array("paper_id", "pdf_url", "volume_path"),
    )
    paper_keys_df = current_papers.select(
        "paper_id", "published", search_keys.alias("facts")
    )
    candidates_df = join_on_rarest_item(
        paper_keys_df, "paper_id", "facts", subjects_df, "subject", "needed"
    )
    has_all_keys = F.size(F.array_except("needed", "facts")) == 0
    matches_df = candidates_df.filter(has_all_keys).select(
        "subject", "paper_id", "published"
    )
    if match_all_row := subjects_df.filter(F.size("needed") == 0).first():
        return matches_df.union(
            current_papers.select(
                F.lit(match_all_row["subject"]), "paper_id", "published"
            )
        )
    return matches_df


def _rank_papers_and_bounds(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Union each subject's papers with each request's two date bounds. ``place`` counts the preceding papers."""
    since = F.col("request.published_from")
    until = F.col("request.published_to")
    min_age = F.coalesce(F.bitwise_not(until), F.lit(_YOUNGEST))
    max_age = F.coalesce(
        F.bitwise_not(since), F.when(until.isNull(), _UNDATED).otherwise(_UNDATED - 1)
    )

    def make_bound(age: Column, side: int) -> Column:
        return F.struct(age.alias("age"), F.lit(side).alias("side"))

    bounds = F.array(
        make_bound(min_age, _OPENING),
        F.greatest(make_bound(min_age, _OPENING), make_bound(max_age, _CLOSING)),
    )
    paper_ages_df = matches.withColumns(
        {
            "age": F.coalesce(F.bitwise_not("published"), F.lit(_UNDATED)),
            "side": F.lit(_PAPER),
        }
    )
    merged_df = union_all(
        [
            paper_ages_df.drop("published"),
            requests.select("subject", "request", F.inline(bounds)),
        ]
    )
    is_paper = (F.col("side") == _PAPER).cast("int")
    return with_preceding_sum(
        merged_df,
        ["subject"],
        sequence_slices("age"),
        ["age", "side", "paper_id"],
        place=is_paper,
    )


def _range_join_papers(ranges: DataFrame, papers: DataFrame) -> DataFrame:
    """Return every ``paper_id`` in each request's rank range, using a binned range join."""
    blocks = F.sequence(
        F.shiftright("first", _BLOCK_BITS), F.shiftright("last", _BLOCK_BITS)
    )
    binned_df = papers.select(
        "subject",
        "paper_id",
        "place",
        F.shiftright("place", _BLOCK_BITS).alias("block"),
    )
    joined_df = ranges.withColumn("block", F.explode(blocks)).join(
        binned_df, ["subject", "block"]
    )
    return joined_df.filter(
        F.col("place").between(F.col("first"), F.col("last"))
    ).select("request", "paper_id")
