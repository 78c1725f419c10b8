"""Batch generation of chat replies and of answers to questions about the papers."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.aggregates import collect_in_order
from paperloom.functions.json_text import parse_typed_object
from paperloom.functions.text import is_not_blank
from paperloom.jobs.answers import ANSWERS, LATEST_PAPER_ANSWERS, add_answer_keys
from paperloom.jobs.model_client import ModelClient
from paperloom.models.prompts import (
    PARTIAL_REQUEST_PROMPT,
    SYSTEM_PROMPT,
    TABLE_REQUEST_PROMPT,
)
from paperloom.operators.conversations import message, prepend_system_prompt
from paperloom.operators.joins import lookup, prefilter_by_keys, with_opaque_column
from paperloom.operators.paper_requests import with_answers, with_resolved_requests
from paperloom.operators.profiles import TableProfile, find_mentioned_values
from paperloom.schemas import REQUEST_FIELDS
from paperloom.search.hybrid import HybridSearch
from paperloom.session import materialize


def generate_replies(
    requests: DataFrame, client: ModelClient, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Generate one reply per request. ``status`` is 'ok', 'failed', or 'invalid' for a request without messages."""
    turns = F.transform(
        "messages",
        lambda turn: message(turn["role"], F.coalesce(turn["content"], F.lit(""))),
    )
    history = F.when(
        F.array_size("messages") > 0, prepend_system_prompt(system_prompt, turns)
    )
    histories = (
        requests.select("request_id", "messages")
        .distinct()
        .select("request_id", history.alias("history"))
    )
    status = (
        F.when(F.col("history").isNull(), "invalid")
        .when(F.col("reply").isNull(), "failed")
        .otherwise("ok")
    )
    message_count = F.coalesce(F.array_size("history"), F.lit(0))
    replies = client.chat(histories, F.col("history"))
    return replies.select(
        "request_id",
        message_count.alias("messages_sent"),
        status.alias("status"),
        "reply",
    )


def passage() -> Column:
    """Serialize a chunk as JSON for the model prompt."""
    return F.to_json(F.struct("paper_id", "text"))


def format_paper_line() -> Column:
    """Serialize a paper's metadata as JSON for the model prompt."""
    return F.to_json(F.struct("paper_id", "title", "published"))


def collect_paper_chunks(chunks: DataFrame, papers: DataFrame) -> DataFrame:
    """Collect the chunks of each paper in ``papers``, in reading order, as ``hits`` with ``id`` and ``passage``."""
    paper_chunks = prefilter_by_keys(chunks, papers, ["paper_id"]).join(
        papers, "paper_id", "left_semi"
    )
    hits = collect_in_order(
        F.struct("id", passage().alias("passage")), "digits", "chunk_id", "id"
    )
    return (
        paper_chunks.withColumn("digits", F.length("chunk_id"))
        .groupBy("paper_id")
        .agg(hits.alias("hits"))
    )


def answer_questions(
    questions: DataFrame,
    search: HybridSearch,
    client: ModelClient,
    system_prompt: str = SYSTEM_PROMPT,
) -> DataFrame:
    """Answer every non-blank question from its reranked hits, then store and return the answers.

    ``status`` is 'answered', 'no_context' or 'failed'. Answers are cached by question, system prompt, model and hits,
    so later runs call the model only if one of these has changed or the previous call failed.
    """
    queries = add_answer_keys(questions, client, system_prompt)
    hit = F.struct("id", "paper_id", passage().alias("passage"))
    hits = search.reranked(queries, columns=("id", "paper_id", "text"))
    hits_by_query = hits.groupBy("query_id").agg(
        collect_in_order(hit, "rank").alias("hits")
    )
    paper_ids = F.coalesce(F.array_distinct("hits.paper_id"), F.array())
    retrieved = queries.join(hits_by_query, "query_id", "left").withColumn(
        "paper_ids", paper_ids
    )
    return ANSWERS.refresh(
        retrieved, F.col("hits.passage"), client, system_prompt
    ).drop("action", "old")


def answer_from_latest_papers(
    questions: DataFrame,
    search: HybridSearch,
    papers: DataFrame,
    client: ModelClient,
    system_prompt: str = SYSTEM_PROMPT,
) -> DataFrame:
    """Like ``answer_questions``, but use all chunks of the latest paper on each question's topic as context.

    The status is 'no_paper' if there is none. After a sync, an answer is regenerated only if the paper or its chunk
    IDs or texts have changed. Each row includes the ``action`` taken and the ``old`` row; see ``AnswerTable.refresh``.
    """
    queries = add_answer_keys(questions, client, system_prompt)
    latest = materialize(search.latest_papers(queries, papers).drop("hits"))
    retrieved = queries.join(
        lookup(
            latest, collect_paper_chunks(search.corpus.chunks, latest), ["paper_id"]
        ),
        "query_id",
        "left",
    )
    context_lines = F.array_prepend("hits.passage", format_paper_line())
    return LATEST_PAPER_ANSWERS.refresh(retrieved, context_lines, client, system_prompt)


def parse_table_requests(
    questions: DataFrame, client: ModelClient, last_run: int | None = None
) -> DataFrame:
    """Parse each ``question`` into a ``request``, resolved against earlier questions in its ``conversation_id``.

    The model parses each distinct question once and extracts only explicitly stated fields. Follow-ups then inherit
    omitted fields in ``question_id`` order, so cost is linear in the number of questions. The request is null if the
    question is blank or requests nothing, or if the model call fails or its reply is invalid.
    """
    instructions = "\n".join(
        [PARTIAL_REQUEST_PROMPT, json.dumps({"last_run": last_run})]
    )
    conversation = F.array(
        message("system", instructions), message("user", F.col("question"))
    )
    replies = client.chat(questions, F.when(is_not_blank("question"), conversation))
    parsed = with_opaque_column(
        replies, "request", parse_typed_object("reply", REQUEST_FIELDS)
    )
    return with_resolved_requests(
        materialize(parsed.select(*questions.drop("request").columns, "request"))
    )


def answer_table_questions(
    questions: DataFrame,
    papers: DataFrame,
    client: ModelClient,
    profile: TableProfile | None = None,
) -> DataFrame:
    """Answer free-form questions about the paper table with result rows, as ``paper_requests.with_answers`` does.

    Questions have a ``query_text``; follow-ups list the preceding texts in the ``earlier`` array. The model only
    produces a structured request, and its output is never executed as code. If a table ``profile`` is given, the
    prompt includes sample values for each column and any stored values that the question mentions.
    """
    output_columns = questions.drop("earlier").columns
    instructions = F.lit(TABLE_REQUEST_PROMPT)
    if profile is not None:
        mentions = find_mentioned_values(
            questions.select("query_text").distinct(), "query_text", profile.dictionary
        )
        mention_list = collect_in_order(
            F.to_json(F.struct("column_name", "value")), "column_name"
        ).alias("_named")
        questions = lookup(
            questions, mentions.groupBy("query_text").agg(mention_list), ["query_text"]
        )
        instructions = F.concat_ws(
            "\n",
            instructions,
            F.lit(_format_column_examples(profile.examples)),
            "_named",
        )
    history = (
        F.coalesce(F.array_compact("earlier"), F.array())
        if "earlier" in questions.columns
        else F.array()
    )
    turns = F.transform(
        F.concat(history, F.array("query_text")), lambda text: message("user", text)
    )
    conversation = F.array_prepend(turns, message("system", instructions))
    replies = client.chat(questions, F.when(is_not_blank("query_text"), conversation))
    parsed = with_opaque_column(
        replies, "request", parse_typed_object("reply", REQUEST_FIELDS)
    )
    return with_answers(parsed.select(*output_columns, "request"), papers)


def _format_column_examples(examples: DataFrame) -> str:
    """Format the sample values as one JSON line per column."""
    by_column = examples.groupBy(F.col("column_name").alias("examples_of"))
    lines = by_column.agg(
        collect_in_order(F.col("value"), "position").alias("values")
    ).select(F.to_json(F.struct("*")))
    return "\n".join(sorted(line for [line] in lines.collect()))
