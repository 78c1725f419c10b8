"""Research assistant agent, with tools to search and read papers and to query the paper table."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.aggregates import collect_in_order
from paperloom.jobs.agent import MAX_STEPS, AgentLoop, ChatAgent
from paperloom.jobs.generation import (
    answer_table_questions,
    format_paper_line,
    passage,
    collect_paper_chunks,
)
from paperloom.jobs.model_client import ModelClient
from paperloom.jobs.run_traces import store_run_traces
from paperloom.models.prompts import FIND_LATEST_PAPER, READ_PAPER, SYSTEM_PROMPT
from paperloom.operators.conversations import message
from paperloom.operators.groups import top_k
from paperloom.operators.joins import lookup
from paperloom.operators.profiles import TableProfile
from paperloom.operators.tools import Tool, calls_to_questions, build_search_tool
from paperloom.search.hybrid import HybridSearch, with_chunk_columns
from paperloom.search.keywords import Corpus, keyword_hits
from paperloom.search.ranking import SearchFilter
from paperloom.session import materialize
from paperloom.sources.storage import HadoopPath


def hybrid_search_tool(search: HybridSearch) -> Tool:
    """Build a passage search tool from a search that can embed queries. Calls may filter on its filter columns."""
    search, filters = _with_dynamic_filters(search)
    return build_search_tool(
        lambda queries: search.reranked(queries, ("paper_id", "text")),
        passage(),
        filters,
    )


def keyword_search_tool(corpus: Corpus, num_hits: int = HybridSearch.hits) -> Tool:
    """Build a BM25-only passage search tool, for a corpus whose embedding model is unavailable."""
    return build_search_tool(
        lambda queries: with_chunk_columns(
            keyword_hits(queries, corpus, num_hits), corpus.chunks
        ),
        passage(),
    )


def latest_paper_tools(search: HybridSearch, papers: DataFrame) -> list[Tool]:
    """Build tools to find the latest paper on a topic and to read a paper. Without an embedder, search is keyword-only."""
    search, filters = _with_dynamic_filters(search)

    def find_latest_paper(calls: DataFrame) -> DataFrame:
        questions = calls_to_questions(calls, "topic", filters).withColumn(
            "query_vector", F.lit(None).cast("array<float>")
        )
        latest = search.latest_papers(questions, papers)
        return latest.select(
            F.col("query_id").alias("call_key"),
            F.array(format_paper_line()).alias("result"),
        )

    def read_paper(calls: DataFrame) -> DataFrame:
        matched = calls.join(
            collect_paper_chunks(search.corpus.chunks, calls), "paper_id"
        )
        return matched.select("call_key", F.col("hits.passage").alias("result"))

    find_description = "gives the id, title and date of the newest paper on a topic"
    return [
        Tool(
            FIND_LATEST_PAPER,
            find_description,
            {"topic": "string"} | filters,
            find_latest_paper,
            optional=list(filters),
        ),
        Tool(
            READ_PAPER,
            "gives all passages of a paper in reading order",
            {"paper_id": "string"},
            read_paper,
        ),
    ]


def table_tool(
    papers: DataFrame, client: ModelClient, profile: TableProfile | None = None
) -> Tool:
    """Build a tool that queries the paper table and returns JSON lines, newest papers or most prolific authors first.

    Calls paginate with ``rows`` and ``offset``. The first line reports the total row count.
    """

    def query_table(calls: DataFrame) -> DataFrame:
        offset = F.greatest("offset", F.lit(0))
        end = F.coalesce(F.try_add(offset, "rows"), F.lit(2**31 - 1))
        queries = calls.withColumns({"offset": offset, "end": end}).withColumnRenamed(
            "question", "query_text"
        )
        results = materialize(answer_table_questions(queries, papers, client, profile))
        order = [F.desc("published"), F.desc("papers"), "paper_id", "author"]
        ranked = top_k(
            results, ["call_key"], order, queries.agg(F.max("end")).first()[0] or 0
        )
        line = F.to_json(F.struct("paper_id", "title", "published", "author", "papers"))
        pages = ranked.filter(
            (F.col("rank") > F.col("offset")) & (F.col("rank") <= F.col("end"))
        ).groupBy("call_key")
        totals = results.groupBy("call_key", "status").agg(
            F.count("*").alias("total_rows")
        )
        lines = F.concat(
            F.array(F.to_json(F.struct("total_rows"))), F.coalesce("page", F.array())
        )
        return totals.join(
            pages.agg(collect_in_order(line, "rank").alias("page")), "call_key", "left"
        ).select(
            "call_key",
            F.when(F.col("status") == "answered", lines)
            .otherwise(F.array("status"))
            .alias("result"),
        )

    description = "lists or counts papers, or names their authors, by topic, author, date or recency"
    arguments = {"question": "string", "rows": "int", "offset": "int"}
    return Tool(
        "ask_paper_table", description, arguments, query_table, optional=["offset"]
    )


def ask_agent(
    questions: DataFrame,
    agent: ChatAgent,
    system_prompt: str = SYSTEM_PROMPT,
    run_id: str = "local",
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Run the agent once per distinct ``question`` and add the columns of ``AgentLoop.outcomes`` to each row.

    Histories are stored in the lake under ``agent_runs``, and the run is traced in ``run_traces`` and ``run_spans``.
    An interrupted run resumes after its last step when restarted with the same id, questions, prompt, model and
    tools. Rerunning a completed run starts a new attempt.
    """
    spark = questions.sparkSession
    turns = F.array(message("user", F.col("question")))
    requests = questions.withColumn("request_id", F.sha2("question", 256))
    questions_hash = (
        requests.select("request_id")
        .distinct()
        .agg(F.bit_xor(F.xxhash64("request_id")))
        .first()[0]
    )
    run_config = repr(
        [
            run_id,
            questions_hash,
            system_prompt,
            agent.client.model.name,
            [tool.spec for tool in agent.tools],
        ]
    )
    run_name = "-".join(
        [
            "run",
            *re.findall(r"\w+", run_id),
            hashlib.sha256(run_config.encode()).hexdigest()[:16],
        ]
    )
    run_path = agent.client.lake.path("agent_runs", run_name)
    attempt = max(len(HadoopPath(spark, run_path).names()), 1)
    loop = AgentLoop(spark, f"{run_path}/{attempt}")
    if loop.has_ended:
        attempt += 1
        loop = AgentLoop(spark, f"{run_path}/{attempt}")
    outcomes = loop.run(
        requests.withColumn("messages", turns), agent, system_prompt, max_steps
    )
    store_run_traces(agent.client.lake, loop, f"{run_name}-{attempt}")
    return lookup(requests, outcomes, ["request_id"]).drop("request_id")


def _with_dynamic_filters(search: HybridSearch) -> tuple[HybridSearch, dict[str, str]]:
    """Return a copy of the search that takes filter values from each call, and the data type of each filter column."""
    filters = dict(search.corpus.chunks.select(*search.search_filter.values).dtypes)
    return replace(search, search_filter=SearchFilter.on(*filters)), filters
