"""Plans that reconstruct, resume and validate agent requests and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import is_not_blank
from paperloom.jobs import assistant
from paperloom.jobs.agent import MAX_STEPS, AgentLoop, ChatAgent, RecordedAgent
from paperloom.jobs.generation import generate_replies
from paperloom.jobs.model_client import ModelClient
from paperloom.jobs.monitoring import log_requests
from paperloom.jobs.run_traces import store_run_traces
from paperloom.jobs.tables import RUN_SPANS
from paperloom.models import offline
from paperloom.models.prompts import SERVED_PROMPT
from paperloom.operators import conversations, tools
from paperloom.operators.tasks import CallLimits
from paperloom.plans.indexing import bootstrap_index
from paperloom.plans.retrieval import TOP_K
from paperloom.search.hybrid import HybridSearch
from paperloom.search.keywords import ChunkTable, keyword_hits
from paperloom.session import new_scratch_folder
from paperloom.sources.dataset import Dataset
from paperloom.sources.lake import Lake


def _read_requests_and_events(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, folder)
    return dataset.read("agent_requests"), dataset.read("response_events")


def assemble_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Build each request's full message history, one row per entry."""
    return conversations.build_message_histories(
        *_read_requests_and_events(spark, folder), SERVED_PROMPT
    )


def next_action(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each request is complete, is waiting for a tool result or needs a model call."""
    return conversations.get_next_actions(*_read_requests_and_events(spark, folder))


def completed_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each request's event stream into its response."""
    return conversations.build_completed_responses(
        *_read_requests_and_events(spark, folder)
    )


def final_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's last output item, which is the input to the scorers."""
    last_items = conversations.get_last_items(
        Dataset(spark, folder).read("response_events"), "type", "content"
    )
    return last_items.withColumnsRenamed({"type": "item_type", "content": "answer"})


def tool_call_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return every tool call with its parsed primary argument and result text."""
    calls = tools.with_primary_argument(
        conversations.tool_calls(Dataset(spark, folder).read("response_events"))
    )
    return calls.select(
        "request_id", "seq", "call_id", "tool_name", "argument", "answered", "result"
    )


def tool_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Execute all pending tool calls with the chunk search and paper lookup tools."""
    dataset = Dataset(spark, folder)
    corpus = ChunkTable(dataset.read_spread("indexed_chunks"))
    search_tool = tools.build_search_tool(
        lambda queries: keyword_hits(queries, corpus, TOP_K)
    )
    agent_tools = [search_tool, tools.build_paper_tool(dataset.read("papers"))]
    pending_calls = conversations.tool_calls(dataset.read("response_events")).filter(
        ~F.col("answered")
    )
    return tools.dispatch_tool_calls(
        pending_calls.drop("answered", "result"), agent_tools
    ).drop("arguments")


def agent_tool_loop(
    spark: SparkSession, folder: str, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Replay the recorded responses through the agent loop and return each request's outcome."""
    requests, events = _read_requests_and_events(spark, folder)
    loop = AgentLoop(spark, new_scratch_folder(spark, "agent"))
    return loop.run(requests, RecordedAgent(events, max_steps), max_steps=max_steps)


def agent_run_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the agent loop, store a trace per request, and return the spans for the loop and its calls."""
    (requests, events), lake = _read_requests_and_events(spark, folder), Lake.scratch(
        spark
    )
    loop = AgentLoop(spark, lake.path("replay"))
    loop.run(requests, RecordedAgent(events), SERVED_PROMPT)
    store_run_traces(lake, loop, "replay", requests)
    spans = (
        lake.table(RUN_SPANS)
        .read()
        .withColumn("parent_step", F.when(F.col("parent_id").isNotNull(), 0))
    )
    detail_columns = "name", "span_type", "status", "messages_sent", "tool_name"
    return spans.select("request_id", "step", "parent_step", *detail_columns)


def agent_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the agent on every non-blank question, with tools to search papers, read them and query the paper table."""
    dataset = Dataset(spark, folder)
    writer_client = ModelClient.for_trial(spark, offline.WRITER)
    corpus = bootstrap_index(dataset, with_keywords=True)
    papers = dataset.read("papers")
    agent_tools = [
        assistant.keyword_search_tool(corpus),
        assistant.table_tool(papers, writer_client),
    ]
    agent = ChatAgent(
        writer_client,
        agent_tools + assistant.latest_paper_tools(HybridSearch(corpus), papers),
    )
    questions = dataset.read("questions").select(
        "query_id", F.col("query_text").alias("question")
    )
    return assistant.ask_agent(questions.filter(is_not_blank("question")), agent).drop(
        "question"
    )


def batch_generate(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a reply to every request, using a model that rate-limits some calls."""
    model = offline.FlakyModel(offline.WRITER, refuses=10)
    client = ModelClient(
        Lake.scratch(spark), model, CallLimits(attempts=5, first_wait=0.001)
    )
    return generate_replies(Dataset(spark, folder).read("agent_requests"), client)


def inference_log(spark: SparkSession, folder: str, prefix: str = "agent") -> DataFrame:
    """Log every served request with its response, and return the log table."""
    log = log_requests(
        Lake.scratch(spark), prefix, *_read_requests_and_events(spark, folder)
    ).read()
    return log.select(
        "request_id", "request_date", *log.drop("request_id", "request_date").columns
    )


def correlation_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return session and request ids for all requests, generating any that the caller omitted."""
    return conversations.resolve_correlation_ids(
        Dataset(spark, folder).read("agent_requests")
    )


def trace_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the trace tags and metadata for each request."""
    return conversations.extract_trace_attributes(
        Dataset(spark, folder).read("agent_requests")
    )


def citation_grounding(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the papers cited in each answer exist and appear in that request's tool results."""
    dataset = Dataset(spark, folder)
    return conversations.check_citation_grounding(
        dataset.read("response_events"), dataset.read("papers")
    )
