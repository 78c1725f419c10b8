"""Commands that run a file of questions against the search index, the paper table or the agent."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.cli.arguments import argument, output_option
from paperloom.environment import Environment
from paperloom.jobs import evaluation
from paperloom.jobs.assistant import ask_agent
from paperloom.jobs.generation import answer_from_latest_papers, answer_table_questions
from paperloom.search.hybrid import HybridSearch
from paperloom.search.ranking import NO_FILTER, SearchFilter
from paperloom.sources.files import read_questions

questions_argument = argument(
    "questions", help="text file, or folder of them, with one question per line"
)
git_sha_option = argument(
    "--git-sha", default="local", help="the commit under test (default: %(default)s)"
)
run_id_option = argument(
    "--run-id",
    default="local",
    help="the name to log the run under (default: %(default)s)",
)


@questions_argument
@argument(
    "--where",
    nargs="+",
    default=[],
    metavar="COLUMN=VALUE",
    help="search only the chunks with these values",
)
@argument(
    "--hits",
    type=int,
    default=HybridSearch.hits,
    help="chunks per question (default: %(default)s)",
)
@output_option
def search(env: Environment, questions: str, where: list[str], hits: int) -> DataFrame:
    """Retrieve the top-ranked chunks for each question."""
    questions_df = read_questions(env.spark, questions).distinct()
    queries_df = questions_df.withColumns(
        {"query_id": questions_df.question, "query_text": questions_df.question}
    )
    search_filter = SearchFilter(
        {
            column: F.lit(value)
            for column, value in (condition.split("=", 1) for condition in where)
        }
    )
    searcher = replace(
        env.search(search_filter),
        hits=hits,
        candidates=max(hits, HybridSearch.candidates),
    )
    return searcher.reranked(queries_df, ("id", "title", "text")).withColumnRenamed(
        "query_id", "question"
    )


@questions_argument
@output_option
def refresh_answers(env: Environment, questions: str) -> DataFrame:
    """Answer each question from the latest paper on its topic, regenerating only answers whose paper changed."""
    queries_df = (
        read_questions(env.spark, questions)
        .distinct()
        .withColumnRenamed("question", "query_text")
    )
    queries_df = queries_df.withColumn("query_id", F.xxhash64("query_text"))
    searcher = env.search(NO_FILTER)
    prompt = env.settings.system_prompt
    answers_df = answer_from_latest_papers(
        queries_df, searcher, env.papers(), env.writer, prompt
    ).join(queries_df, "query_id")
    return answers_df.select(
        F.col("query_text").alias("question"), "action", "status", "paper_id", "answer"
    )


@questions_argument
@output_option
def ask_table(env: Environment, questions: str) -> DataFrame:
    """Answer questions about the paper table with rows of papers, authors or counts."""
    queries_df = (
        read_questions(env.spark, questions)
        .distinct()
        .withColumnRenamed("question", "query_text")
    )
    answers_df = answer_table_questions(
        queries_df, env.papers(), env.writer, env.paper_profile()
    )
    return answers_df.withColumnRenamed("query_text", "question")


@questions_argument
@run_id_option
@output_option
def ask(env: Environment, questions: str, run_id: str) -> DataFrame:
    """Answer the questions with the tool-calling agent. An interrupted run resumes where it stopped."""
    return ask_agent(
        read_questions(env.spark, questions),
        env.agent(),
        env.settings.system_prompt,
        run_id,
    )


@questions_argument
@git_sha_option
@run_id_option
@output_option
def evaluate(env: Environment, questions: str, git_sha: str, run_id: str) -> DataFrame:
    """Run the agent on the questions, score its answers and log the run's metrics."""
    evaluation.log_setup(env.lake, run_id, git_sha, env.setup())
    evaluation.evaluate_agent(
        questions, env.agent(), env.judge, env.settings.system_prompt, run_id, git_sha
    )
    return evaluation.metrics_table(env.lake).read().filter(F.col("run_id") == run_id)


@argument(
    "examples",
    help="Parquet table of question, and optionally example_id and given_output",
)
@git_sha_option
@run_id_option
@output_option
def evaluate_examples(
    env: Environment, examples: str, git_sha: str, run_id: str
) -> DataFrame:
    """Score the examples, running the agent on those without a precomputed output, and log the run's metrics."""
    evaluation.log_setup(env.lake, run_id, git_sha, env.setup())
    predict_fn = evaluation.agent_predictor(
        env.agent(), env.settings.system_prompt, f"{run_id}-{git_sha}"
    )
    scorers = evaluation.escalation_scorers(env.judge, env.rubric())
    evaluation.evaluate(
        env.lake, env.spark.read.parquet(examples), predict_fn, scorers, run_id, git_sha
    )
    return evaluation.metrics_table(env.lake).read().filter(F.col("run_id") == run_id)


COMMANDS = (search, refresh_answers, ask_table, ask, evaluate, evaluate_examples)
