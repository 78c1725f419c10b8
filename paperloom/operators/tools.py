"""Agent tools. Each tool processes all of its calls in one batch, as a DataFrame transformation."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import json_text
from paperloom.functions.aggregates import collect_in_order
from paperloom.functions.text import fingerprint
from paperloom.operators.joins import (
    lookup,
    prefilter_by_keys,
    union_all,
    with_opaque_column,
)
from paperloom.operators.papers import get_current_papers
from paperloom.session import materialize

OK = "ok"
UNKNOWN_TOOL = "unknown_tool"
BAD_ARGUMENTS = "bad_arguments"

# Built-in tool names and the primary string argument of each.
SEARCH_CHUNKS = "search_chunks"
LOOKUP_PAPER = "lookup_paper"
PRIMARY_ARGUMENTS = {SEARCH_CHUNKS: "query", LOOKUP_PAPER: "paper_id"}

_JSON_TYPES = {
    "int": "integer",
    "bigint": "integer",
    "double": "number",
    "boolean": "boolean",
}


@dataclass(frozen=True)
class Tool:
    """A tool that the agent can call by name.

    Attributes:
        arguments: mapping of argument name to Spark type.
        run: takes one row per distinct call, with ``call_key`` and a column per argument, and returns
            ``call_key`` and ``result``, an array of strings. Calls with no results may be omitted.
        optional: names of the optional arguments, which default to null.
    """

    name: str
    description: str
    arguments: Mapping[str, str]
    run: Callable[[DataFrame], DataFrame]
    optional: Sequence[str] = ()

    @property
    def spec(self) -> str:
        """The tool definition sent to the model: single-line JSON with a JSON Schema for the arguments."""
        properties = {
            name: {"type": _JSON_TYPES.get(data_type, "string")}
            for name, data_type in self.arguments.items()
        }
        required = [name for name in self.arguments if name not in self.optional]
        parameters = {"type": "object", "properties": properties, "required": required}
        return json.dumps(
            {
                "name": self.name,
                "description": self.description,
                "parameters": parameters,
            }
        )


def with_primary_argument(calls: DataFrame) -> DataFrame:
    """Add the parsed primary ``argument`` of built-in tool calls; null for other tools and for malformed JSON."""
    argument_exprs = [
        F.when(
            F.col("tool_name") == tool_name, json_text.field(F.col("_object"), argument)
        )
        for tool_name, argument in PRIMARY_ARGUMENTS.items()
    ]
    parsed_calls = with_opaque_column(
        calls,
        "_object",
        json_text.parse_untyped_object("arguments", PRIMARY_ARGUMENTS.values()),
    )
    return parsed_calls.withColumn("argument", F.coalesce(*argument_exprs)).drop(
        "_object"
    )


def dispatch_tool_calls(calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Execute calls given as ``tool_name`` and JSON ``arguments``, adding ``status`` and ``result`` (null unless 'ok').

    Calls are deduplicated by tool and parsed arguments, so each distinct call runs only once.
    """
    if not tools:
        return calls.withColumns(
            {"status": F.lit(UNKNOWN_TOOL), "result": F.lit(None).cast("array<string>")}
        )
    tools_by_column = {f"_arguments_{i}": tool for i, tool in enumerate(tools)}
    is_valid = F.greatest(
        F.lit(False), *[F.col(column).isNotNull() for column in tools_by_column]
    )
    parsed_args = json_text.parse_untyped_object(
        "arguments", [name for tool in tools for name in tool.arguments]
    )
    parsed_calls = materialize(
        with_opaque_column(calls, "_object", parsed_args)
        .withColumns(
            {
                column: _validate_arguments(tool)
                for column, tool in tools_by_column.items()
            }
        )
        .withColumn("call_key", F.when(is_valid, F.hex(fingerprint(*tools_by_column))))
        .drop("_object")
    )
    results = union_all(
        tool.run(
            parsed_calls.filter(F.col(column).isNotNull())
            .select("call_key", f"{column}.*")
            .dropDuplicates(["call_key"])
        )
        for column, tool in tools_by_column.items()
    )
    is_known_tool = F.col("tool_name").isin(*[tool.name for tool in tools])
    return lookup(parsed_calls, results, ["call_key"]).select(
        *calls.columns,
        F.when(is_valid, OK)
        .when(is_known_tool, BAD_ARGUMENTS)
        .otherwise(UNKNOWN_TOOL)
        .alias("status"),
        F.when(is_valid, F.coalesce("result", F.array())).alias("result"),
    )


def _validate_arguments(tool: Tool) -> Column:
    """Return a struct of typed arguments; null if the call is to another tool or has invalid or missing arguments."""
    parsed_args = F.col("_object")
    values = {
        name: json_text.field(parsed_args, name, data_type).alias(name)
        for name, data_type in tool.arguments.items()
    }
    is_valid = F.col("tool_name") == tool.name
    for name, value in values.items():
        is_missing = parsed_args[name].isNull() | F.is_variant_null(parsed_args[name])
        is_valid &= value.isNotNull() | (is_missing & F.lit(name in tool.optional))
    return F.when(is_valid, F.struct(*values.values()))


def calls_to_questions(
    calls: DataFrame, text_column: str, filters: Iterable[str] = ()
) -> DataFrame:
    """Convert tool calls to search queries for use with ``SearchFilter.on(*filters)``."""
    filter_columns = [F.col(column).alias(f"filter_{column}") for column in filters]
    return calls.select(
        F.col("call_key").alias("query_id"),
        F.col(text_column).alias("query_text"),
        *filter_columns,
    )


def build_search_tool(
    search: Callable[[DataFrame], DataFrame],
    result_column: Column | str = "id",
    filters: Mapping[str, str] | None = None,
) -> Tool:
    """Build the chunk search tool. ``search`` returns the top ranked hits per query; ``filters`` are optional arguments."""
    filters = dict(filters or {})

    def run(calls: DataFrame) -> DataFrame:
        hits = search(calls_to_questions(calls, "query", filters))
        return hits.groupBy(F.col("query_id").alias("call_key")).agg(
            collect_in_order(result_column, "rank").alias("result")
        )

    description = "finds the passages of papers that best match a query"
    return Tool(
        SEARCH_CHUNKS,
        description,
        {"query": "string"} | filters,
        run,
        optional=list(filters),
    )


def build_paper_tool(papers: DataFrame) -> Tool:
    """Build the tool that looks up a paper's current title by id."""

    def run(calls: DataFrame) -> DataFrame:
        titles = get_current_papers(
            prefilter_by_keys(papers, calls, ["paper_id"]), "title"
        ).fillna("", subset=["title"])
        return calls.join(titles, "paper_id").select(
            "call_key", F.array("title").alias("result")
        )

    return Tool(
        LOOKUP_PAPER,
        "gives the title of the paper with an id",
        {"paper_id": "string"},
        run,
    )
