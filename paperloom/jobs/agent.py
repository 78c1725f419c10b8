"""Batch agent loop that alternates model and tool steps, advancing a whole table of requests one step at a time."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions import json_text
from paperloom.functions.aggregates import collect_in_order
from paperloom.jobs.model_client import ModelClient
from paperloom.models.prompts import STEP_LIMIT_NOTICE, SYSTEM_PROMPT, TOOLS_HEADING
from paperloom.operators.conversations import (
    FUNCTION_CALL,
    FUNCTION_OUTPUT,
    MESSAGE,
    message,
    get_model_turns,
    build_initial_messages,
)
from paperloom.operators.tools import OK, Tool, dispatch_tool_calls
from paperloom.session import new_scratch_folder
from paperloom.sources.layers import LayeredStore, LayeredTable

MAX_STEPS = 10

WAITING = "waiting"
ANSWERED = "answered"
FAILED = "failed"
STEP_LIMIT = "step_limit"

# Step 0 holds the system prompt and the input. One entry per request and step records the request's ``state`` after
# that step. A failed model step writes an entry with a null type.
_HISTORY = LayeredTable(
    """request_id string, step int, position int, type string, role string, content string,
    call_id string, name string, arguments string, state string, is_error boolean, duration_ms bigint"""
)


class Agent(Protocol):
    """A model and its tools, each processing all pending requests as one batch."""

    def think(self, step: int, pending: DataFrame, history: DataFrame) -> DataFrame:
        """Run a model step and return the next history entries for each ``request_id`` in ``pending``.

        Each request gets one message, one or more function calls, or, if the model fails, one entry with a null type.
        Columns: ``request_id``, zero-based ``position``, ``type``, ``content``, ``call_id``, ``name`` and ``arguments``.
        Implementations that time each call may add ``duration_ms``, both here and in ``act``.
        """

    def act(self, step: int, calls: DataFrame) -> DataFrame:
        """Execute the function calls and return them with ``output`` text and an ``is_error`` flag."""


class AgentLoop:
    """A resumable agent run that checkpoints request histories under ``root`` after each step.

    Rerunning with the same root resumes after the last completed step.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = LayeredStore(spark, root, {"history": _HISTORY})

    def run(
        self,
        requests: DataFrame,
        agent: Agent,
        system_prompt: str = SYSTEM_PROMPT,
        max_steps: int = MAX_STEPS,
    ) -> DataFrame:
        """Run the requests (``request_id``, ``messages``) until each finishes or reaches ``max_steps``."""
        if self._store.version == 0:
            self._record(0, _now_ms(), _build_initial_history(requests, system_prompt))
        # Input messages cannot be function calls, so odd steps are model steps and even steps are tool steps.
        for step in range(self._last_step + 1, max_steps + 1):
            latest_entries = self._store.read_layer(
                "history", self._store.layers("history")[-1]
            )
            pending = latest_entries.filter(F.col("state") == WAITING).select(
                "request_id"
            )
            if pending.isEmpty():
                break
            start_ms = _now_ms()
            if step % 2:
                entries = _to_model_entries(agent.think(step, pending, self.history()))
            else:
                calls = latest_entries.filter(F.col("type") == FUNCTION_CALL)
                entries = _to_tool_entries(
                    agent.act(step, calls.drop("is_error", "duration_ms"))
                )
            self._record(step, start_ms, entries)
        self._store.commit({}, has_ended=True)
        return self.outcomes()

    @property
    def has_ended(self) -> bool:
        return self._store.properties.get("has_ended", False)

    @property
    def step_times(self) -> list[tuple[int, int]]:
        """Start and end time of each completed step, in epoch milliseconds."""
        return self._store.properties.get("step_times", [])

    def history(self) -> DataFrame:
        """Return the history entries of all requests. ``step`` and ``position`` define their order."""
        return self._store.read("history")

    def outcomes(self) -> DataFrame:
        """Return each request's step counts, ``status`` ('answered', 'failed' or 'step_limit') and ``answer``."""
        step, state = F.col("step"), F.col("state")
        hit_step_limit = (state == WAITING) & (step == self._last_step)
        has_replied = (state == ANSWERED) & (step > 0)
        final_entries = self.history().filter(
            state.isin(ANSWERED, FAILED) | hit_step_limit
        )
        return final_entries.select(
            "request_id",
            F.ceil(step / 2).cast("int").alias("model_steps"),
            F.floor(step / 2).cast("int").alias("tool_steps"),
            F.when(hit_step_limit, STEP_LIMIT).otherwise(state).alias("status"),
            F.when(hit_step_limit, STEP_LIMIT_NOTICE)
            .when(has_replied, F.coalesce("content", F.lit("")))
            .alias("answer"),
        )

    @property
    def _last_step(self) -> int:
        return self._store.properties.get("step", 0)

    def _record(self, step: int, start_ms: int, entries: DataFrame) -> None:
        missing_columns = {
            name: F.lit(None)
            for name in ("is_error", "duration_ms")
            if name not in entries.columns
        }
        layer = self._store.write_layer(
            "history", entries.withColumns({"step": F.lit(step), **missing_columns})
        )
        self._store.commit(
            {"history": layer},
            step=step,
            step_times=[*self.step_times, (start_ms, _now_ms())],
        )


def _now_ms() -> int:
    return time.time_ns() // 1_000_000


def _build_initial_history(requests: DataFrame, system_prompt: str) -> DataFrame:
    state = F.when(F.col("role") == "assistant", ANSWERED).otherwise(WAITING)
    null_call_columns = dict.fromkeys(["call_id", "name", "arguments"], F.lit(None))
    entries = build_initial_messages(requests, system_prompt)
    return entries.withColumns(
        {"state": F.when(F.col("is_last"), state), **null_call_columns}
    )


def _to_model_entries(entries: DataFrame) -> DataFrame:
    is_message = F.col("type") == MESSAGE
    state = (
        F.when(is_message, ANSWERED)
        .when(F.col("type") == FUNCTION_CALL, WAITING)
        .otherwise(FAILED)
    )
    is_first = F.col("position") == 0
    return entries.withColumns(
        {"role": F.when(is_message, "assistant"), "state": F.when(is_first, state)}
    )


def _to_tool_entries(calls: DataFrame) -> DataFrame:
    return calls.withColumns(
        {
            "type": F.lit(FUNCTION_OUTPUT),
            "content": F.col("output"),
            "arguments": F.lit(None),
        }
    )


@dataclass(frozen=True)
class ChatAgent:
    """An LLM agent that calls tools by replying with JSON in the format given in its system prompt."""

    client: ModelClient
    tools: Sequence[Tool]

    def think(self, step: int, pending: DataFrame, history: DataFrame) -> DataFrame:
        # A conversation is one input row plus a bounded number of steps, so it is safe to collect into one row.
        turns = collect_in_order(
            self._as_message().withField("call_id", F.col("call_id")),
            "step",
            "position",
        )
        conversations = (
            history.join(pending, "request_id")
            .groupBy("request_id")
            .agg(turns.alias("turns"))
        )
        parsed_reply = json_text.parse_typed_object(
            "reply", "tool_calls: array<struct<name: string, arguments: string>>"
        )
        is_call = F.col("position").isNotNull()
        return (
            self.client.chat(conversations, F.col("turns"), timed=True)
            .select(
                "*",
                F.posexplode_outer(parsed_reply["tool_calls"]).alias(
                    "position", "call"
                ),
            )
            .select(
                "request_id",
                F.coalesce("position", F.lit(0)).alias("position"),
                F.when(is_call, FUNCTION_CALL)
                .when(F.col("reply").isNotNull(), MESSAGE)
                .alias("type"),
                F.when(~is_call, F.col("reply")).alias("content"),
                F.when(is_call, F.concat(F.lit(f"call_{step}_"), "position")).alias(
                    "call_id"
                ),
                "call.name",
                "call.arguments",
                "duration_ms",
            )
        )

    def act(self, step: int, calls: DataFrame) -> DataFrame:
        error = F.concat(F.lit("error: "), "status")
        output = F.when(F.col("status") == OK, F.array_join("result", "\n")).otherwise(
            error
        )
        results = dispatch_tool_calls(
            calls.withColumn("tool_name", F.col("name")), self.tools
        )
        return results.withColumns(
            {"output": output, "is_error": F.col("status") != OK}
        )

    def _as_message(self) -> Column:
        """Convert a history entry to a chat message for the model."""
        tools_prompt = "\n".join([TOOLS_HEADING, *(tool.spec for tool in self.tools)])
        is_system_prompt = (F.col("step") == 0) & (F.col("position") == 0)
        calls = F.array(
            F.struct("name", F.try_parse_json("arguments").alias("arguments"))
        ).alias("tool_calls")
        return (
            F.when(
                is_system_prompt,
                message("system", F.concat_ws("\n", "content", F.lit(tools_prompt))),
            )
            .when(
                F.col("type") == FUNCTION_CALL,
                message("assistant", F.to_json(F.struct(calls))),
            )
            .when(F.col("type") == FUNCTION_OUTPUT, message("tool", F.col("content")))
            .otherwise(message(F.col("role"), F.coalesce("content", F.lit(""))))
        )


class RecordedAgent:
    """Replays the events of a deployed agent, for example to evaluate its requests under a different step limit."""

    def __init__(self, events: DataFrame, max_steps: int = MAX_STEPS) -> None:
        spark = events.sparkSession
        scratch_path = new_scratch_folder(events.sparkSession, "turns")
        turns = get_model_turns(events, (max_steps + 1) // 2).withColumn(
            "step", F.col("turn") * 2 - 1
        )
        # Partition by step so that partition pruning limits each step's scan to its own turns.
        turns.write.partitionBy("step").parquet(scratch_path)
        self._turns = spark.read.schema(turns.schema).parquet(scratch_path)

    def think(self, step: int, pending: DataFrame, history: DataFrame) -> DataFrame:
        return pending.join(self._of_step(step), "request_id", "left").withColumn(
            "position", F.lit(0)
        )

    def act(self, step: int, calls: DataFrame) -> DataFrame:
        results = calls.join(
            self._of_step(step - 1).select("request_id", "result"), "request_id", "left"
        )
        output = F.coalesce("result", F.lit("error: no result was recorded"))
        return results.withColumns(
            {"output": output, "is_error": F.col("result").isNull()}
        )

    def _of_step(self, step: int) -> DataFrame:
        return self._turns.filter(F.col("step") == step)
