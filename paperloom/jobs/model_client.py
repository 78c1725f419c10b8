"""Batch language model inference over DataFrames, with a reply cache to avoid paying for duplicate calls."""

from __future__ import annotations

import time
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import fingerprint
from paperloom.jobs.tables import MODEL_REPLIES
from paperloom.models.chat import ChatModel, RateLimitError
from paperloom.operators.conversations import message
from paperloom.operators.groups import latest_by
from paperloom.operators.joins import lookup, prefilter_by_keys
from paperloom.operators.tasks import (
    CallLimits,
    RateLimiter,
    Record,
    call_per_row,
    split_into_waves,
)
from paperloom.session import materialize
from paperloom.sources.lake import Lake

DEFAULT_MODEL_LIMITS = CallLimits(attempts=6)


@dataclass(frozen=True)
class ModelClient:
    """A chat model client that enforces call limits and caches replies in a lake.

    Replies are keyed by a hash of the conversation. Identical conversations are therefore sent once and share
    a reply, and a restarted job only sends conversations that have no cached reply.
    """

    lake: Lake
    model: ChatModel
    limits: CallLimits = DEFAULT_MODEL_LIMITS

    @classmethod
    def for_trial(cls, spark: SparkSession, model: ChatModel) -> ModelClient:
        """Create a client with a scratch lake, for a model that is free to call and needs no incremental commits."""
        return cls(
            Lake.scratch(spark),
            model,
            replace(DEFAULT_MODEL_LIMITS, calls_per_commit=None),
        )

    def chat(self, df: DataFrame, messages: Column, timed: bool = False) -> DataFrame:
        """Add the model's ``reply`` to each row's ``messages``, or an ``error`` if the call failed.

        Rows with null ``messages`` are not sent and get null in both columns. If ``timed`` is set, also add the
        call's ``duration_ms``. For a cached reply, this is the duration of the original call.
        """
        keyed_df = materialize(
            df.withColumn(
                "prompt_key", F.when(messages.isNotNull(), fingerprint(messages))
            )
        )
        cached_df = self._stored(keyed_df).filter(F.col("reply").isNotNull())
        conversations = keyed_df.select(
            "prompt_key", messages.alias("messages")
        ).dropna(subset=["prompt_key"])
        pending_df = conversations.dropDuplicates(["prompt_key"]).join(
            cached_df, "prompt_key", "left_anti"
        )
        for batch_df in split_into_waves(pending_df, "prompt_key", self.limits):
            self.lake.table(MODEL_REPLIES).append(
                _fetch_replies(batch_df, self.model, self.limits)
            )
        results_df = latest_by(
            self._stored(keyed_df), ["prompt_key"], ["reply", "error"]
        )
        return lookup(
            keyed_df,
            results_df if timed else results_df.drop("duration_ms"),
            ["prompt_key"],
        ).drop("prompt_key")

    def complete(self, df: DataFrame, prompt_col: str = "prompt") -> DataFrame:
        """Call ``chat`` with a single user message taken from the column ``prompt_col``."""
        return self.chat(df, F.array(message("user", F.col(prompt_col))))

    def _stored(self, keyed_df: DataFrame) -> DataFrame:
        replies_df = self.lake.table(MODEL_REPLIES).read_partition(self.model.name)
        return prefilter_by_keys(
            replies_df.select("prompt_key", "reply", "error", "duration_ms"),
            keyed_df,
            ["prompt_key"],
        )


def _fetch_replies(
    conversations: DataFrame, model: ChatModel, limits: CallLimits
) -> DataFrame:
    def call_model(row: Record, rate_limiter: RateLimiter) -> Record:
        result = {"error": "rate limited"}
        for attempts in rate_limiter.attempts():
            start_time = time.monotonic()
            try:
                result = {"reply": model(row["messages"]).encode(errors="replace")}
            except RateLimitError:
                continue
            except Exception as exc:
                result = {"error": repr(exc)}
            break
        call_stats = {
            "attempts": attempts,
            "duration_ms": round(1000 * (time.monotonic() - start_time)),
        }
        return {
            "prompt_key": row["prompt_key"],
            "model": model.name,
            **call_stats,
            **result,
        }

    return call_per_row(
        conversations, "prompt_key", call_model, MODEL_REPLIES.schema, limits
    )
