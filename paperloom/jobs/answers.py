"""Cached answers, stored with a fingerprint of their retrieved context to detect staleness when the index changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import fingerprint, is_not_blank
from paperloom.jobs.model_client import ModelClient
from paperloom.models.prompts import PASSAGES_HEADING
from paperloom.operators.conversations import message
from paperloom.operators.joins import prefilter_by_keys
from paperloom.session import materialize
from paperloom.sources.lake import Lake
from paperloom.sources.layers import KeyedTable

KEPT = "kept"
WITHDRAWN = "withdrawn"
ASKED = "asked"


@dataclass(frozen=True)
class AnswerTable:
    """A table holding the current answer to each question of a given type.

    Attributes:
        columns: DDL schema of the answer columns, including ``context_ids``, ``status`` and ``answer``.
        without_context: the ``status`` assigned to questions with no hits.
    """

    name: str
    columns: str
    without_context: str

    def stored(self, lake: Lake) -> KeyedTable:
        """Return the backing table. ``key`` hashes the question, system prompt and model; ``context`` hashes the hits."""
        return KeyedTable(
            lake.spark,
            lake.path(self.name),
            f"{self.columns}, key binary, context binary",
            ["key"],
        )

    def refresh(
        self,
        retrieved: DataFrame,
        context_lines: Column,
        client: ModelClient,
        system_prompt: str,
    ) -> DataFrame:
        """Refresh and upsert answers for questions from ``add_answer_keys``, given their current ``hits`` (null if none).

        The ``action`` is 'kept' if the hits are unchanged, 'withdrawn' if there are no longer any, and otherwise
        'asked', in which case the model answers from ``context_lines``. Returns the answer columns plus ``action`` and
        the ``old`` row. A failed call overwrites the stale answer with status 'failed' and is retried on the next refresh.
        """
        table = self.stored(client.lake)
        has_hits = F.col("hits").isNotNull()
        action = F.col("action")
        retrieved = materialize(retrieved)
        existing = prefilter_by_keys(table.read(), retrieved, ["key"], unique=True)
        joined = retrieved.join(
            existing.select("key", F.struct("*").alias("old")), "key", "left"
        )
        joined = joined.withColumn("context", F.when(has_hits, fingerprint("hits")))
        is_up_to_date = F.col("context").eqNullSafe(F.col("old.context")) & ~F.col(
            "old.status"
        ).eqNullSafe("failed")
        joined = joined.withColumn(
            "action",
            F.when(is_up_to_date, KEPT).when(has_hits, ASKED).otherwise(WITHDRAWN),
        )

        conversation = F.array(
            message("system", system_prompt),
            message("user", F.col("query_text")),
            message("user", F.concat_ws("\n", F.lit(PASSAGES_HEADING), context_lines)),
        )
        answer = F.when(action == KEPT, F.col("old.answer")).otherwise(F.col("reply"))
        status = (
            F.when(~has_hits, self.without_context)
            .when(answer.isNull(), "failed")
            .otherwise("answered")
        )
        result_columns = {
            "context_ids": F.coalesce("hits.id", F.array()),
            "status": status,
            "answer": answer,
        }
        replies = client.chat(joined, F.when(action == ASKED, conversation))
        results = materialize(
            replies.withColumns(result_columns).select(
                *existing.columns, "action", "old"
            )
        )
        changed = results.filter(~F.struct(*existing.columns).eqNullSafe(F.col("old")))
        if not changed.isEmpty():
            table.upsert(changed)
        return results.drop("key", "context")


def add_answer_keys(
    questions: DataFrame, client: ModelClient, system_prompt: str
) -> DataFrame:
    """Drop blank questions and add the ``key`` that identifies each answer."""
    key = fingerprint(F.struct("*"), F.lit(system_prompt), F.lit(client.model.name))
    return materialize(
        questions.filter(is_not_blank("query_text")).withColumn("key", key)
    )


ANSWERS = AnswerTable(
    "answers",
    "query_id bigint, context_ids array<string>, paper_ids array<string>, status string, answer string",
    without_context="no_context",
)
LATEST_PAPER_ANSWERS = AnswerTable(
    "latest_paper_answers",
    """query_id bigint, status string, paper_id string, title string, published bigint, context_ids array<string>,
    answer string""",
    without_context="no_paper",
)
