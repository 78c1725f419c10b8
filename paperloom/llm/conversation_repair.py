"""Repair the structure of conversations so that a chat template can render them.

A repaired conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are
identified by their first letter. Spark detects faults and applies the edits; Python only receives integer-encoded rows.

A conversation too long for one task is split into parts, each summarized by a min-plus transition matrix. Only these
summaries are grouped by conversation, to compute each part's start state and the cost-to-go after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paperloom.llm import min_plus
from paperloom.llm.frames import salted_group_totals, with_global_rank, with_salt
from paperloom.llm.min_plus import START, STATES, EditCosts, RoleAutomaton, Runs
from paperloom.llm.words import WHITESPACE
from paperloom.operators.groups import transform_by_skew
from paperloom.session import materialize, ship_package

FAULT_TYPES = ("blank", "duplicate", "truncated")
MAX_PART_ROWS = 4096

_SORT_COLUMNS = ("turn", "role", "text", "is_repeat")
_ROLE_BY_INITIAL = {"s": min_plus.SYSTEM, "u": min_plus.USER, "a": min_plus.ASSISTANT}
_ROLE_NAME_BY_CODE = {str(min_plus.USER): "user", str(min_plus.ASSISTANT): "assistant"}
_EDITS_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<row: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = MAX_PART_ROWS
) -> DataFrame:
    """Compute the minimum-cost repair of each conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and zero-based ``part``. Most conversations have a single part with ``is_whole``
    set. Very long ones are split into parts of ``part_rows`` rows; sum their counts and costs and concatenate their
    audits and turns to get the full result.

    - ``gaps`` counts the missing turn numbers, and is null if the count overflows a long.
    - ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no final ``.!?``) count rows by their
      first matching fault. Blank and duplicate rows are always deleted.
    - ``illegal`` counts adjacent rows with an invalid role transition.
    - ``audit`` lists the edits in order, one letter each: Delete, Insert, Keep or Rerole. Ties on ``cost`` are broken
      by choosing the lexicographically smallest audit.
    - ``turns`` lists the repaired ``role`` and ``text``. An inserted turn has an empty text.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, and a null
    ``conv_id`` forms its own conversation. Extra columns are ignored. Empty input returns no rows.
    """
    ship_package(turns.sparkSession)
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    return transform_by_skew(
        turns.select("conv_id", F.col("turn").cast("long"), *string_cols),
        ["conv_id"],
        lambda df: _apply_repairs(_group_as_single_part(df), costs),
        lambda df: _apply_repairs(
            _propagate_costs_and_states(_split_into_parts(df, part_rows), costs), costs
        ),
    )


def _group_as_single_part(df: DataFrame) -> DataFrame:
    is_repeat = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged_df = df.repartition("conv_id").withColumns(
        {"is_repeat": is_repeat, "copies": F.lit(1).cast("long")}
    )
    single_part_cols = {
        "part": F.lit(0).cast("long"),
        "is_whole": F.lit(True),
        "previous": F.lit(None).cast("struct<turn: long, initial: string>"),
        "state": F.lit(START),
        "to_go": F.lit(None).cast("array<double>"),
    }
    return (
        flagged_df.groupBy("conv_id")
        .agg(_collect_classified_rows())
        .withColumns(single_part_cols)
    )


def _split_into_parts(df: DataFrame, part_rows: int) -> DataFrame:
    """Collect ``rows`` per ``conv_id`` and ``stretch``, collapsing a row's extra copies into one row with a count."""
    content_key = F.struct(
        "conv_id", "role", F.unhex(F.sha2("text", 256)).alias("digest")
    )
    distinct_df = materialize(
        with_salt(
            df.groupBy(*df.columns).count().withColumn("wording", content_key), "turn"
        )
    )
    first_turns_df = salted_group_totals(
        distinct_df, "wording", F.min(F.struct("turn")).alias("first")
    )
    first_copy = F.struct(
        (F.struct("turn") > F.col("first")).alias("is_repeat"),
        F.lit(1).cast("long").alias("copies"),
    )
    extra_copies = F.struct(
        F.lit(True).alias("is_repeat"), (F.col("count") - 1).alias("copies")
    )
    flagged_df = distinct_df.join(first_turns_df, ["wording", "salt"]).select(
        *df.columns, F.inline(F.array(first_copy, extra_copies))
    )
    ranked_df = with_global_rank(
        flagged_df.where(F.col("copies") > 0), ["conv_id", *_SORT_COLUMNS]
    )
    chunk_id = F.floor(F.col("rank") / part_rows).alias("stretch")
    return materialize(
        ranked_df.groupBy("conv_id", chunk_id).agg(_collect_classified_rows())
    )


def _collect_classified_rows() -> Column:
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    row = F.struct(
        *_SORT_COLUMNS,
        "copies",
        fault.alias("fault"),
        F.left("role", F.lit(1)).alias("initial"),
    )
    return F.sort_array(F.collect_list(row)).alias("rows")


def _propagate_costs_and_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Propagate the cost-to-go backward through each conversation's parts, then the start states forward."""
    keys = ["conv_id", "stretch"]
    window = Window.partitionBy("conv_id").orderBy("stretch")

    def backward_pass(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by([("stretch", "descending")])
        transitions = summaries["transition"].to_pylist()[:-1]
        terminal_costs = RoleAutomaton(costs).at_end
        _, *to_go = accumulate(
            transitions,
            lambda acc, matrix: min_plus.propagate_cost_to_go(matrix, acc),
            initial=terminal_costs,
        )
        return summaries.select(keys).append_column(
            "to_go", pa.array([None, *to_go], pa.list_(pa.float64()))
        )

    def compute_exit_states(
        automaton: RoleAutomaton, runs: Runs, part: dict
    ) -> list[int]:
        to_go = tuple(part["to_go"] or automaton.at_end)
        return [
            int(automaton.script(runs, state, to_go).states[-1]) for state in STATES
        ]

    def forward_pass(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("stretch")
        states = accumulate(
            summaries["exits"].to_pylist()[:-1],
            lambda state, exit_states: exit_states[state],
            initial=START,
        )
        return summaries.select(keys).append_column(
            "state", pa.array(states, pa.int32())
        )

    def run_pass(
        df: DataFrame,
        summary: Column,
        pass_fn: Callable[[pa.Table], pa.Table],
        result_ddl: str,
    ) -> DataFrame:
        schema = f"{df.select(keys).schema.toNullable().toDDL()}, {result_ddl}"
        return materialize(
            df.select(*keys, summary).groupBy("conv_id").applyInArrow(pass_fn, schema)
        )

    def join_null_safe(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        key = F.struct(*keys).alias("key")
        return (
            left_df.select("*", key)
            .join(right_df.select("*", key).drop(*keys), "key")
            .drop("key")
        )

    transition = _apply_runs_udf(
        lambda automaton, runs, _: automaton.transition(runs),
        "array<array<double>>",
        costs,
    )
    parts_with_costs = join_null_safe(
        parts,
        run_pass(
            parts, transition.alias("transition"), backward_pass, "to_go array<double>"
        ),
    )
    states = run_pass(
        parts_with_costs,
        _apply_runs_udf(compute_exit_states, "array<int>", costs, "to_go").alias(
            "exits"
        ),
        forward_pass,
        "state int",
    )
    last_row = F.struct(
        *[F.element_at("rows", -1)[name].alias(name) for name in ("turn", "initial")]
    )
    part_metadata = join_null_safe(
        states, parts.select(*keys, last_row.alias("previous"))
    ).withColumns(
        {
            "part": F.row_number().over(window).cast("long") - 1,
            "previous": F.lag("previous").over(window),
        }
    )
    return join_null_safe(parts_with_costs, part_metadata).withColumn(
        "is_whole", F.lit(False)
    )


def _apply_repairs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    rows = F.col("rows")

    def sum_over_rows(value_fn: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(
            F.transform(rows, value_fn),
            F.lit(0).cast("long"),
            lambda acc, x: F.try_add(acc, x),
        )

    def get_previous(index: Column, field: str) -> Column:
        return F.when(index > 0, rows[index - 1][field]).otherwise(
            F.col("previous")[field]
        )

    def count_missing_turns(row: Column, index: Column) -> Column:
        previous_turn = get_previous(index, "turn")
        return F.when(
            row["turn"] > previous_turn, F.try_subtract(row["turn"] - 1, previous_turn)
        ).otherwise(0)

    def count_illegal_pairs(row: Column, index: Column) -> Column:
        role_pair = F.concat(get_previous(index, "initial"), row["initial"])
        return (
            F.when(~role_pair.isin("su", "ua", "au"), 1).otherwise(0)
            + row["copies"]
            - 1
        )

    def count_faults(fault: str) -> Column:
        return sum_over_rows(
            lambda row, _: F.when(row["fault"] == fault, row["copies"]).otherwise(0)
        ).alias(fault)

    def build_repaired_turn(turn: Column) -> Column:
        role, text = (F.get(rows, turn["row"])[name] for name in ("role", "text"))
        return F.struct(
            F.coalesce(turn["role"], role).alias("role"),
            F.coalesce(text, F.lit("")).alias("text"),
        )

    return parts.withColumn(
        "edits", _apply_runs_udf(_compute_edits, _EDITS_SCHEMA, costs, "state", "to_go")
    ).select(
        "conv_id",
        "part",
        "is_whole",
        sum_over_rows(count_missing_turns).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        sum_over_rows(count_illegal_pairs).alias("illegal"),
        "edits.cost",
        "edits.audit",
        F.transform("edits.turns", build_repaired_turn).alias("turns"),
    )


def _compute_edits(
    automaton: RoleAutomaton, runs: Runs, part: dict
) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Return a part's cost, audit and repaired turns as (source row index, new role) pairs; either may be None."""
    script = automaton.script(
        runs, part["state"], tuple(part["to_go"] or automaton.at_end)
    )
    if part["to_go"] is None:
        script = script.then(automaton.endings[int(script.states[-1])])
    row_indices = (
        row_index
        for row_index, copies in enumerate(part["copies"])
        for _ in range(copies)
    )
    turns = []
    for edit, state in zip(script.audit, script.states):
        row_index = None if edit == "I" else next(row_indices)
        if edit != "D":
            turns.append(
                (row_index, None if edit == "K" else _ROLE_NAME_BY_CODE[state])
            )
    return script.cost, script.audit, turns


def _apply_runs_udf(
    solve: Callable[[RoleAutomaton, Runs, dict], object],
    return_type: str,
    costs: EditCosts,
    *extra_cols: str,
) -> Column:
    """Apply ``solve`` in an Arrow UDF to each part's run-length encoded symbols and ``extra_cols``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def solve_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = RoleAutomaton(costs)
        for parts in map(pa.Array.to_pylist, batches):
            runs = [
                min_plus.run_length_encode(part["symbols"], part["copies"])
                for part in parts
            ]
            yield pa.array(
                [solve(automaton, *pair) for pair in zip(runs, parts)], arrow_type
            )

    def encode_symbol(row: Column) -> Column:
        roles = [
            F.when(row["initial"] == initial, role)
            for initial, role in _ROLE_BY_INITIAL.items()
        ]
        usability = F.when(row["fault"].isNull(), min_plus.SOUND).when(
            row["fault"] == "truncated", min_plus.TRUNCATED
        )
        return usability.otherwise(min_plus.UNUSABLE) * len(STATES) + F.coalesce(
            *roles, F.lit(START)
        )

    return solve_udf(
        F.struct(
            F.transform("rows", encode_symbol).alias("symbols"),
            F.col("rows.copies").alias("copies"),
            *extra_cols,
        )
    )
