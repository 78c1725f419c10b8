"""Synthetic test conversations and pure-Python reference implementations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import words

Turn = tuple[int | None, str, str]


def make_turns_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_malformed_turns(
    rng: random.Random, conv_id: int | None, length: int
) -> list[tuple]:
    roles = ["user", "assistant"] * 3 + ["system", "tool", "unknown", "User", "", None]
    texts = [
        None,
        "",
        " \n\t",
        "Yes.",
        "No! \n",
        "cut off",
        "no ",
        "🙂?",
        *[f"Reply {n}." for n in range(length)],
    ]
    turn_numbers = [None, *range(-1, length + 2)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(length)
    ]


def group_by_conversation(rows: list[tuple]) -> dict[int, list[Turn]]:
    """Group rows by conversation and sort each group by turn (nulls first), role and text."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in conversations.items()
    }


def brute_force_repair(rows: list[Turn]) -> dict:
    """Search edit scripts in (cost, audit) order until one consumes all rows and yields a valid role sequence."""
    defects, seen = [], set()
    for _, role, text in rows:
        last_char = "".join(words(text))[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        defects.append(
            next((defect for defect, detected in checks.items() if detected), None)
        )
        seen.add((role, text))

    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, consumed, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if consumed == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if (consumed, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((consumed, initials[-1:]))
        edits = [("I", 5, [(role, "")]) for role in ("user", "assistant")]
        if consumed < len(rows):
            (_, role, text), penalty = rows[consumed], 5 * (
                defects[consumed] == "truncated"
            )
            edits.append(("D", 2, []))
            if defects[consumed] not in ("blank", "duplicate"):
                edits.append(("K", penalty, [(role, text)]))
                edits += [
                    ("R", 1 + penalty, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    consumed + (edit != "I"),
                    (*turns, *new_turns),
                ),
            )

    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256("\n".join(map(":".join, turns))),
    }


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Build the trie of the (role, text) sequences, computing each node directly from its definition."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)

    def build_node(prefix: tuple) -> dict:
        subtree = {
            tuple(conversations[cid][:depth])
            for cid in ids_by_prefix[prefix]
            for depth in get_depths(cid, prefix)
        }
        terminal_ids = [
            str(cid)
            for cid in ids_by_prefix[prefix]
            if len(conversations[cid]) == len(prefix)
        ]
        return {
            "conv_id": ids_by_prefix[prefix][0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids_by_prefix[prefix]),
            "n_children": sum(len(path) == len(prefix) + 1 for path in subtree),
            "n_leaves": len(subtree - {path[:-1] for path in subtree if path}),
            "saved_tokens": sum(
                (len(ids_by_prefix[path]) - 1) * len(words(path[-1][1]))
                for path in subtree
                if path
            ),
            "ends_sha256": sha256(",".join(terminal_ids)),
        }

    def get_depths(cid: int, prefix: tuple) -> range:
        return range(len(prefix), len(conversations[cid]) + 1)

    return [build_node(prefix) for prefix in ids_by_prefix]
