import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paperloom.llm.conversation_digests import compute_trie_digests
from paperloom.llm.prefix_trie import build_prefix_trie
from paperloom.llm.radix_tree import Node
from paperloom.operators import groups
from paperloom.session import session_settings
from tests.comparing import assert_same_rows, rows
from tests.llm.chats import brute_force_trie, group_by_conversation, make_turns_df
from tests.llm.corpus import with_clashing_columns

# Synthetic turns. The last two would collide if role and text were simply joined with ":".
TURNS = [
    ("user", "hi there"),
    ("assistant", "hi there"),
    (None, None),
    ("", ""),
    ("a:b", "c d e"),
    ("a", "b:c d e"),
]


def expected_trie_nodes(
    turns: list[tuple], empty_conv_ids: tuple[int, ...] = ()
) -> list[dict]:
    conversations = {
        conv_id: [row[1:] for row in conv_turns]
        for conv_id, conv_turns in group_by_conversation(turns).items()
        if conv_id is not None
    }
    return brute_force_trie(dict.fromkeys(empty_conv_ids, []) | conversations)


@given(st.lists(st.lists(st.sampled_from(b"\x00\x01\xff"), max_size=6).map(bytes)))
def test_radix_tree_is_sorted_and_path_compressed(keys):
    root = Node()
    for key in keys:
        root.insert(key, key)
    assert [key for node, _ in root.walk() for key in node.values] == sorted(keys)
    assert all(
        node.values or len(list(node.children)) > 1
        for node, parent in root.walk()
        if parent
    )


def test_node_grows_through_four_capacities():
    root = Node()
    first_bytes = random.Random(1).sample(range(256), 256)
    capacities = []
    for count, byte in enumerate(first_bytes, 1):
        for _ in range(2):
            root.insert(bytes([byte, 7]), byte)
        capacities.append(root.children.capacity)
        assert [child.values for _, child in root.children] == [
            [byte] * 2 for byte in sorted(first_bytes[:count])
        ]
    assert capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208


@pytest.mark.parametrize(
    ("segment_turns", "block_turns", "crowded_rows"),
    [(512, 100_000, 50_000), (3, 7, 12)],
)
def test_trie_matches_brute_force_regardless_of_partitioning(
    spark, monkeypatch, segment_turns, block_turns, crowded_rows
):
    monkeypatch.setattr(groups, "CROWDED_ROWS", crowded_rows)
    rng, chats = random.Random(2), [[TURNS[0]]]
    for _ in range(300):
        prefix = rng.choice(chats)[: rng.randrange(16)]
        chats.append(
            prefix + rng.choices(TURNS, k=rng.randrange(5))
            or [("user", f"new {len(chats)}")]
        )
    chats += [TURNS] * 150 + [[("user", "word " * 200_000)]] * 2
    ids = rng.sample(range(-50, 5_000), len(chats))
    turns = [
        (conv_id, 2 * i or None, *turn)
        for conv_id, chat in zip(ids, chats)
        for i, turn in enumerate(chat)
    ]
    conv_ids_df = spark.createDataFrame(
        [(ids[0],), (-99,), (-99,), (9_000,), (None,)], "conv_id long"
    )
    turns_df = with_clashing_columns(
        make_turns_df(spark, [*turns, (None, 0, "user", "lost")])
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        trie = build_prefix_trie(turns_df, conv_ids_df, segment_turns, block_turns)
    assert_same_rows(
        rows(compute_trie_digests(trie)), expected_trie_nodes(turns, (-99, 9_000))
    )
    assert max(len(row["members"]) for row in rows(trie.endings)) <= block_turns


def test_tied_and_duplicate_turns_are_ordered_deterministically(spark):
    tied_turns = [("user", "a"), ("user", "b"), ("user", "b")]
    turns = [(1, 0, *turn) for turn in tied_turns] + [
        (2, 0, *turn) for turn in reversed(tied_turns)
    ]
    nodes = rows(build_prefix_trie(make_turns_df(spark, turns)).nodes.orderBy("depth"))
    assert [
        (node["depth"], node["n_convs"], node["saved_tokens"]) for node in nodes
    ] == [
        (0, 2, 3),
        (1, 2, 3),
        (2, 2, 2),
        (3, 2, 1),
    ]


def test_empty_turns_yield_root_only_if_conversations_exist(spark):
    empty_df = make_turns_df(spark, [])
    assert compute_trie_digests(build_prefix_trie(empty_df)).isEmpty()
    assert rows(
        compute_trie_digests(
            build_prefix_trie(empty_df, spark.range(2).toDF("conv_id"))
        )
    ) == expected_trie_nodes([], (0, 1))
