import hashlib
import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paperloom.llm.bpe import ByteBpe
from paperloom.llm.plans import TOKENIZER_FILE, load_tokenizer, token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_sorted,
    make_documents_df,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1c",
    "'s",
    "'LL",
    "'",
    "a",
    "aaaa",
    "the",
    "12",
    "é",
    "!?",
]
FRAGMENTS += ["<|endoftext|>", "<|endof", "🙂", "====", "\u0301"]


@pytest.fixture(scope="module")
def ours() -> ByteBpe:
    return load_tokenizer()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_reference_tokenizer(spark, texts, corpus, library):
    encodings = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert collect_sorted(token_digests(spark, corpus)) == [
        {
            "doc_id": doc_id,
            "n_tokens": len(encoding.ids),
            "ids_sha256": sha256(",".join(map(str, encoding.ids))),
            "decoded_sha256": sha256(
                library.decode(encoding.ids, skip_special_tokens=False)
            ),
        }
        for doc_id, encoding in enumerate(encodings)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_for_arbitrary_batches(ours, library, batch):
    assert ours.ids_of(pa.array(batch)).to_pylist() == [
        library.encode(text).ids for text in batch
    ]


def test_pretokenization_matches_reference_across_unicode(ours, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    batch = [f"{character}'s  {character}" for character in characters]
    assert ours.ids_of(pa.array(batch)).to_pylist() == [
        encoding.ids for encoding in library.encode_batch_fast(batch)
    ]


def test_encode_decode_round_trip(spark, ours):
    documents = with_clashing_columns(make_documents_df(spark, 2 * EDGE_CASE_TEXTS))
    decoded_rows = collect_sorted(ours.decode(ours.encode(documents)))
    assert [row["decoded"] for row in decoded_rows] == [
        text or "" for text in 2 * EDGE_CASE_TEXTS
    ]
    assert decoded_rows == collect_sorted(ours.round_trip(documents))
    assert_clashing_columns_preserved(decoded_rows)


def test_decode_handles_invalid_ids_and_partial_characters(spark, ours, library):
    partial_char_ids = library.encode("🙂").ids[:1]
    edge_case_ids = [None, [], [64, None, -1, 10**6, 50256], [*partial_char_ids, 64]]
    decoded_rows = collect_sorted(
        ours.decode(
            spark.createDataFrame(
                enumerate(edge_case_ids), "doc_id long, token_ids array<int>"
            )
        )
    )
    assert [row["decoded"] for row in decoded_rows] == [
        "",
        "",
        "a<|endoftext|>",
        library.decode(edge_case_ids[-1]),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_empty_corpus(spark, no_documents):
    assert token_digests(spark, no_documents).isEmpty()


def test_long_word_is_merged_in_short_chunks(ours, library, monkeypatch):
    word = "".join(random.Random(1).choices(string.ascii_lowercase, k=300_000))
    max_lengths = []
    original_merge = ours._merge
    monkeypatch.setattr(
        ours,
        "_merge",
        lambda *args: max_lengths.append(np.bincount(args[1]).max())
        or original_merge(*args),
    )
    assert ours.ids_of(pa.array([word])).to_pylist() == [
        library.encode(word, add_special_tokens=False).ids
    ]
    assert max(max_lengths) < 200
