"""Byte-level BPE encoding and decoding, with the merges of a whole batch of texts done together in NumPy.

The different words of a batch lie in one flat array of symbols. Each round finds the rank of adjacent pairs by binary
search over the sorted pair keys, merges in every word the pairs of its lowest rank, and sets finished words aside.
Each row is handled by itself, so repeated rows come out alike and an empty table gives no rows.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.arrays import (
    lengths_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    slice_by_cost,
    find_runs,
    rebatch_texts,
)
from paperloom.llm.frames import packed, configure_text_batches, unpack_columns

# The letters and digits that came after Unicode 16. The tokenizers library splits them off as it does symbols.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
# The endings that form a word with the apostrophe before them.
_CONTRACTION = regex.compile("'(?:s|t|re|ve|m|ll|d)")

_NO_MERGE = np.iinfo(np.int32).max
_TOKEN_IDS_PER_BATCH = 1 << 18


class ByteBpe:
    """A byte-level BPE tokenizer, read from a file in the JSON format of the tokenizers library.

    It gives the ids that this library gives without added special tokens, truncation or padding. A special token
    that is spelt out in a text becomes its id. Only the process that reads the file needs it.
    """

    def __init__(self, path: str | Path) -> None:
        description = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(description)
        ids = description["model"]["vocab"]
        merges = description["model"]["merges"]
        self._special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_token = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._classes = _build_char_class_table()

        characters = _bytes_to_unicode()
        self._byte_ids = np.array(
            [ids[character] for character in characters], np.int32
        )
        byte_of = {character: byte for byte, character in enumerate(characters)}
        spelling = {
            number: token.encode() for token, number in self._special_ids.items()
        }
        spelling |= {
            number: bytes(map(byte_of.get, token))
            for token, number in ids.items()
            if number not in spelling
        }
        self._spellings = pa.array(
            [spelling.get(number, b"") for number in range(max(spelling) + 2)]
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._merged_ids = np.array(
            [ids[left + right] for left, right in pairs], np.int32
        )
        keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
        )
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self._may_join = np.zeros((256, 256), bool)
        for left, right in pairs:
            self._may_join[byte_of[left[-1]], byte_of[right[0]]] = True

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids``, the ids of each row's whole ``text``. A null text has none. Nothing is shuffled."""
        encoded = self._udf(documents, ByteBpe._encoded, "array<int>")
        return documents.withColumn("token_ids", encoded(F.make_valid_utf8("text")))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``decoded``, the text of each row's ``token_ids``.

        Null arrays and null or unknown ids add no text, and bytes that are no valid UTF-8 become U+FFFD.
        """
        return encoded.withColumn(
            "decoded", self._udf(encoded, ByteBpe._decoded, "string")("token_ids")
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """``decode(encode(documents))`` in one visit to Python."""
        coded = self._udf(
            documents, ByteBpe._round_trips, "token_ids array<int>, decoded string"
        )
        both = coded(F.make_valid_utf8("text"))
        return unpack_columns(
            packed(documents, both=both).select("row", "both.*"), "token_ids", "decoded"
        )

    def _udf(
        self, rows: DataFrame, method: Callable, result_type: str
    ) -> Callable[[str], Column]:
        configure_text_batches(rows.sparkSession)
        shared = rows.sparkSession.sparkContext.broadcast(self)

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return method(shared.value, batches)

        return F.arrow_udf(apply, result_type)

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(self.ids_of, rebatch_texts(batches))

    def _decoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
            yield from (
                self._texts_of(ids[part])
                for part in slice_by_cost(lengths + 1, _TOKEN_IDS_PER_BATCH)
            )

    def _round_trips(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in self._encoded(batches):
            yield pa.StructArray.from_arrays(
                [ids, self._texts_of(ids)], ["token_ids", "decoded"]
            )

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts inside a task."""
        data, text_bounds = to_bytes_and_offsets(texts)
        character_bounds = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10), len(data)
        )
        cuts = character_bounds[
            self._word_bounds(
                data.decode(), np.searchsorted(character_bounds, text_bounds)
            )
        ]
        words = from_bytes_and_offsets(data, cuts).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(cuts, text_bounds)), ids.values
        )

    def _word_bounds(self, joined: str, text_bounds: np.ndarray) -> np.ndarray:
        """Whether a word, within which symbols merge, begins or ends before each character and after the last.

        A word is a special token, a contraction or a run of one class. The last of some white space goes apart if
        more text follows, and if it is a blank it begins that next word.
        """
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        classes = self._classes[codes]
        is_border = np.zeros(len(codes) + 1, bool)
        texts = pairwise(text_bounds.tolist())
        special = [
            found.span()
            for start, end in texts
            for found in self._special_token.finditer(joined, start, end)
        ]
        is_border[text_bounds] = is_border[np.array(special, int)] = True

        is_bound = is_border.copy()
        is_bound[1:-1] |= classes[1:] != classes[:-1]
        last_space = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_border[1:-1]
        )
        is_bound[last_space] = True
        is_bound[last_space[codes[last_space] == ord(" ")] + 1] = False
        for start, end in map(regex.Match.span, _CONTRACTION.finditer(joined)):
            if is_bound[start] and not is_border[start + 1 : end].any():
                is_bound[start + 1], is_bound[end] = False, True
        for start, end in special:
            is_bound[start + 1 : end] = False
        return is_bound

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        data, bounds = to_bytes_and_offsets(words)
        letters = np.frombuffer(data, np.uint8)
        # A word is cut between any two bytes that no merge joins, so a very long one falls into short pieces.
        opens_piece = np.ones(len(letters) + 1, bool)
        opens_piece[1:-1] = ~self._may_join[letters[:-1], letters[1:]]
        opens_piece[bounds] = True
        pieces = np.cumsum(opens_piece)
        symbols, piece = self._merge(self._byte_ids[letters], pieces[:-1])
        merged = pa.ListArray.from_arrays(
            np.searchsorted(piece, pieces[bounds]).astype(np.int32), symbols
        )
        special = pa.array(
            [[number] for number in self._special_ids.values()], merged.type
        )
        return pc.coalesce(
            special.take(
                pc.index_in(words, pa.array(list(self._special_ids), words.type))
            ),
            merged,
        )

    def _merge(
        self, symbols: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no word has a pair left. ``word`` tells whose each symbol is, before and after."""
        finished = [(symbols[:0], word[:0])]
        ranks = self._ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts, lengths = find_runs(word)
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            goes_on = lowest != _NO_MERGE
            finished.append((symbols[~goes_on], word[~goes_on]))

            # Of pairs that overlap, as in "aaaa", every other one merges, starting from the left.
            chosen = np.flatnonzero((ranks == lowest) & goes_on)
            in_turn = np.arange(len(chosen))
            chosen = chosen[
                (in_turn - np.repeat(*find_runs(chosen - in_turn))) % 2 == 0
            ]
            symbols[chosen] = self._merged_ids[ranks[chosen]]

            goes_on[chosen + 1] = False
            ranks[chosen] = ranks[chosen - 1] = -1
            staying = np.flatnonzero(goes_on)
            symbols = symbols[staying]
            word = word[staying]
            ranks = ranks[staying]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, word, changed)
        symbols, word = map(np.concatenate, zip(*finished))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _ranks(
        self, symbols: np.ndarray, word: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """The rank of the merge of the symbol at each place with the next one of its word."""
        following = np.minimum(places + 1, len(symbols) - 1)
        keys = symbols[places].astype(np.int64) << 32 | symbols[following]
        found = np.searchsorted(self._pair_keys, keys)
        is_pair = (
            (self._pair_keys[found] == keys)
            & (word[places] == word[following])
            & (following > places)
        )
        return np.where(is_pair, self._pair_ranks[found], _NO_MERGE)

    def _texts_of(self, ids: pa.Array) -> pa.Array:
        nothing = len(self._spellings) - 1
        numbers = pc.list_flatten(ids).fill_null(nothing).to_numpy()
        numbers = np.where((numbers < 0) | (numbers > nothing), nothing, numbers)
        data, token_bounds = to_bytes_and_offsets(self._spellings.take(numbers))
        texts = from_bytes_and_offsets(
            data,
            token_bounds[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string()
        )


def _build_char_class_table() -> np.ndarray:
    every_character = "".join(map(chr, range(sys.maxunicode + 1)))
    classes = np.full(len(every_character), _OTHER, np.uint8)
    for own_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for found in regex.finditer(pattern, every_character):
            classes[slice(*found.span())] = own_class
    for codes in (entry.split("-") for entry in _NEWER_CHARACTERS.split()):
        classes[int(codes[0], 16) : int(codes[-1], 16) + 1] = _OTHER
    return classes


def _bytes_to_unicode() -> list[str]:
    """How a vocabulary spells each byte: a visible Latin-1 character as itself, the others from U+0100 on."""
    stand_ins = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(stand_ins)
        for byte in range(256)
    ]


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    splitter = description["pre_tokenizer"] or {}
    extras = [
        description["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
    ]
    extras += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in description["added_tokens"]:
        extras += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    if (
        (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
        or model.get("ignore_merges")
        or any(extras)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
