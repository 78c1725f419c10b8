"""Line-level cleaning and document-level quality filtering, using only built-in Spark functions.

Lines repeated across the corpus are counted by hash. All other rules are evaluated per row, and duplicate rows get
identical results. Null text is treated as empty, and empty input produces no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.arrays import let
from paperloom.llm.frames import materialize_summary, packed
from paperloom.llm.words import WORD_PATTERN, word_count, split_words
from paperloom.operators.joins import fits_broadcast, salted_lookup, with_opaque_column
from paperloom.session import materialize

SYMBOL = "[#*$%&|<>]"

# Navigation link labels, matched only when they make up the whole line.
NAVIGATION_PHRASES = (
    *(
        "home",
        "menu",
        "search",
        "contact us",
        "about us",
        "log in",
        "login",
        "sign in",
        "sign up",
        "subscribe",
    ),
    *(
        "next",
        "next page",
        "previous",
        "previous page",
        "back to top",
        "skip to content",
        "read more",
        "share this",
    ),
)
# Phrases that indicate a legal notice, banner or placeholder text, matched anywhere in a short line.
BOILERPLATE_PHRASES = (
    *(
        "all rights reserved",
        "terms of use",
        "terms of service",
        "privacy policy",
        "cookie policy",
        "uses cookies",
    ),
    *("use cookies", "enable javascript", "javascript is disabled", "lorem ipsum"),
)

_SENTENCE_END = "[.!?:;…。！？؟।]"
_PUNCTUATION_OR_SYMBOL = r"[\p{P}\p{S}]"
_MENU_SEPARATOR = r"[|•·]|\s[>»›/]\s"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A line is flagged as:

    - ``navigation`` if it is a navigation link, or has three or more items averaging at most ``max_menu_item_words``
      words;
    - ``boilerplate`` if it contains a boilerplate phrase and has at most ``max_notice_length`` characters, or if it
      appears in at least ``min_repeats`` distinct texts. A text that would fail on repeated lines alone is treated as
      a duplicate and keeps them;
    - ``punctuation`` if it has no sentence terminator, or if its ratio of punctuation and symbols, excluding the first
      ``free_marks``, exceeds ``max_mark_share``.

    A document fails if it has fewer than ``min_words`` words, if more than ``max_repeat_percent`` of its words are in
    repeated trigrams, or if failed lines account for more than ``max_lost_share`` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_mark_share: float = 0.12
    free_marks: int = 6
    max_menu_item_words: int = 3
    max_notice_length: int = 200
    min_repeats: int = 20
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def failure(self, line: Column, is_repeated: Column) -> Column:
        """Return the first rule the line fails, or null. Lines with no words always pass."""
        num_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
        num_item_words = word_count(F.regexp_replace(line, _MENU_SEPARATOR, " "))
        is_menu = (num_separators >= 2) & (
            num_item_words <= (num_separators + 1) * self.max_menu_item_words
        )
        is_short = F.length(line) <= self.max_notice_length
        is_link = is_short & line.rlike(
            rf"(?iU)\A\W*+{_build_alternation_regex(self.navigation_phrases)}\W*+\z"
        )
        is_notice = is_short & line.rlike(
            rf"(?i)\b{_build_alternation_regex(self.boilerplate_phrases)}\b"
        )
        has_excess_punctuation = (
            F.regexp_count(line, F.lit(_PUNCTUATION_OR_SYMBOL)) - self.free_marks
            > F.length(line) * self.max_mark_share
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(is_menu | is_link, "navigation")
            .when(is_repeated | is_notice, "boilerplate")
            .when(~line.rlike(_SENTENCE_END) | has_excess_punctuation, "punctuation")
        )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for the original ``text``, the cleaned text and a pass/fail flag to each row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with at least one word that
    duplicate an earlier line) and ``n_repeat_words``. ``base_failed`` is true if the metrics alone reject the document.
    Cleaning adds ``clean_text``, ``failed_lines`` (zero-based line numbers and the rules they failed) and
    ``lost_share``. ``kept`` is true if the document passes.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def evaluate_line(line: Column, line_number: Column) -> Column:
        rule = rules.failure(line, F.array_contains("repeated", F.xxhash64(line)))
        return F.struct(
            line_number.alias("line"), rule.alias("rule"), line.alias("text")
        )

    # Carry the input columns under numbered aliases, since Spark cannot prune struct fields through multiple explodes.
    input_aliases = {f"own{i}": name for i, name in enumerate(documents.columns)}
    keyed = packed(
        documents,
        text=F.coalesce("text", F.lit("")),
        text_key=F.xxhash64("text"),
        doc_id=F.col("doc_id"),
    )
    keyed = keyed.withColumns(
        {alias: F.col("row")[name] for alias, name in input_aliases.items()}
    ).drop("row")
    repeated_lines = _find_repeated_lines(documents, rules)
    if fits_broadcast(repeated_lines):
        keyed = keyed.join(F.broadcast(repeated_lines), "text_key", "left")
    else:
        keyed = salted_lookup(
            keyed,
            repeated_lines,
            keyed.groupBy("text_key").count(),
            F.xxhash64("doc_id"),
        )
    tokenized = with_opaque_column(keyed, "words", split_words(text))
    # Keep the sort outside any lambda so that it uses codegen, which is twice as fast.
    tokenized = with_opaque_column(tokenized, "windows", _sorted_trigrams(words))
    tokenized = with_opaque_column(
        tokenized, "n_repeat_words", _count_repeated_words(F.col("windows"))
    )
    tokenized = with_opaque_column(
        tokenized, "lines", F.transform(F.split(text, "\n"), evaluate_line)
    )

    lines_with_words = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            lines_with_words, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    new_cols = {name: metric.cast("long") for name, metric in metrics.items()}
    too_repetitive = (
        100 * new_cols["n_repeat_words"]
        > rules.max_repeat_percent * new_cols["n_words"]
    )
    new_cols["base_failed"] = (new_cols["n_words"] < rules.min_words) | too_repetitive
    new_cols["clean_text"] = F.concat_ws(
        "\n", F.filter(lines, lambda line: line["rule"].isNull())["text"]
    )
    new_cols["failed_lines"] = F.transform(
        failed_lines, lambda line: line.dropFields("text")
    )
    new_cols["lost_share"] = F.length(
        F.concat_ws("", failed_lines["text"])
    ) / F.greatest(F.length(text), F.lit(1))
    new_cols["kept"] = ~new_cols["base_failed"] & (
        new_cols["lost_share"] <= rules.max_lost_share
    )
    passthrough_cols = [
        F.col(alias).alias(name)
        for alias, name in input_aliases.items()
        if name.lower() not in new_cols
    ]
    return tokenized.withColumns(new_cols).select(*passthrough_cols, *new_cols)


def _find_repeated_lines(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``repeated`` line hashes per ``text_key``, omitting texts where they exceed ``max_lost_share``."""
    lines = documents.select(
        F.xxhash64("text").alias("text_key"),
        F.length("text").alias("whole"),
        F.split("text", "\n").alias("lines"),
    )
    lines = lines.select("text_key", "whole", F.explode("lines").alias("line")).filter(
        F.col("line").rlike(WORD_PATTERN)
    )
    line_hashes = lines.select(
        "text_key",
        "whole",
        F.xxhash64("line").alias("line"),
        F.length("line").alias("length"),
    )
    line_hashes = materialize(line_hashes.distinct())
    frequent_lines = materialize_summary(
        line_hashes.groupBy("line").count().filter(F.col("count") >= rules.min_repeats)
    )
    if fits_broadcast(frequent_lines):
        line_hashes = line_hashes.join(F.broadcast(frequent_lines), "line", "left_semi")
    else:
        line_hashes = salted_lookup(
            line_hashes,
            frequent_lines.select("line"),
            frequent_lines,
            F.col("text_key"),
            "left_semi",
        )
    repeated_share = (F.sum("length") / F.max("whole")).alias("share")
    repeats_by_text = line_hashes.groupBy("text_key").agg(
        F.collect_list("line").alias("repeated"), repeated_share
    )
    return materialize_summary(
        repeats_by_text.filter(F.col("share") <= rules.max_lost_share).drop("share")
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their offset (``place``), sorted so duplicates are adjacent. Null if there are none."""
    num_trigrams = F.size(words) - 2
    shifted_words = [
        F.slice(words, offset + 1, num_trigrams).alias(f"word{offset}")
        for offset in range(3)
    ]
    return F.when(
        num_trigrams > 0,
        F.sort_array(
            F.arrays_zip(
                *shifted_words, F.sequence(F.lit(0), num_trigrams - 1).alias("place")
            )
        ),
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_same_trigram(left: Column, right: Column) -> Column:
        return (
            (left["word2"] == right["word2"])
            & (left["word1"] == right["word1"])
            & (left["word0"] == right["word0"])
        )

    def get_duplicate_positions(current: Column, index: Column) -> Column:
        previous = F.get(trigrams, index - 1)
        return F.when(
            is_same_trigram(current, previous),
            F.array(
                [
                    trigram["place"] + offset
                    for trigram in (current, previous)
                    for offset in range(3)
                ]
            ),
        )

    repeated_positions = F.array_distinct(
        F.flatten(F.array_compact(F.transform(trigrams, get_duplicate_positions)))
    )
    return F.coalesce(F.array_size(repeated_positions), F.lit(0))


def _build_alternation_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"
