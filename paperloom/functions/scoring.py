"""Rule-based scorers and parsers for LLM judge replies."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions import json_text
from paperloom.functions.text import PAPER_ID, hashtag_count, strip, word_count

# The word limit for answers is exclusive. Posts should also fall within these inclusive ranges.
WORD_LIMIT = 350
POST_WORD_RANGE = (150, 250)
POST_HASHTAG_RANGE = (2, 3)

_PLACEHOLDER = re.compile(r"\{\{\s*(\w+)\s*\}\}")


def under_word_limit(answer: Column | str, limit: int = WORD_LIMIT) -> Column:
    return word_count(answer) < limit


def post_format_checks(post: Column | str) -> dict[str, Column]:
    """Return a boolean check for each post format rule in the system prompt, keyed by name."""
    return {
        "right_length": word_count(post).between(*POST_WORD_RANGE),
        "right_hashtags": hashtag_count(post).between(*POST_HASHTAG_RANGE),
        "with_citation": F.regexp_like(post, F.lit(PAPER_ID)),
    }


def render_template(template: str, **values: Column) -> Column:
    """Substitute columns for a template's ``{{ name }}`` placeholders, rendering null as ''.

    The template is split before substitution, so placeholders inside a value are never expanded.
    """
    parts = _PLACEHOLDER.split(template)
    if unknown := set(parts[1::2]) - set(values):
        raise ValueError(
            f"the template names {sorted(unknown)}, but only {sorted(values)} are available"
        )
    return F.concat_ws(
        "",
        *[
            values[part] if index % 2 else F.lit(part)
            for index, part in enumerate(parts)
        ],
    )


def read_verdict(reply: Column | str) -> Column:
    """Parse a JSON object's ``result`` of 'yes' or 'no' (case-insensitive) as a boolean; otherwise return null."""
    verdicts = F.create_map(F.lit("yes"), F.lit(True), F.lit("no"), F.lit(False))
    return verdicts[
        F.lower(json_text.parse_typed_object(reply, "result: string")["result"])
    ]


def read_score(reply: Column | str) -> Column:
    """Parse a reply as a single digit from 1 to 5, ignoring surrounding spaces; otherwise return null."""
    digit = F.trim(reply)
    return F.when(digit.isin(*"12345"), digit).cast("int")


def parse_choice_index(reply: Column | str, choices: Sequence[str]) -> Column:
    """Return the zero-based index of the choice equal to the stripped, lowercased reply, or null if none matches."""
    position = F.array_position(F.lit(list(choices)), F.lower(strip(reply)))
    return (F.nullif(position, F.lit(0)) - 1).cast("int")
