"""Column expressions for text cleaning, tokenization and counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s and \w are ASCII only, so the classes are defined explicitly. Whitespace is Unicode whitespace plus
# the separators U+001C-U+001F. A word character is a Unicode letter, a number or the underscore.
# Listing printable ASCII first is a fast path: the classes are unchanged, but most characters need one comparison.
_WHITESPACE_CHARS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x20\x85\p{Z}"
SPACE = f"[[^!-~]&&[{_WHITESPACE_CHARS}]]"
NON_SPACE = f"[!-~[^{_WHITESPACE_CHARS}]]"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
TERM_CHARACTER = r"[\p{L}\p{N}]"
PAPER_ID = r"[0-9]{4}\.[0-9]+v[0-9]+"

# Matching starts at the hyphen, which is three times as fast as starting at each word character. \G excludes a
# hyphen whose word character was consumed by the previous match, and {1,2} lets the lookbehind match a surrogate pair.
# Possessive quantifiers keep matching time linear on long runs of whitespace.
_HYPHENATED_LINE_BREAK = rf"-(?<!\G-)(?<={WORD_CHARACTER}{{1,2}}-)[{SPACE}&&[^\n]]*+\n{SPACE}*+({WORD_CHARACTER})"
_IRREGULAR_SPACE = rf"{SPACE}(?:{SPACE}++|(?<!\x20))"
_LEADING_TRAILING_SPACE = rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z"
_HASHTAG = f"(?<!{NON_SPACE})#{TERM_CHARACTER}"


def dehyphenate(text: Column | str) -> Column:
    """Rejoin words hyphenated across a line break, in a single pass of non-overlapping matches."""
    return F.regexp_replace(text, _HYPHENATED_LINE_BREAK, "$1")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_SPACE, " "))


def clean_text(text: Column | str) -> Column:
    """Remove page layout artifacts by dehyphenating words and normalizing whitespace."""
    return normalize_whitespace(dehyphenate(text))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(text, _LEADING_TRAILING_SPACE, "")


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return F.regexp_like(text, F.lit(NON_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric search terms, in order. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(f"{TERM_CHARACTER}+"), 0
    )


def has_terms(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(TERM_CHARACTER))


def distinct_terms(text: Column | str) -> Column:
    return F.array_distinct(terms(text))


def term_buckets(text: Column | str, num_buckets: int) -> Column:
    """Hash terms to distinct bucket ids below ``num_buckets``. This bounds model size without dropping any term."""
    return F.array_distinct(
        F.transform(terms(text), lambda term: F.pmod(F.hash(term), F.lit(num_buckets)))
    )


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text, F.lit(f"{NON_SPACE}+"))


def hashtag_count(text: Column | str) -> Column:
    """Count words that start with '#' followed by a letter or number."""
    return F.regexp_count(text, F.lit(_HASHTAG))


def cited_papers(text: Column | str) -> Column:
    """Extract distinct paper ids in order of first occurrence."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(PAPER_ID), 0))


def concat_text_parts(parts: Column) -> Column:
    """Concatenate the ``text`` fields of an ``array<struct<text>>``. A null array yields null."""
    return F.array_join(parts["text"], "")


def first_text(parts: Column) -> Column:
    """Return the ``text`` of the first element of an ``array<struct<text>>``, or null."""
    return F.get(parts, 0)["text"]


def has_text(parts: Column) -> Column:
    """Check whether any element of an ``array<struct<text>>`` has a non-null ``text``, even an empty one."""
    return F.array_max(parts["text"]).isNotNull()


def fingerprint(*values: Column | str) -> Column:
    """Compute a SHA-256 digest to use as a compact key for long values in shuffles, joins and streaming state."""
    fields = [
        (F.col(value) if isinstance(value, str) else value).alias(f"_{i}")
        for i, value in enumerate(values)
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
