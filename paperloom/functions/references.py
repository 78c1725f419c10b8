"""Column expressions that decode HTML5 character references, such as ``&eacute;``, ``&#233;`` and ``&#xE9;``."""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.arrays import nested_literal, let
from paperloom.functions.encodings import upper_half

# Spark map lookups are linear scans, so the roughly 2,000 entity names are hash-bucketed into small maps.
_NUM_BUCKETS = 512

_CHAR_REFERENCE_PATTERN = r"\A(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]{1,32}+;)"
# Pre-HTML5 entity names, which also match without a semicolon and as a prefix of a longer word.
_LEGACY_ENTITY_PATTERN = r"\A(?:{})".format(
    "|".join(sorted((name for name in html5 if ";" not in name), key=len, reverse=True))
)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def decode_html_entities(text: Column) -> Column:
    """Decode character references in a single pass. Ampersands that do not start a reference are preserved."""
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for name, value in html5.items():
        buckets[zlib.crc32(name.encode()) % _NUM_BUCKETS][name] = value
    entity_maps = nested_literal(buckets, "array<map<string, string>>")

    def lookup_entity(name: Column) -> Column:
        return entity_maps[(F.crc32(name) % _NUM_BUCKETS).cast("int")][name]

    def decode_part(part: Column) -> Column:
        def replace_prefix(pattern: str, decoder: Callable[[Column], Column]) -> Column:
            return let(
                F.regexp_extract(part, pattern, 0),
                lambda ref: F.overlay(part, decoder(ref), 1, F.length(ref)),
            )

        decoded = replace_prefix(
            _CHAR_REFERENCE_PATTERN,
            lambda ref: F.when(
                ref.startswith("#"), _decode_numeric_reference(ref)
            ).otherwise(lookup_entity(ref)),
        )
        return F.coalesce(
            decoded,
            replace_prefix(_LEGACY_ENTITY_PATTERN, lookup_entity),
            F.concat(F.lit("&"), part),
        )

    parts = F.transform(
        F.split(text, "&"),
        lambda part, index: F.when(index == 0, part).otherwise(decode_part(part)),
    )
    return F.when(text.contains("&"), F.array_join(parts, "")).otherwise(text)


def _decode_numeric_reference(reference: Column) -> Column:
    """Decode a numeric reference, mapping C1 controls through Windows-1252 and invalid code points to U+FFFD."""
    # Eight significant digits are enough to detect an out-of-range code point.
    digits = F.concat(
        F.lit("0"), F.regexp_extract(reference, "#[xX]?0*+([0-9a-fA-F]{0,8})", 1)
    )
    code_point = (
        F.when(reference.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("long")
    )

    def to_char(code: Column) -> Column:
        return (
            F.when(
                (code == 0) | (code > sys.maxunicode) | code.between(0xD800, 0xDFFF),
                _REPLACEMENT_CHAR,
            )
            .when(
                code.between(0x80, 0x9F),
                F.substring(F.lit(upper_half("cp1252")), (code - 0x7F).cast("int"), 1),
            )
            .otherwise(
                F.decode(F.unhex(F.format_string("0000FEFF%08X", code)), "UTF-32")
            )
        )

    return let(code_point, to_char)
