"""Decode web page bytes to text with a column expression that never fails on malformed input.

Spark supports only a few encodings and raises on malformed input, so bytes are decoded as Latin-1 and then mapped
through lookup tables built from Python's codecs.
"""

from __future__ import annotations

import codecs
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.arrays import nested_literal

# Declared charset label -> Python codec. Browsers treat some labels as aliases for their Windows supersets.
SINGLE_BYTE_CODECS = {
    **{
        f"iso-8859-{part}": f"iso8859_{part}"
        for part in (*range(2, 9), 10, *range(13, 17))
    },
    **{
        f"{prefix}{page}": f"cp{page}"
        for page in (874, *range(1250, 1259))
        for prefix in ("windows-", "cp")
    },
    **dict.fromkeys(("iso-8859-1", "latin1", "us-ascii", "ascii"), "cp1252"),
    **dict.fromkeys(("iso-8859-11", "tis-620"), "cp874"),
    "iso-8859-9": "cp1254",
    "koi8-r": "koi8_r",
    "koi8-u": "koi8_u",
    "ibm866": "cp866",
    "macintosh": "mac_roman",
}

# HTML5 prescans the first kilobyte of a page for a charset declaration.
_CHARSET_PRESCAN_BYTES = 1024
_HTML_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_CHARSET_DECLARATION = (
    r"""(?:<meta[\s/][^>]*?charset|\A<\?xml\s[^>]*?encoding)\s*=\s*["']?\s*([\w-]+)"""
)

# Matches hex-encoded UTF-16BE: a run of valid characters followed by an unpaired surrogate or a truncated code unit.
_INVALID_UTF16_UNIT_PATTERN = r"\G((?:(?!D[89A-F]).{4}|D[89AB]..D[C-F]..)*+).{2,4}"


def decode_page(content: Column) -> Column:
    """Decode a page's bytes to text and strip the byte order mark (BOM). Returns null for null input.

    A BOM takes precedence. Otherwise valid UTF-8 is decoded as UTF-8, since charset declarations are often stale, and
    anything else uses the declared charset if it is supported. Undecodable bytes are replaced, as in a browser.
    """
    as_utf8 = content.cast("string")
    is_utf8 = F.is_valid_utf8(as_utf8) | _starts_with_bytes(content, codecs.BOM_UTF8)
    byte_swapped_hex = F.regexp_replace(F.hex(content), "(..)(..)", "$2$1")
    non_utf8_text = (
        F.when(
            _starts_with_bytes(content, codecs.BOM_UTF16_BE),
            _decode_utf16_hex(F.hex(content)),
        )
        .when(
            _starts_with_bytes(content, codecs.BOM_UTF16_LE),
            _decode_utf16_hex(byte_swapped_hex),
        )
        .when(~is_utf8, _decode_declared_charset(F.decode(content, "ISO-8859-1")))
    )
    return F.coalesce(
        non_utf8_text, F.ltrim(F.make_valid_utf8(as_utf8), F.lit("\ufeff"))
    )


@cache
def upper_half(codec: str) -> str:
    """Return the characters for bytes 0x80-0xFF. Undefined bytes map to C1 controls below 0xA0, otherwise to U+FFFD."""
    return "".join(
        bytes([byte]).decode(codec, "ignore" if byte < 0xA0 else "replace") or chr(byte)
        for byte in range(0x80, 0x100)
    )


def _starts_with_bytes(content: Column, prefix: bytes) -> Column:
    return F.substring(content, 1, len(prefix)) == F.lit(prefix)


def _decode_utf16_hex(hex_text: Column) -> Column:
    return F.decode(
        F.unhex(F.regexp_replace(hex_text, _INVALID_UTF16_UNIT_PATTERN, "$1FFFD")),
        "UTF-16",
    )


def _decode_declared_charset(latin1_text: Column) -> Column:
    """Decode using the page's declared charset. Returns null if the charset is missing or unsupported."""
    head = F.regexp_replace(
        F.lower(F.left(latin1_text, F.lit(_CHARSET_PRESCAN_BYTES))), _HTML_COMMENT, ""
    )
    decoding_tables = nested_literal(
        {label: upper_half(codec) for label, codec in SINGLE_BYTE_CODECS.items()},
        "map<string, string>",
    )
    decoding_table = decoding_tables[F.regexp_extract(head, _CHARSET_DECLARATION, 1)]
    return F.call_function(
        "translate", latin1_text, F.lit(upper_half("latin_1")), decoding_table
    )
