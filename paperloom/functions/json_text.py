"""Strict parsing of JSON from parsers, models and callers.

Spark's JSON readers stop after the first value and ignore trailing content. To detect it, the text is parsed as the
middle element of a three-element array, between two sentinels that hold its hash. Text that closes the array or opens
another one displaces a sentinel and is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    # By default, a string longer than 20 million characters is treated as a syntax error.
    "maxStringLen": str(2**31 - 1),
}


def parse_typed_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse the text as ``struct<fields_ddl>``. Returns null unless it is exactly one JSON object matching the schema.

    For duplicate keys, the last value is used.
    """
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        envelope,
        f"values array<struct<{fields_ddl}, _seal: string>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        entries = parsed["values"]
        sentinels_match = (F.get(entries, 0)["_seal"] == digest) & (
            F.get(entries, 2)["_seal"] == digest
        )
        return F.when(
            parsed["misfit"].isNull() & sentinels_match, entries[1].dropFields("_seal")
        )

    # Bind the result to a lambda variable so that the text is not re-parsed for each reference.
    return F.transform(F.array(parsed), extract_payload)[0]


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object, regardless of schema."""
    return parse_typed_object(text, "anything: string").isNotNull()


def parse_untyped_object(text: Column | str, field_names: Iterable[str]) -> Column:
    """Like ``parse_typed_object``, but parse each field as a variant. Read the values with ``field``."""
    return parse_typed_object(
        text,
        ", ".join(f"`{name}`: variant" for name in dict.fromkeys(field_names))
        or "anything: string",
    )


def field(json_object: Column, name: str, data_type: str = "string") -> Column:
    """Cast a ``parse_untyped_object`` field to ``data_type``, or return null. Non-strings are not coerced to string."""
    value = json_object[name]
    if data_type == "string":
        value = F.when(F.schema_of_variant(value) == "STRING", value)
    return F.try_variant_get(value, "$", data_type)
