"""Decode parser output: JSON documents of the form ``{"document": {"elements": [...]}}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import json_text
from paperloom.operators.joins import with_opaque_column
from paperloom.session import materialize

TEXT_TYPE = "text"
ELEMENT_SCHEMA = "struct<id: string, type: string, content: string>"
ELEMENTS_SCHEMA = f"array<{ELEMENT_SCHEMA}>"

# Rejection reasons for documents that produce no chunks. The first two mean the parser output itself is invalid.
MISSING = "missing"
MALFORMED = "malformed"
NO_ELEMENTS = "no_elements"
NO_TEXT = "no_text"


def decode_documents(documents: DataFrame) -> DataFrame:
    """Add each document's ``elements`` and a rejection ``reason`` (null if the document produces chunks).

    Nearly all documents match the declared schema and are parsed once. Only the rest are parsed again, to
    distinguish malformed JSON from a schema mismatch and to recover the valid elements of a mixed-type array.
    """
    if "elements" in documents.columns:
        return documents
    parsed = json_text.parse_typed_object(
        "parsed_content", f"document: struct<elements: {ELEMENTS_SCHEMA}>"
    )
    typed = F.col("_typed")
    recovered = F.col("_salvaged")
    elements = F.col("elements")
    is_schema_mismatch = typed.isNull() & json_text.is_json_object("parsed_content")
    reason = (
        F.when(F.col("parsed_content").isNull(), MISSING)
        .when(typed.isNull() & recovered.isNull(), MALFORMED)
        .when(elements.isNull() | (F.size(elements) == 0), NO_ELEMENTS)
        .when(~F.array_contains(elements["type"], TEXT_TYPE).eqNullSafe(True), NO_TEXT)
    )
    return (
        documents.transform(with_opaque_column, "_typed", parsed)
        .transform(
            with_opaque_column,
            "_salvaged",
            F.when(is_schema_mismatch, _parse_elements_lenient("parsed_content")),
        )
        .withColumn("elements", F.coalesce(typed["document"]["elements"], recovered))
        .withColumn("reason", reason)
        .drop("_typed", "_salvaged")
    )


def decode_and_materialize(documents: DataFrame) -> DataFrame:
    """Decode eagerly for jobs that call both ``extract_text_elements`` and ``get_rejected_documents``.

    Only text elements and the raw content of rejected documents are retained.
    """
    text_elements = F.filter("elements", lambda element: element["type"] == TEXT_TYPE)
    rejected_content = F.when(F.col("reason").isNotNull(), F.col("parsed_content"))
    return materialize(
        decode_documents(documents).withColumns(
            {"elements": text_elements, "parsed_content": rejected_content}
        )
    )


def _parse_elements_lenient(json_col: str) -> Column:
    """Parse a mixed-type element array from valid JSON. Falls back to strings, as variants reject duplicate keys."""
    as_variants = F.try_variant_get(
        F.try_parse_json(json_col), "$.document.elements", ELEMENTS_SCHEMA
    )
    as_strings = F.from_json(json_col, "document struct<elements: array<string>>")[
        "document"
    ]["elements"]
    return F.coalesce(
        as_variants,
        F.transform(as_strings, lambda element: F.from_json(element, ELEMENT_SCHEMA)),
        F.array(),
    )


def get_rejected_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that produce no chunks, each with its rejection ``reason``."""
    return (
        decode_documents(documents).filter(F.col("reason").isNotNull()).drop("elements")
    )


def explode_elements(documents: DataFrame) -> DataFrame:
    """Return one row per element, with the other document columns, ``element_id``, ``type`` and ``content``.

    A missing id or content defaults to the empty string.
    """
    passthrough_cols = [
        column for column in documents.columns if column != "parsed_content"
    ]
    element = F.col("_element")
    return (
        decode_documents(documents)
        .select(*passthrough_cols, F.explode("elements").alias("_element"))
        .select(
            *passthrough_cols,
            F.coalesce(element["id"], F.lit("")).alias("element_id"),
            element["type"].alias("type"),
            F.coalesce(element["content"], F.lit("")).alias("content"),
        )
    )


def extract_text_elements(documents: DataFrame) -> DataFrame:
    """Return the body text elements, which are the ones that become chunks."""
    return explode_elements(documents).filter(F.col("type") == TEXT_TYPE).drop("type")
