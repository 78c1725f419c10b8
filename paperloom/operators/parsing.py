"""Parsers that convert raw file content into an element tree.

A parser maps a DataFrame of files to a DataFrame of documents. It replaces ``content`` with ``parsed_content``
(the tree as JSON) and ``error`` (the reason parsing failed). Exactly one of the two is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from paperloom.functions.encodings import decode_page
from paperloom.operators.documents import TEXT_TYPE
from paperloom.operators.html import extract_html_elements, looks_like_html
from paperloom.operators.joins import with_opaque_column
from paperloom.operators.tasks import Batches, map_batches

Parser = Callable[[DataFrame], DataFrame]

EMPTY_FILE = "empty file"
NOT_UTF8 = "not valid UTF-8"
ONLY_MARKUP = "no text outside the markup"


def _elements_to_json(elements: Column) -> Column:
    """Serialize an array of element structs to a JSON document, assigning 0-based ids."""
    indexed_elements = F.transform(
        elements, lambda element, index: element.withField("id", index)
    )
    return F.to_json(
        F.struct(F.struct(indexed_elements.alias("elements")).alias("document"))
    )


def parse_plain_text(files: DataFrame) -> DataFrame:
    """Parse UTF-8 text into blocks separated by blank lines. A leading '#' marks a title and '|' a table."""
    text = F.col("content").cast("string")
    return _with_parse_result(
        files, _split_text_blocks(text), F.when(~F.is_valid_utf8(text), NOT_UTF8)
    )


def parse_html(files: DataFrame) -> DataFrame:
    """Parse HTML with ``extract_html_elements``. Binary ``content`` is first decoded with ``decode_page``."""
    elements_df = with_opaque_column(
        files, "elements", extract_html_elements(_page_text(files))
    )
    return _with_parse_result(
        elements_df, F.col("elements"), F.when(F.size("elements") == 0, ONLY_MARKUP)
    ).drop("elements")


def parse_html_or_text(files: DataFrame) -> DataFrame:
    """Detect HTML from the start of each file, then parse it like ``parse_html`` or ``parse_plain_text``."""
    text = F.col("content").cast("string")
    is_html = F.col("is_page")
    elements = F.when(is_html, extract_html_elements(_page_text(files))).otherwise(
        _split_text_blocks(text)
    )
    elements_df = with_opaque_column(
        files.withColumn("is_page", looks_like_html(_page_text(files))),
        "elements",
        elements,
    )
    error = F.when(is_html, F.when(F.size("elements") == 0, ONLY_MARKUP)).when(
        ~F.is_valid_utf8(text), NOT_UTF8
    )
    return _with_parse_result(elements_df, F.col("elements"), error).drop(
        "is_page", "elements"
    )


def _page_text(files: DataFrame) -> Column:
    is_binary = isinstance(files.schema["content"].dataType, BinaryType)
    return decode_page(F.col("content")) if is_binary else F.col("content")


def _split_text_blocks(text: Column) -> Column:
    def to_element(block: Column) -> Column:
        element_type = (
            F.when(block.startswith("#"), "title")
            .when(block.startswith("|"), "table")
            .otherwise(TEXT_TYPE)
        )
        return F.struct(element_type.alias("type"), block.alias("content"))

    return F.transform(
        F.array_remove(
            F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), r"\n{2,}"), ""
        ),
        to_element,
    )


def _with_parse_result(files: DataFrame, elements: Column, error: Column) -> DataFrame:
    return (
        files.withColumn(
            "error", F.when(F.length("content") == 0, EMPTY_FILE).otherwise(error)
        )
        .withColumn(
            "parsed_content",
            F.when(F.col("error").isNull(), _elements_to_json(elements)),
        )
        .drop("content")
    )


class LayoutBlock(NamedTuple):
    """A page region detected by a layout library. Coordinates are fractions of the page's width and height."""

    page: int
    left: float
    right: float
    top: float
    type: str
    content: str


_EXTRACTION_SCHEMA = (
    "elements array<struct<type: string, content: string, page_id: int>>, error string"
)


def make_layout_parser(
    extract_blocks: Callable[[bytes], Iterable[LayoutBlock]],
) -> Parser:
    """Build a parser for paged formats such as PDF by wrapping the caller's layout library.

    ``extract_blocks`` runs on executors and may return a file's blocks in any order. If it raises, the
    exception is recorded in that file's ``error`` and other files are unaffected.
    """

    def extract_elements(content: bytes) -> dict:
        try:
            blocks = _sort_by_reading_order(
                [LayoutBlock(*block) for block in extract_blocks(content)]
            )
            return {
                "elements": [
                    (block.type, block.content.encode(errors="replace"), block.page)
                    for block in blocks
                ]
            }
        except Exception as exc:
            return {"error": repr(exc)}

    def parse(files: DataFrame) -> DataFrame:
        extraction_schema = StructType.fromDDL(_EXTRACTION_SCHEMA)
        arrow_schema = to_arrow_schema(extraction_schema)

        def parse_batches(batches: Batches) -> Batches:
            for batch in batches:
                parsed = pa.RecordBatch.from_pylist(
                    [extract_elements(file.as_py()) for file in batch["content"]],
                    arrow_schema,
                )
                passthrough = batch.drop_columns(["content"])
                yield pa.record_batch(
                    passthrough.columns + parsed.columns,
                    names=passthrough.schema.names + parsed.schema.names,
                )

        extracted_df = map_batches(
            files,
            parse_batches,
            StructType(files.drop("content").schema.fields + extraction_schema.fields),
        )
        document_json = _elements_to_json(F.col("elements"))
        return extracted_df.withColumn(
            "parsed_content", F.when(F.col("error").isNull(), document_json)
        ).drop("elements")

    return parse


def _sort_by_reading_order(blocks: list[LayoutBlock]) -> list[LayoutBlock]:
    """Sort the blocks of one- and two-column pages into reading order.

    A block spanning the page's midline starts a new horizontal band. Within a band, the left column precedes the right.
    """
    top_to_bottom = sorted(
        blocks, key=lambda block: (block.page, block.top, block.left)
    )
    bands = accumulate(block.left < 0.5 < block.right for block in top_to_bottom)
    sort_keys = [
        (block.page, band, block.left >= 0.5)
        for block, band in zip(top_to_bottom, bands)
    ]
    return [
        block
        for _, block in sorted(zip(sort_keys, top_to_bottom), key=lambda pair: pair[0])
    ]
