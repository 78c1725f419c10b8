"""Parse HTML into typed elements in reading order using native Spark expressions, with no Python worker or shuffle.

One pass tokenizes tags, comments and declarations following HTML5 rules and keeps only the name of each tag. *Zone*
tags, such as ``nav`` and ``table``, then split the page into segments, and the running nesting depth of each zone
determines the type of each segment. All other non-inline tags split a segment into elements.

Missing tags are not inferred, unmatched closing tags close nothing, and unclosed tags extend to the end of the page.
The patterns run in linear time and constant stack space on any input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.arrays import nested_literal, let, scan_array
from paperloom.functions.references import decode_html_entities
from paperloom.functions.text import normalize_whitespace
from paperloom.operators.documents import TEXT_TYPE

INLINE_TAGS = ("a", "b", "i", "u", "em", "strong", "span", "code", "sub", "sup")

# Element type for the text in each zone. When zones are nested, the one listed first takes precedence.
ZONE_TYPES = {
    "nav": "page_header",
    "header": "page_header",
    "footer": "page_footer",
    "table": "table",
    "title": "title",
    **{f"h{level}": "section_header" for level in range(1, 7)},
}

_WHITESPACE = r"\t\n\f\r\x20"
_ATTRIBUTE_VALUE_PATTERN = rf"""[{_WHITESPACE}]*+=[{_WHITESPACE}]*+(?:"[^"]*+"?|'[^']*+'?|[^{_WHITESPACE}>]*+)"""
_TAG_TAIL_PATTERN = rf"(?:[{_WHITESPACE}/]++|[^>][^{_WHITESPACE}/>=]*+(?:{_ATTRIBUTE_VALUE_PATTERN})?+)*+>?+"
_MARKUP_PATTERN = "(?is)<(?:{})".format(
    "|".join(
        [
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            r"(?:[!?]|/(?=[^a-z]))[^>]*+>?",
            rf"(?<raw>script|style)(?![^{_WHITESPACE}/>]){_TAG_TAIL_PATTERN}.*?(?:</\k<raw>(?=[{_WHITESPACE}/>]){_TAG_TAIL_PATTERN}|\z)",
            rf"(?<name>/?[a-z][^{_WHITESPACE}/>]*+){_TAG_TAIL_PATTERN}",
        ]
    )
)
_HTML_START_PATTERN = rf"(?i)\A\ufeff?[{_WHITESPACE}]*+<(?:!--|\?xml|!doctype[{_WHITESPACE}]++html|(?:html|head|body)[{_WHITESPACE}>])"

# Tag name delimiters. All three count as whitespace, so any in the input can safely be replaced with _SPARE.
_OPEN, _CLOSE, _SPARE = "\x1c", "\x1d", "\x1e"


def looks_like_html(text: Column) -> Column:
    """Check whether the text starts like an HTML document."""
    return text.rlike(_HTML_START_PATTERN)


def extract_html_elements(html: Column) -> Column:
    """Extract the ``type`` and ``content`` of each non-empty text element. Null input yields no elements.

    Comments, declarations, scripts, styles and inline tags are stripped, and ``br`` becomes a space. In each element,
    character references are decoded once, then whitespace is collapsed and trimmed.
    """
    zones = list(ZONE_TYPES)
    zone_tags = nested_literal(
        [*zones, *(f"/{zone}" for zone in zones)], "array<string>"
    )
    element_types = nested_literal([TEXT_TYPE, *ZONE_TYPES.values()], "array<string>")

    def get_tag_index(segment: Column) -> Column:
        return (
            F.array_position(zone_tags, F.lower(F.substring_index(segment, _CLOSE, 1)))
            - 1
        )

    def update_depths(depths: Column, tag_index: Column) -> Column:
        def update_depth(depth: Column, zone_index: Column) -> Column:
            closes_zone = (tag_index == zone_index + len(zones)) & (depth > 0)
            return (
                F.when(tag_index == zone_index, depth + 1)
                .when(closes_zone, depth - 1)
                .otherwise(depth)
            )

        return F.transform(depths, update_depth)

    def to_typed_elements(segments: Column) -> Column:
        segment_depths = scan_array(
            F.transform(segments, get_tag_index),
            F.array_repeat(F.lit(0), len(zones)),
            update_depths,
        )
        first_open_zones = F.transform(
            segment_depths,
            lambda depths: F.array_position(depths.cast("array<boolean>"), True),
        )
        return F.flatten(
            F.zip_with(
                segments,
                first_open_zones,
                lambda segment, zone: _split_into_elements(
                    segment, element_types[zone.cast("int")]
                ),
            )
        )

    marked_text = F.concat(
        F.lit(_CLOSE),
        _mark_tag_boundaries(F.make_valid_utf8(F.coalesce(html, F.lit("")))),
    )
    return let(
        F.split(marked_text, f"(?i){_OPEN}(?=/?(?:{'|'.join(zones)}){_CLOSE})"),
        to_typed_elements,
    )


def _mark_tag_boundaries(html: Column) -> Column:
    """Strip markup, leaving the delimited name of each tag that marks an element boundary."""
    sanitized = F.replace(
        F.replace(html, F.lit(_OPEN), F.lit(_SPARE)), F.lit(_CLOSE), F.lit(_SPARE)
    )
    with_tag_names = F.regexp_replace(
        sanitized, _MARKUP_PATTERN, f"{_OPEN}${{name}}{_CLOSE}"
    )
    without_inline_tags = F.regexp_replace(
        with_tag_names, f"(?i){_OPEN}(?:/?(?:{'|'.join(INLINE_TAGS)}))?{_CLOSE}", ""
    )
    return F.regexp_replace(without_inline_tags, f"(?i){_OPEN}/?br{_CLOSE}", " ")


def _split_into_elements(segment: Column, element_type: Column) -> Column:
    texts = F.array_remove(
        F.split(segment, rf"(?:\A|{_OPEN})[^{_CLOSE}]*+{_CLOSE}"), ""
    )
    contents = F.array_remove(
        F.transform(
            texts, lambda text: normalize_whitespace(decode_html_entities(text))
        ),
        "",
    )
    return F.transform(
        contents,
        lambda content: F.struct(element_type.alias("type"), content.alias("content")),
    )
