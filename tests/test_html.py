"""Compare the HTML parser with the standard library's. All pages are synthetic, and many are deliberately malformed."""

import html
import random
import re
from collections import Counter
from html.entities import html5
from html.parser import HTMLParser

from pyspark.sql import functions as F

from paperloom.functions.encodings import SINGLE_BYTE_CODECS, decode_page
from paperloom.functions.references import decode_html_entities
from paperloom.jobs import chunking, tables
from paperloom.operators.documents import explode_elements
from paperloom.operators.html import INLINE_TAGS, ZONE_TYPES, extract_html_elements
from paperloom.operators.parsing import parse_html, parse_html_or_text
from paperloom.plans.chunking import parse_html_pages
from tests.comparing import executed_plan, rows, values
from tests.datasets import make_df, read_rows


class ReferenceHtmlParser(HTMLParser):
    def __init__(self, page: str) -> None:
        super().__init__()
        self.elements = []
        self.piece = ""
        self.depths = Counter()
        self.feed(page)
        self.close()
        self.handle_endtag("html")

    def handle_data(self, data):
        self.piece += "" if self.cdata_elem else data

    def handle_starttag(self, tag, attributes, step=1):
        if tag == "br":
            self.piece += " "
        elif tag not in (*INLINE_TAGS, "script", "style"):
            element_type = next(
                (
                    zone_type
                    for zone, zone_type in ZONE_TYPES.items()
                    if self.depths[zone]
                ),
                "text",
            )
            self.elements += (
                [(element_type, " ".join(self.piece.split()))]
                if self.piece.split()
                else []
            )
            self.piece, self.depths[tag] = "", max(self.depths[tag] + step, 0)

    def handle_endtag(self, tag):
        self.handle_starttag(tag, [], step=-1)

    handle_startendtag = handle_starttag


def parse_elements(spark, pages: list[str | None]) -> list[list[tuple[str, str]]]:
    parsed = make_df(spark, "pages", [{"html": page} for page in pages]).select(
        extract_html_elements(F.col("html")).alias("all")
    )
    return [
        [(element["type"], element["content"]) for element in row["all"]]
        for row in rows(parsed)
    ]


def decoded(spark, contents: list[bytes | None]) -> list[str | None]:
    files = make_df(
        spark, "content binary", [{"content": content} for content in contents]
    )
    return [text for [text] in files.select(decode_page(F.col("content"))).collect()]


def test_parsed_elements_match_stdlib_parser(spark, sample):
    # The stdlib parser treats a tag truncated by the end of the page as text, whereas HTML5 drops it.
    truncated_tag = re.compile(r"<(/?[a-zA-Z]|!)[^>]*\Z")
    pages = {
        page["page_id"]: truncated_tag.sub("", page["html"] or "")
        for page in read_rows(sample, "pages")
    }
    expected = [
        (key, n, *element)
        for key in pages
        for n, element in enumerate(ReferenceHtmlParser(pages[key]).elements)
    ]
    actual = values(
        parse_html_pages(spark, sample), "page_id", "element_id", "type", "content"
    )
    assert actual == sorted(expected, key=repr)
    assert {element_type for _, _, element_type, _ in actual} == {
        "text",
        *ZONE_TYPES.values(),
    }


def test_tokenization_follows_html5(spark):
    cases = {
        "a<!-->b<!--->c<!-- x --!>d<!-- never closed <p>e": ["abcd"],
        "a</>b</ bogus>c<![CDATA[x>d]]>": ["abcd]]>"],
        "a<script>'</scripty>'</SCRIPT x='>'>b<style>never closed</p>": ["ab"],
        "a<scripts>b<script/>c": ["a", "b"],
        "a<p title='never closed>b": ["a"],
        'a<p x=it\'s>b<p "=">" \'>c': ["a", "b", "c"],
        "<<b>p> <1> </": ["<p> <1> </"],
        "a<img src=x": ["a"],
    }
    assert [
        [content for _, content in page] for page in parse_elements(spark, list(cases))
    ] == list(cases.values())


def test_html_entities_are_decoded_exactly_once(spark):
    code_points = [
        0,
        9,
        13,
        38,
        65,
        *range(0x80, 0xA1),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFEFF,
        0x1F642,
        0x110000,
        10**30,
    ]
    texts = [f"&{name}x" for name in html5] + [
        f"&#{n};&#X{n:040x} &#{n}" for n in code_points
    ]
    texts += [
        "&",
        "&&amp;",
        "&amp;amp;",
        "&#;",
        "&#x;",
        "&unknown;",
        "&ampere;",
        "no reference",
        "&" + "a" * 100,
    ]
    actual = make_df(spark, "text string", [{"text": text} for text in texts]).select(
        decode_html_entities(F.col("text"))
    )
    assert [text for [text] in actual.collect()] == list(map(html.unescape, texts))


def test_large_and_deeply_nested_pages_are_fully_parsed(spark):
    nested_page = "<table>" * 10_000 + "in" + "</table>" * 9_999 + "still</table>out"
    pages = [
        nested_page,
        "<p " + "a=1 " * 100_000 + ">x",
        "<!--" * 100_000,
        "<p>x" * 30_000,
        "<" * 200_000,
    ]
    assert parse_elements(spark, pages) == [
        [("table", "in"), ("table", "still"), ("text", "out")],
        [("text", "x")],
        [],
        [("text", "x")] * 30_000,
        [("text", "<" * 200_000)],
    ]


def test_chunks_pages_and_quarantines_pages_without_text(spark, lake):
    raw_pages = [
        "<title>T</title><nav>Home</nav><p>One &amp; <b>two</b>",
        None,
        "<script>x</script>",
    ]
    pages = make_df(
        spark,
        "pages",
        [{"page_id": page_id, "html": page} for page_id, page in enumerate(raw_pages)],
    )
    for _ in range(2):
        chunking.parse_pages(lake, pages, batch=7)
    chunking.chunk_batch(lake, 7)
    assert values(lake.table(tables.CHUNKS).read(), "id", "text") == [
        ("0_2", "One & two")
    ]
    assert values(lake.table(tables.UNREADABLE_FILES).read(), "path") == [
        "pages/1",
        "pages/2",
    ]
    plan = executed_plan(parse_html(pages.withColumnRenamed("html", "content")))
    assert not re.search("Python|InArrow|InPandas|Exchange", plan)


def test_parses_mixed_html_and_plain_text_files(spark):
    contents = [
        b"\xef\xbb\xbf<!doctype HTML><h1>caf\xe9</h1>",
        b"# 1 <b> 2",
        b"\xff",
        b"<html></html>",
        b"",
    ]
    contents.append(b"<html><meta charset='ISO-8859-1'>caf\xe9 \x80")
    contents.append("<html><h2>Größe 🙂".encode("utf-16"))
    files = make_df(
        spark,
        "path int, content binary",
        [{"path": n, "content": c} for n, c in enumerate(contents)],
    )
    parsed = parse_html_or_text(files)
    assert values(explode_elements(parsed), "path", "type", "content") == [
        (0, "section_header", "caf\N{REPLACEMENT CHARACTER}"),
        (1, "title", "# 1 <b> 2"),
        (5, "text", "café €"),
        (6, "section_header", "Größe 🙂"),
    ]
    assert values(parsed.where("error IS NOT NULL"), "path") == [2, 3, 4]


def test_declared_single_byte_encodings_round_trip(spark):
    pages = {
        f"<meta charset={label.upper()}>"
        + bytes(range(0x80, 0x100)).decode(codec, "ignore"): codec
        for label, codec in SINGLE_BYTE_CODECS.items()
    }
    pages[
        '<META http-equiv="Content-Type" content="text/html; charset=koi8-r">Привет'
    ] = "koi8-r"
    pages["<?xml version='1.0' encoding='ISO-8859-2'?><p>Łódź"] = "iso-8859-2"
    pages[
        "<script charset=koi8-r></script><!-- <meta charset=koi8-r> --><meta charset='windows-1251'>Да"
    ] = "cp1251"
    assert decoded(
        spark, [page.encode(codec) for page, codec in pages.items()]
    ) == list(pages)


def test_uses_utf8_when_charset_declaration_is_wrong_late_or_unknown(spark):
    wrong = "<meta charset=koi8-r>Привет".encode()
    unknown = b"<meta charset=unheard-of>caf\xe9"
    late = b" " * 1024 + b"<meta charset=latin1>caf\xe9"
    with_bom = b"\xef\xbb\xbf<meta charset=latin1>caf\xe9"
    contents = [wrong, unknown, late, with_bom, b""]
    assert decoded(spark, [*contents, None]) == [
        *(page.decode("utf-8-sig", "replace") for page in contents),
        None,
    ]


def test_invalid_utf16_code_units_are_replaced(spark):
    rng = random.Random(1)
    chars = ["a", "\u00d8", "\u0dd8", "\ufeff", "🙂", "\ud83d", "\ude42"]
    texts = [
        "".join(rng.choices(chars, k=rng.randrange(8))) + "." for _ in range(200)
    ] + ["a🙂" * 100_000]
    with_bom = [
        f"\ufeff{text}".encode(rng.choice(["utf-16-le", "utf-16-be"]), "surrogatepass")
        for text in texts
    ]
    contents = [*with_bom, with_bom[0] + b"a", b"\xff\xfe", b"\xfe\xff\xd8\x3d"]
    assert decoded(spark, contents) == [
        content.decode("utf-16", "replace") for content in contents
    ]
