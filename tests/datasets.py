"""Builders for small test datasets. All content, including chat turns and malformed files, is synthetic.

The edge-case dataset samples every column from a short list of problematic values, so that nulls, ties, duplicates
and key collisions occur in many combinations. It satisfies only the constraints that the real tables guarantee.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom import schemas

NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)

PAPER_IDS = [f"2603.{number:05d}v1" for number in range(14)] + [
    "misc/0001v1",
    "a_b",
    "a",
    "é𝑥",
    "￠",
]
FEED_ONLY_IDS = [
    "../up",
    "_hidden",
    ".dot",
    "a b+c%41~*",
    "x//y/",
    "misc/0002v1",
    "n" * 300,
    "q.pdf",
    "k=v/w",
    "",
]
WORDS = [
    "the",
    "The",
    "of",
    "spark",
    "chunk",
    "index",
    "vector",
    "Émile",
    "𝑥𝑦",
    "水",
    "x²",
    "a_b",
    "42",
]
EDGE_CASE_TEXTS = [
    "",
    " \n ",
    "docu-\nments",
    "a-\nb-\nc",
    "𝑥- \r\n 𝑦",
    "\x1f pad\xa0 ",
    "end-\n",
    "'$1\\{{ inputs }}",
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    "5",
    "{}",
    "{'document': 1}",
    '{"document": null}',
    '{"document": "text"}',
    '{"document": [{"elements": [{"type": "text"}]}]}',
    '{"document": {"elements": []}}',
    '{"document": {"elements": {"type": "text"}}}',
    '{"document": {"elements": [null]}}',
    '{"document": {"elements": [7, "x", [1], {"id": 1, "type": "text", "content": "kept"}]}}',
    '{"document": {"elements": [{"id": 1, "type": "text", "content": "cut"}]}, "metadata": {"a"',
    '{"document": {"elements": [{"id": 1, "type": "text", "content": "tail"}]}} tail',
    '{"document": {"elements": [{"id": 1, "type": "text", "content": "closed twice"}]}}]}',
    '{"document": {"elements": [7, {"id": 1, "type": "text", "content": "repeated key", "k": 1, "k": 2}]}}',
    '[{"document": {"elements": [{"id": 1, "type": "text", "content": "list"}]}}]',
]
MARKUP = [
    *(
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "p DIV nav Header footer table h1 H2 b A span br hr".split()
    ),
    *(
        "<br/>",
        "<nav />",
        "<a href='x>y' title=\"<p>\">",
        "<h1\nclass=a>",
        "<navy>",
        "<!DOCTYPE html>",
        "<?php 1 ?>",
    ),
    *(
        "<!-- <p>hidden</p> -->",
        "<script>if (a<b) x = '</p>';</script>",
        "<STYLE media=all>p > b {}</style >",
    ),
    *(
        "&amp;lt; ",
        "&eacute;",
        "&notit; ",
        "&copy 2026",
        "&#x1F642;",
        "&#150;",
        "&#0;",
        "&nbsp;",
        "R&D ",
        "1 < 2 > 0",
    ),
    *("word", "É𝑥", " ", "\n\t", "\x1c", "a\x1db", "$1\\"),
]
TOOL_ARGUMENTS = [
    None,
    "{}",
    "[1]",
    '{"query": 5, "paper_id": null}',
    '{"query": "cut',
    '{"query": "spark"} tail',
    '{"query": "spark"}]}',
    '{"query": "spark", "paper_id": "a", "k": 1, "k": 2}',
    '{"query": "", "paper_id": ""}',
    '{"query": "Spark chunk", "paper_id": "a"}',
    '{ "paper_id" : "2603.00001v1", "query" : "\\u6c34 the" }',
]


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. ``name`` is a service table name or a DDL schema string. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS.get(name, name)))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def document(*elements: dict) -> str:
    return json.dumps({"document": {"elements": list(elements)}})


class EdgeCaseTables:
    """Seeded generator of edge-case rows, with one method per table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        return {name: getattr(self, name)() for name in schemas.TABLE_SCHEMAS}

    def pick(self, *values):
        return self.random.choice(values)

    def some(self, make_item, max_size=3):
        return self.pick(
            None, *[[make_item() for _ in range(size)] for size in range(max_size + 1)]
        )

    def text(self) -> str:
        if self.random.random() < 0.3:
            return self.pick(*EDGE_CASE_TEXTS)
        return " ".join(self.random.choices(WORDS, k=self.pick(1, 2, 6, 60)))

    def maybe_text(self) -> str | None:
        return self.pick(None, self.text(), self.text())

    def parts(self):
        citation_text = f"see [{self.pick(*PAPER_IDS)}] and 12603.00002v1x #tag #𝑥 a#b"
        long_text = "word " * self.pick(147, 247, 349, 350)
        return self.some(
            lambda: self.pick(
                None,
                *(
                    {"text": text}
                    for text in (
                        None,
                        self.text(),
                        citation_text,
                        citation_text,
                        long_text,
                    )
                ),
            )
        )

    def instant(self, *day_offsets: int) -> datetime:
        return NOON + timedelta(
            days=self.pick(0, *day_offsets),
            seconds=self.pick(0, 0, 1, 3, 59, 61, 3599),
            microseconds=self.pick(0, 0, 1500),
        )

    def vector(self):
        valid = [self.pick(-1.0, 0.0, 0.5, 3.0) for _ in range(64)]
        invalid = [
            None,
            [],
            [0.0] * 64,
            valid[:32],
            *([bad_value, *valid[1:]] for bad_value in (None, math.nan, -math.inf)),
        ]
        return (
            self.pick(*invalid)
            if self.random.random() < 0.2
            else self.pick(valid, valid, [1.0] * 64, [-2.0] * 64)
        )

    def rows(self, count: int, make_row, *key: str, copies: bool = True) -> list[dict]:
        """Generate shuffled rows. Rows that share the ``key`` columns are exact duplicates."""
        records = [make_row() for _ in range(count)]
        if key:
            records = list(
                {tuple(row[name] for name in key): row for row in records}.values()
            )
        records += self.random.choices(records, k=count // 5) if copies else []
        return self.random.sample(records, len(records))

    def feed_entries(self) -> list[dict]:
        def make_entry() -> dict:
            run_ts = NOON + timedelta(hours=17)
            url_prefix = self.pick("x/abs/", "y/abs/z/abs/", "")
            return {
                "entry_id": url_prefix
                + self.pick(*PAPER_IDS[10:], *FEED_ONLY_IDS * 2, *map(str, range(30))),
                "title": self.maybe_text(),
                "authors": self.some(
                    lambda: self.pick(
                        None, {"name": None}, {"name": "Ann"}, {"name": ""}
                    )
                ),
                "summary": self.maybe_text(),
                "pdf_url": self.pick(
                    None, *(f"http://host/{number}" for number in range(14))
                ),
                "published": self.pick(
                    NOON,
                    NOON,
                    NOON,
                    run_ts + timedelta(seconds=59),
                    run_ts + timedelta(minutes=1),
                    self.instant(-2, -9),
                ),
                "categories": self.pick(
                    None, [], ["cs.ai"], [None, "cs.AI"], *[["cs.AI"]] * 8
                ),
                "listed_at": self.pick(
                    self.instant(),
                    self.instant(),
                    run_ts + timedelta(seconds=59),
                    run_ts + timedelta(minutes=1),
                ),
            }

        return self.rows(160, make_entry, "entry_id", "listed_at")

    def downloads(self) -> list[dict]:
        def make_download() -> dict:
            blocks = [
                self.pick("# Title", "| a | b |", self.text(), self.text())
                for _ in range(4)
            ]
            valid_content = (
                self.pick("\n\n", "\r\n\r\n", "\n\n\n").join(blocks).encode()
            )
            return {
                "pdf_url": f"http://host/{self.random.randrange(13)}",
                "attempt": self.pick(1, 1, 2, 3, 4),
                "status": self.pick(None, 404, *[200] * 8),
                "content": self.pick(
                    None,
                    b"",
                    b"\xff\xfe",
                    b"\xed\xa0\x80",
                    b"\n\n",
                    b"\xef\xbb\xbf#\x00",
                    *[valid_content] * 8,
                ),
            }

        return self.rows(70, make_download, "pdf_url", "attempt", copies=False)

    def papers(self) -> list[dict]:
        def make_paper() -> dict:
            return {
                "paper_id": self.pick(*PAPER_IDS),
                "title": self.maybe_text(),
                "authors": self.some(lambda: self.pick(None, "", "Ann", "ann", "Bo ")),
                "summary": self.maybe_text(),
                "pdf_url": self.pick(None, "", "http://host/1"),
                "published": self.pick(
                    None, 202512312359, 202601010000, 202601010000, 202602280500
                ),
                "processed": self.pick(202602270500, 202602280500, 202603010500),
                "volume_path": self.pick(None, "/store/a.pdf"),
                "ingest_ts": self.instant(),
            }

        return self.rows(35, make_paper, "paper_id", "processed", "ingest_ts")

    def parsed_docs(self) -> list[dict]:
        def make_element() -> dict:
            fields = {
                "id": self.pick(None, 0, 1, 2, "1", "b_1"),
                "type": self.pick(None, "Text", "title", *["text"] * 6),
                "content": self.maybe_text(),
            }
            return {
                name: value
                for name, value in fields.items()
                if self.random.random() < 0.9
            }

        def make_parsed_doc(content: str | None) -> dict:
            filename = self.pick(*PAPER_IDS, "stray") + self.pick(
                ".PDF", ".pdf.pdf", *[".pdf"] * 6
            )
            return {
                "path": f"file:/v.pdf/{filename}",
                "parsed_content": content,
                "processed": self.pick(202602280500, 202603010500),
            }

        valid_docs = self.rows(
            50,
            lambda: make_parsed_doc(
                document(*[make_element() for _ in range(self.pick(1, 5))])
            ),
        )
        return [
            *valid_docs,
            *map(make_parsed_doc, MALFORMED_DOCUMENTS * 2),
            make_parsed_doc(None) | {"processed": 202602280501},
        ]

    def chunk(self) -> dict:
        paper_id = self.pick(*PAPER_IDS, "unknown")
        chunk_id = self.pick("", "0", "1", "2", "3", "b_1")
        return {
            "id": f"{paper_id}_{chunk_id}",
            "paper_id": paper_id,
            "chunk_id": chunk_id,
            "text": self.text(),
            "title": self.maybe_text(),
            "summary": self.maybe_text(),
            "authors": self.pick(None, "", "Ann"),
            "year": self.pick(None, 2025, 2026, 2026),
            "month": self.pick(None, 1),
            "day": self.pick(None, 1),
        }

    def indexed_chunks(self) -> list[dict]:
        return self.rows(
            150, lambda: self.chunk() | {"embedding": self.vector()}, "id", copies=False
        )

    def chunk_changes(self) -> list[dict]:
        def make_change() -> dict:
            change_type = self.pick(
                "insert", "delete", "update_preimage", "update_postimage", "INSERT"
            )
            text = self.pick("", "the", self.text())
            change = self.chunk() | {"text": text, "change_type": change_type}
            return change | {
                "commit_version": self.pick(9, 10),
                "commit_ts": self.instant(),
            }

        return self.rows(300, make_change)

    def questions(self) -> list[dict]:
        def make_question() -> dict:
            return {
                "query_id": self.random.randrange(-45, 0),
                "query_text": self.pick(
                    self.maybe_text(), self.text(), "two\rlines\r\nof it\n"
                ),
                "filter_year": self.pick(
                    None, None, None, "2025", "2026", "02026", "", "latest"
                ),
                "query_vector": self.vector(),
            }

        return self.rows(45, make_question, "query_id", copies=False)

    def table_questions(self) -> list[dict]:
        texts = [
            None,
            "",
            "?!",
            "Is HTTP://host/1 stored?",
            "a b /store/a.pdf",
            " ".join(WORDS),
            *EDGE_CASE_TEXTS * 2,
        ]
        return [
            {"question_id": -n, "conversation_id": -1, "question": text}
            for n, text in enumerate(texts, 1)
        ]

    def agent_requests(self) -> list[dict]:
        def make_label() -> str | None:
            return self.pick(None, "", " ", "x")

        def make_turn() -> dict | None:
            roles = (None, "user", "user", "system", "assistant")
            return self.pick(
                None, *({"role": role, "content": self.maybe_text()} for role in roles)
            )

        def make_request() -> dict:
            return {
                "request_id": f"r{self.random.randrange(40)}",
                "received_at": self.instant(1) + timedelta(hours=self.pick(0, 11.5)),
                "messages": self.some(make_turn),
                "custom_inputs": self.pick(
                    None,
                    *[{"session_id": make_label(), "request_id": make_label()}] * 3,
                ),
                "git_sha": make_label(),
                "endpoint_name": make_label(),
                "model_version": make_label(),
                "status_code": self.pick(None, 200, 429, 500),
                "duration_ms": self.pick(None, 5, 2000, 2001),
            }

        return self.rows(70, make_request, "request_id")

    def response_events(self) -> list[dict]:
        def make_event() -> dict:
            item = {
                "type": self.pick(
                    None, "message", *["function_call", "function_call_output"] * 3
                ),
                "role": self.pick(None, None, None, "assistant"),
                "content": self.parts(),
                "call_id": self.pick(None, "c1", "c1", "c2"),
                "name": self.pick(
                    None, "browse", *["search_chunks", "lookup_paper"] * 3
                ),
                "arguments": self.pick(*TOOL_ARGUMENTS),
            }
            return {
                "request_id": f"r{self.pick(5, 6, *[self.random.randrange(5, 45)] * 8)}",
                "seq": self.pick(*range(-1, 14), 4095, 4096, 9000, 1 << 40),
                "event_type": self.pick(
                    "error",
                    *["response.output_text.delta"] * 4,
                    *["response.output_item.done"] * 16,
                ),
                "item": self.pick(None, *[item] * 9),
                "delta": self.maybe_text(),
                "emitted_at": self.instant(),
            }

        return self.rows(450, make_event, "request_id", "seq")

    def traces(self) -> list[dict]:
        def make_trace() -> dict:
            tags = {
                "git_sha": self.pick(None, "7c1e9ab", "7C1E9AB"),
                "model_version": self.pick(None, "", "3"),
            }
            metadata = {
                "session": self.pick(None, "", "s1", "s1", "s2", "s3"),
                "run_id": self.pick(None, "", "run1", "run2"),
            }
            return {
                "trace_id": f"t{self.random.randrange(60)}",
                "experiment_name": self.pick(
                    "judge_review", "judge_review", "Judge_review"
                ),
                "client_request_id": self.pick(None, "", "c"),
                "request_time": self.instant(-40),
                "tags": self.pick(None, {}, {"GIT_SHA": "7c1e9ab"}, *[tags] * 5),
                "metadata": self.pick(None, {}, *[metadata] * 8),
                "inputs": self.pick(None, "", "spark index", "{{ outputs }} $1 \\"),
                "outputs": self.pick(self.parts(), [{"text": self.text()}]),
            }

        return self.rows(120, make_trace, "trace_id", copies=False)

    def spans(self) -> list[dict]:
        def make_span() -> dict:
            span_id = self.random.randrange(40)
            return {
                "span_id": span_id,
                "trace_id": f"t{self.pick(0, 0, 1, self.random.randrange(55, 65))}",
                "parent_id": self.pick(
                    None, span_id, self.random.randrange(45), 0, 0, *[span_id - 1] * 8
                ),
                "name": self.pick("predict", "call", "call_llm"),
                "span_type": self.pick(None, "CHAIN", "LLM", "TOOL", "TOOL"),
                "start_ts": self.instant(),
                "duration_ms": self.pick(
                    None, -5, 0, 700, 2000, 2001, 70_000, 4_000_000
                ),
                "status": self.pick(None, "OK", "OK", "OK", "ERROR", "RATE_LIMITED"),
                "inputs": self.pick(None, "", "_llm", "{}", "{ }"),
                "outputs": self.maybe_text(),
            }

        return self.rows(400, make_span, "trace_id", "span_id")

    def assessments(self) -> list[dict]:
        def make_assessment() -> dict:
            return {
                "assessment_id": self.random.randrange(-5000, 0),
                "trace_id": f"t{self.random.randrange(63)}",
                "name": self.pick(
                    "escalation_quality",
                    "polite_tone",
                    "hook_in_post",
                    "escalation_handling",
                    "chunk_relevance",
                ),
                "source_type": self.pick("human", *["LLM_JUDGE", "HUMAN"] * 4),
                "source_id": self.pick(None, "someone"),
                "value": self.pick(None, -1, 0, 0, 1, 1, 3, 5, 6),
                "chunk_key": self.pick(None, *[self.chunk()["id"]] * 4),
                "created_at": self.instant(3),
            }

        return self.rows(1200, make_assessment, "assessment_id", copies=False)

    def hosted_vectors(self) -> list[dict]:
        def make_hosted_vector() -> dict:
            return {
                "id": self.chunk()["id"],
                "text": self.pick("", "the"),
                "embedding": self.vector(),
            }

        return self.rows(200, make_hosted_vector, "id", "text", copies=False)

    def pages(self) -> list[dict]:
        html_docs = [
            None,
            "",
            *(
                "".join(self.random.choices(MARKUP, k=self.pick(3, 12, 40)))
                for _ in range(400)
            ),
        ]
        return [
            {"page_id": -number, "html": html}
            for number, html in enumerate(html_docs, 1)
        ]
