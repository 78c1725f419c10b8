"""Tests for the ingest job across multiple runs, using a synthetic feed, files and host."""

import io
import os
import re
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from paperloom.jobs import chunking, tables
from paperloom.jobs.indexing import open_index
from paperloom.jobs.ingest import IngestJob, get_high_water_mark
from paperloom.models.embedders import HashingEmbedder
from paperloom.operators.chunks import reconcile_batches
from paperloom.operators.documents import explode_elements
from paperloom.operators.papers import select_paper_metadata
from paperloom.operators.parsing import LayoutBlock, make_layout_parser
from paperloom.operators.tasks import CallLimits
from paperloom.sources.fetch import Fetcher, HttpFetcher, Response
from paperloom.sources.lake import Lake
from tests.comparing import executed_plan, values
from tests.datasets import document, make_df

MONDAY, TUESDAY = 202603020500, 202603030500
FILES = {
    "p1": b"# Title\n\nparti-\ntioned  tables",
    "misc/p2": b"one\r\n\r\ntwo",
    "empty": b"",
    "junk": b"\xff",
}
EXPECTED_CHUNKS = [
    ("misc/p2_0", "one"),
    ("misc/p2_1", "two"),
    ("p1_1", "partitioned tables"),
]


class SimulatedCrash(Exception):
    pass


@dataclass
class RecordingFileHost(Fetcher):
    """Fake fetcher that logs every request to a file, because it runs in worker processes outside the test."""

    log: Path

    def fetch(self, request, attempt):
        url = request["pdf_url"]
        with self.log.open("a") as log_file:
            log_file.write(f"{url}\n")
        if url == "flaky":
            if attempt == 1:
                raise TimeoutError("no answer")
            return Response(200, b"at last")
        return (
            Response(200, FILES[url]) if url in FILES else Response(404, b"not found")
        )

    def requests(self):
        return sorted(self.log.read_text().split())


@pytest.fixture
def ingest(spark, lake, tmp_path):
    sunday = datetime(2026, 3, 1, tzinfo=UTC)
    common_fields = {"published": sunday, "listed_at": sunday, "categories": ["cs.AI"]}
    entries = [
        common_fields | {"entry_id": f"x/abs/{name}", "pdf_url": name}
        for name in [*FILES, "flaky", "gone"]
    ]
    feed = make_df(spark, "feed_entries", entries * 2)
    return IngestJob(
        lake,
        feed,
        RecordingFileHost(tmp_path / "requests"),
        HashingEmbedder(),
        limits=CallLimits(first_wait=0),
    )


def inject_crash_after(job, table):
    def crash_on_write(table_name):
        if table_name == table.name:
            raise SimulatedCrash

    return replace(
        job,
        lake=Lake(job.lake.spark, job.lake.namespace, job.lake.root, crash_on_write),
    )


def assert_monday_is_complete(job):
    lake = job.lake
    assert values(lake.table(tables.PAPERS).read(), "paper_id", "processed") == [
        (name, MONDAY) for name in sorted(FILES)
    ]
    assert lake.table(tables.PARSED_DOCS).read().count() == 2
    assert values(lake.table(tables.CHUNKS).read(), "id", "text") == EXPECTED_CHUNKS
    assert values(job.index().chunks, "id", "text") == EXPECTED_CHUNKS


def test_run_records_every_paper_and_is_idempotent(ingest):
    ingest.run(MONDAY)
    written_tables = []
    replace(
        ingest,
        lake=Lake(
            ingest.lake.spark,
            ingest.lake.namespace,
            ingest.lake.root,
            written_tables.append,
        ),
    ).run(MONDAY)

    assert_monday_is_complete(ingest)
    assert not {"papers", "parsed_docs", "chunks"} & set(written_tables)
    assert ingest.fetcher.requests() == sorted([*FILES, "flaky", "gone"])
    for paper_id, path in values(
        ingest.lake.table(tables.PAPERS).read(), "paper_id", "volume_path"
    ):
        assert path == f"{ingest.files}/{MONDAY}/{paper_id}.pdf"
        assert Path(path.removeprefix("file:")).read_bytes() == FILES[paper_id]
    failed_downloads = ingest.lake.table(tables.FAILED_DOWNLOADS).read()
    assert values(failed_downloads, "paper_id", "last_status") == [
        ("flaky", None),
        ("gone", 404),
    ]
    assert values(ingest.lake.table(tables.UNREADABLE_FILES).read(), "error") == [
        "empty file",
        "not valid UTF-8",
    ]
    assert ingest.index().synced_version == MONDAY


def test_run_recovers_from_crash_after_each_write(ingest):
    for table in (
        tables.DOWNLOAD_LOG,
        tables.UNREADABLE_FILES,
        tables.PARSED_DOCS,
        tables.CHUNKS,
    ):
        with pytest.raises(SimulatedCrash):
            inject_crash_after(ingest, table).run(MONDAY)
        assert get_high_water_mark(ingest.lake.table(tables.PAPERS).read()) is None
    ingest.run(MONDAY)
    assert_monday_is_complete(ingest)
    assert len(ingest.fetcher.requests()) == 6


class CrashingFileHost(RecordingFileHost):
    """Fake fetcher that kills the worker process on the fourth request to simulate executor loss."""

    def fetch(self, request, attempt):
        if self.log.exists() and len(self.requests()) == 3:
            self.log.write_text(f"{self.log.read_text()}died\n")
            os._exit(1)
        return super().fetch(request, attempt)


def test_task_failure_between_downloads_causes_no_data_loss_or_duplicates(ingest):
    replace(
        ingest,
        fetcher=CrashingFileHost(ingest.fetcher.log),
        limits=CallLimits(concurrency=1),
    ).run(MONDAY)
    assert "died" in ingest.fetcher.requests()
    assert_monday_is_complete(ingest)


def test_next_run_completes_crashed_batch(ingest):
    with pytest.raises(SimulatedCrash):
        inject_crash_after(ingest, tables.PARSED_DOCS).run(MONDAY)
    ingest.run(TUESDAY)
    assert_monday_is_complete(ingest)


def test_pending_work_scan_prunes_partitions_to_open_batches(ingest):
    ingest.run(MONDAY)
    ingest.download_new(TUESDAY)
    assert ingest._state().properties["open_batches"] == [TUESDAY]
    scans = [
        line
        for line in executed_plan(ingest._unfinished([MONDAY])).splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 2 and all(
        re.search(rf"PartitionFilters: \[[^]]*= {MONDAY}", scan) for scan in scans
    )


def test_backfill_and_reconciliation_handle_ids_with_slashes(ingest):
    ingest.run(MONDAY)
    chunking.backfill_chunks(ingest.lake)
    assert_monday_is_complete(ingest)
    discrepancies = reconcile_batches(
        ingest.lake.table(tables.PAPERS).read(),
        chunking.load_parsed_documents(ingest.lake),
    )
    assert values(discrepancies, "paper_id", "problem") == [
        ("empty", "not_parsed"),
        ("junk", "not_parsed"),
    ]


def test_catch_up_indexes_papers_without_advancing_high_water_mark(ingest):
    ingest.run(MONDAY)
    assert values(ingest.catch_up(), "paper_id", "stored", "attempts") == [
        ("flaky", True, 2),
        ("gone", False, 3),
    ]
    assert values(ingest.catch_up(), "paper_id") == ["gone"]
    papers = ingest.lake.table(tables.PAPERS).read()
    assert (
        values(papers, "paper_id") == sorted([*FILES, "flaky"])
        and get_high_water_mark(papers) == MONDAY
    )
    assert values(ingest.index().chunks, "id", "text") == [
        ("flaky_0", "at last"),
        *EXPECTED_CHUNKS,
    ]


def test_rechunking_overwrites_only_target_batch(spark, lake):
    def make_parsed_doc(batch, content):
        return {
            "path": f"/v/p{batch}.pdf",
            "parsed_content": content,
            "processed": batch,
        }

    doc = document({"id": 1, "type": "text", "content": "x"})
    lake.table(tables.PARSED_DOCS).append(
        make_df(
            spark,
            "parsed_docs",
            [
                make_parsed_doc(1, doc),
                make_parsed_doc(2, doc),
                make_parsed_doc(2, "{cut"),
            ],
        )
    )
    chunking.backfill_chunks(lake)
    for _ in range(2):
        chunking.chunk_batch(lake, 2)
    assert values(lake.table(tables.CHUNKS).read(), "id") == ["p1_1", "p2_1"]
    assert values(
        lake.table(tables.QUARANTINED_DOCS).read(), "parsed_content", "reason"
    ) == [("{cut", "malformed")]
    inserts = chunking.chunk_changes(lake, after=2).filter("change_type = 'insert'")
    assert values(inserts, "id", "commit_version") == [("p2_1", 4)]


def test_out_of_order_and_reprocessed_batches_sync_to_index(spark, lake):
    def chunk_and_sync(batch, **texts):
        doc = document(
            *[
                {"id": element_id, "type": "text", "content": text}
                for element_id, text in texts.items()
            ]
        )
        parsed_df = make_df(
            spark, "parsed_docs", [{"path": "/p.pdf", "parsed_content": doc}]
        )
        lake.table(tables.PARSED_DOCS).replace_partition(parsed_df, batch)
        chunking.chunk_batch(lake, batch)
        index = open_index(lake, HashingEmbedder())
        index.sync(chunking.chunk_changes(lake, index.synced_version))
        return dict(values(index.chunks, "chunk_id", "text"))

    assert chunk_and_sync(TUESDAY, a="new", b="new") == {"a": "new", "b": "new"}
    assert chunk_and_sync(MONDAY, a="old", c="old") == {
        "a": "new",
        "b": "new",
        "c": "old",
    }
    assert chunk_and_sync(TUESDAY, c="mended") == {"a": "old", "c": "mended"}


def test_store_chunks_reads_each_document_once(spark, lake):
    read_count = spark.sparkContext.accumulator(0)
    doc = document({"id": 1, "type": "text", "content": "x"})
    counting_udf = F.udf(lambda content: read_count.add(1) or content)
    parsed_df = make_df(
        spark,
        "parsed_docs",
        [{"path": "/p.pdf", "parsed_content": content} for content in (doc, "{cut")],
    )
    metadata = select_paper_metadata(make_df(spark, "papers", []))
    chunking.store_chunks(
        lake,
        1,
        parsed_df.withColumn("parsed_content", counting_udf("parsed_content")),
        metadata,
    )
    assert read_count.value == 2


def test_custom_layout_parser_yields_elements_in_reading_order(spark, lake, tmp_path):
    block_positions = {
        "title": (0.1, 0.9, 0.0),
        "left": (0.1, 0.45, 0.2),
        "lower left": (0.1, 0.45, 0.4),
        "right": (0.55, 0.9, 0.1),
        "wide table": (0.1, 0.9, 0.6),
        "left below": (0.1, 0.45, 0.8),
        "right below": (0.55, 0.9, 0.7),
    }

    def extract_blocks(content):
        if content != b"readable":
            raise ValueError("no layout")
        yield LayoutBlock(1, 0.1, 0.4, 0.0, "text", "next page")
        yield from (
            LayoutBlock(0, *block_positions[name], "text", name)
            for name in sorted(block_positions)
        )

    (tmp_path / "good.pdf").write_bytes(b"readable")
    (tmp_path / "bad.pdf").write_bytes(b"other")
    chunking.parse_folder(
        lake, str(tmp_path), MONDAY, make_layout_parser(extract_blocks)
    )
    elements = explode_elements(lake.table(tables.PARSED_DOCS).read())
    assert [content for _, content in values(elements, "element_id", "content")] == [
        *block_positions,
        "next page",
    ]
    assert values(lake.table(tables.UNREADABLE_FILES).read(), "error") == [
        "ValueError('no layout')"
    ]


def test_http_fetcher_returns_status_code_on_http_error(monkeypatch):
    def fake_urlopen(url, timeout):
        if url.endswith("/busy"):
            raise HTTPError(url, 429, "slow down", {}, None)
        return addinfourl(io.BytesIO(b"document"), {}, url, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    responses = [
        HttpFetcher().fetch({"pdf_url": f"https://host.example/{name}"}, 1)
        for name in ("fine", "busy")
    ]
    assert responses == [Response(200, b"document"), Response(429)]


def test_http_fetcher_rejects_file_urls():
    with pytest.raises(ValueError):
        HttpFetcher().fetch({"pdf_url": "file:///etc/hostname"}, 1)
