"""Tests for the landing zone streaming source, using synthetic files."""

import os
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException

from paperloom.operators.parsing import parse_plain_text
from paperloom.sources import landing
from paperloom.sources.dataset import read_feed
from paperloom.sources.landing import LandingReader
from paperloom.streaming import ingest
from tests.comparing import values
from tests.datasets import NOON, make_df


class ReaderHarness:
    """Creates a new reader for each run to simulate a restart, and records the directory entries it lists."""

    def __init__(self, folder: Path, **settings) -> None:
        self.root = folder / "root"
        self.log = folder / "log"
        self.settings = settings
        self.offset = {"entry": 0}

    def land(self, *names: str, long_ago: bool = False) -> None:
        for name in names:
            (self.root / name).parent.mkdir(parents=True, exist_ok=True)
            (self.root / name).write_text("text")
        for folder, _, _ in self.root.walk() if long_ago else ():
            os.utime(folder, (1e9, 1e9))

    def run(self) -> list[str]:
        reader, self.listed = (
            LandingReader(str(self.root), str(self.log), **self.settings),
            [],
        )
        original_list = reader._list
        reader._list = lambda *args: self.listed.extend(
            original_list(*args)
        ) or original_list(*args)
        start_offset, self.offset = self.offset, reader.latestOffset()
        batches = [
            batch
            for partition in reader.partitions(start_offset, self.offset)
            for batch in reader.read(partition)
        ]
        return [
            path.removeprefix(f"{self.root}/")
            for batch in batches
            for path in batch["path"].to_pylist()
        ]


@pytest.mark.parametrize("old_files", [100, 1_000])
def test_listing_cost_is_independent_of_old_file_count(tmp_path, old_files):
    harness = ReaderHarness(tmp_path, tasks=4)
    harness.land(*[f"day{n % 5}/{n}.pdf" for n in range(old_files)], long_ago=True)
    assert len(set(harness.run())) == old_files
    harness.land("day5/misc/new.pdf", "day5/.draft", "day5/_SUCCESS")
    assert harness.run() == ["day5/misc/new.pdf"] and len(harness.listed) == 8
    harness.land("day0/late.pdf")
    assert harness.run() == ["day0/late.pdf"] and harness.run() == []


def test_logged_but_unprocessed_files_are_read_after_restart(tmp_path):
    harness = ReaderHarness(tmp_path, files_per_batch=2)
    harness.land(*"abcde")
    assert harness.run() == ["a", "b"]
    (harness.root / "c").unlink()
    harness.land("f")
    assert harness.run() == ["c", "d", "e", "f"]


def test_folders_without_mtime_are_listed_until_closed(tmp_path, monkeypatch):
    def get_file_info_without_mtime(path_or_selector):
        is_listing = isinstance(path_or_selector, fs.FileSelector)
        return (
            fs.LocalFileSystem().get_file_info(path_or_selector)
            if is_listing
            else SimpleNamespace(mtime_ns=None)
        )

    monkeypatch.setattr(
        landing,
        "resolve",
        lambda uri: (SimpleNamespace(get_file_info=get_file_info_without_mtime), uri),
    )
    harness = ReaderHarness(tmp_path)
    for name in ("day0/a", "day0/b"):
        harness.land(name)
        assert harness.run() == [name]
    harness.settings["closed_after"] = 0
    harness.land("day1/c")
    assert harness.run() == ["day1/c"] and len(harness.listed) == 3


def test_stream_failure_between_batches_causes_no_data_loss_or_duplicates(
    spark, lake, tmp_path
):
    for name, content in {"a": "one", "b": "", "c": "three", "d": "four"}.items():
        (tmp_path / f"{name}.pdf").write_text(content)
    feed = make_df(spark, "feed_entries", [])
    batch_sizes = []

    def flaky_parser(files_df):
        batch_sizes.append(files_df.count())
        assert len(batch_sizes) != 2
        return parse_plain_text(files_df)

    with pytest.raises(StreamingQueryException):
        ingest.chunk_landed_files(
            lake, str(tmp_path), feed, flaky_parser, files_per_batch=3
        )
    chunks = ingest.chunk_landed_files(
        lake, str(tmp_path), feed, flaky_parser, files_per_batch=3
    )
    assert values(chunks, "text") == ["four", "one", "three"] and batch_sizes == [
        3,
        1,
        1,
    ]
    assert values(lake.table(ingest.UNREADABLE_LANDED_FILES).read(), "error") == [
        "empty file"
    ]


def test_streaming_feed_is_read_once_and_keeps_latest_entry(spark, lake, tmp_path):
    feed_dir = tmp_path / "polls"
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()
    for title, hours in (("corrected", 1), ("landed late", 0)):
        entry = {
            "entry_id": "/abs/p",
            "pdf_url": "a",
            "title": title,
            "published": NOON,
        }
        feed_df = make_df(
            spark,
            "feed_entries",
            [entry | {"listed_at": NOON + timedelta(hours=hours)}],
        )
        feed_df.write.parquet(str(feed_dir), "overwrite")
        chunks = ingest.chunk_landed_files(
            lake,
            str(landing_dir),
            read_feed(spark, str(feed_dir), "parquet", as_stream=True),
        )
        (landing_dir / "a.pdf").write_text("text")
    assert values(chunks, "id", "title") == [("p_0", "corrected")]
