"""Tests for lake tables, layered stores and file sources."""

import json

import pytest
from pyspark.sql import functions as F

from paperloom.operators.lengths import chunk_lengths, length_summary
from paperloom.sources import files, layers
from paperloom.sources.dataset import read_feed
from paperloom.sources.lake import Lake, TableSpec
from paperloom.sources.layers import KeyedTable, LayeredStore, LayeredTable
from tests.comparing import executed_plan, values
from tests.datasets import document, make_df

NOTES_SPEC = TableSpec("notes", "key string, batch bigint", "batch")


def notes(spark, *rows):
    return make_df(
        spark, NOTES_SPEC.schema, [{"key": key, "batch": batch} for key, batch in rows]
    )


def test_replace_partitions_preserves_other_partitions(spark, lake):
    table = lake.table(NOTES_SPEC)
    table.append(notes(spark, ("a", 1), ("b", 2), ("c", 3), ("d", 4)))
    table.replace_partition(notes(spark), 1)
    table.replace_partitions(
        notes(spark, ("B", 2)), covering=notes(spark, ("", 2), ("", 3))
    )
    assert values(table.read(), "key", "batch") == [("B", 2), ("d", 4)]
    assert "PartitionFilters: [isnotnull(batch" in executed_plan(
        table.read_partition(2)
    )


def test_append_new_skips_existing_keys_including_null(spark, lake):
    table = lake.table(NOTES_SPEC)
    table.append_new(notes(spark, ("a", 1), (None, 1)), ["key"])
    table.append_new(notes(spark, ("a", 2), (None, 2), ("b", 2)), ["key"])
    assert values(table.read(), "key", "batch") == [("a", 1), ("b", 2), (None, 1)]


def test_new_namespace_reads_existing_table_files(spark, lake):
    lake.table(NOTES_SPEC).append(notes(spark, ("a", 1)))
    assert values(
        Lake(spark, f"{lake.namespace}_again", lake.root).table(NOTES_SPEC).read(),
        "key",
    ) == ["a"]


def test_rejects_sql_injection_and_path_traversal_in_names(spark, lake):
    with pytest.raises(ValueError):
        Lake(spark, "x; DROP DATABASE y", lake.root)
    with pytest.raises(ValueError):
        lake.table(TableSpec("../other", "key string"))


def test_upserts_persist_across_compaction_and_reopening(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    expected = {}
    for batch, keys in enumerate([["a", "b", None], ["a"], [None, "c"], ["a"], ["c"]]):
        table = KeyedTable(spark, str(tmp_path), NOTES_SPEC.schema, ["key"])
        table.upsert(notes(spark, *[(key, batch) for key in keys]))
        expected |= dict.fromkeys(keys, batch)
        assert values(table.read(), "key", "batch") == sorted(
            expected.items(), key=repr
        )
    assert (
        len(table.store.layers("rows")) == 2 and len(table.store.unused_layers()) == 4
    )


def test_small_commits_do_not_rewrite_large_base_layer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    store = LayeredStore(
        spark,
        str(tmp_path),
        {"counts": LayeredTable("id bigint, n bigint", layers.merge_counts("n"))},
    )
    store.commit({"counts": spark.range(50_000).withColumn("n", F.lit(2))})
    base_layer = store.layers("counts")[0]
    for num_rows in (2, 1):
        store.commit({"counts": spark.range(num_rows).withColumn("n", F.lit(-1))})
    assert store.layers("counts")[0] == base_layer and len(store.layers("counts")) == 2
    assert values(store.read("counts").filter("id < 3"), "id", "n") == [(1, 1), (2, 2)]


def test_failed_or_stale_commit_leaves_table_unchanged(spark, tmp_path):
    table, stale_table = (
        KeyedTable(spark, str(tmp_path), NOTES_SPEC.schema, ["key"]) for _ in range(2)
    )
    table.upsert(notes(spark, ("a", 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            notes(spark, ("a", 2)).withColumn("key", F.raise_error("disk on fire"))
        )
    with pytest.raises(FileExistsError):
        stale_table.upsert(notes(spark, ("a", 3)))
    assert values(
        KeyedTable(spark, str(tmp_path), NOTES_SPEC.schema, ["key"]).read(),
        "key",
        "batch",
    ) == [("a", 1)]


def test_read_questions_strips_whitespace_and_skips_blank_lines(spark, tmp_path):
    (tmp_path / "questions.txt").write_bytes(" q1 \r\n\n\t\rq1\na\u2028b\x1f".encode())
    assert values(files.read_questions(spark, str(tmp_path)), "question") == [
        "a\u2028b",
        "q1",
        "q1",
    ]


def test_read_document_files_handles_multiline_and_malformed_json(spark, tmp_path):
    parsed_doc = json.loads(
        document(*[{"type": "text", "content": "𝑥" * size} for size in (1, 2, 3, 4)])
    )
    (tmp_path / "good.json").write_text(json.dumps(parsed_doc, indent=2))
    (tmp_path / "cut.json").write_text(
        json.dumps(parsed_doc)[:-1]
    )  # Intentionally truncated JSON
    summary = length_summary(
        chunk_lengths(files.read_document_files(spark, str(tmp_path)))
    )
    assert tuple(summary.first()) == (4, 1, 4, 2.5, 3)


def test_empty_file_listing_and_binary_reader_cover_all_data_files(spark, tmp_path):
    folder = f"file:{tmp_path}/run 1%20"
    for name, content in {
        "a": b"x",
        "b": b"",
        "deep/er/c": b"",
        "deep/d.gz": b"y",
        "_SUCCESS": b"",
    }.items():
        files.write_file(f"{folder}/{name}", content)
    assert values(files.list_empty_files(spark, folder), "path") == [
        f"{folder}/b",
        f"{folder}/deep/er/c",
    ]
    assert values(files.read_binary_files(spark, folder), "path", "content") == [
        (f"{folder}/a", b"x"),
        (f"{folder}/deep/d.gz", b"y"),
    ]


def test_read_feed_skips_invalid_records(spark, tmp_path):
    valid = {
        "entry_id": "e",
        "published": "2026-03-01T00:00:00Z",
        "listed_at": "2026-03-01T00:00:00Z",
        "extra": 1,
    }
    (tmp_path / "poll.json").write_text(
        "\n".join([json.dumps(valid), '{"entry_id": "undated"}', "{cut"])
    )
    assert values(read_feed(spark, str(tmp_path)), "entry_id") == ["e"]


def test_read_touched_returns_only_last_upserted_rows_even_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), NOTES_SPEC.schema, ["key"])
    for batch in range(4):
        table.upsert(notes(spark, (f"key{batch}", batch)))
        assert values(table.read_touched("batch"), "key") == [f"key{batch}"]
