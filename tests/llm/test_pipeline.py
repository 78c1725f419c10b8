import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paperloom.llm.plans import load_tokenizer, read_table
from tests.comparing import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    edited,
    generate_text,
    read_column,
    with_clashing_columns,
    words,
    write_documents,
    write_table,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    # "grak" is a placeholder for a toxic word, and the password is fake.
    texts = [generate_text(rng, 150) + " grak" * (doc_id < 20) for doc_id in range(200)]
    texts += [
        texts[50],
        edited(rng, texts[60], 1),
        "log in with password=hunter22 today",
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_documents(
        tmp_path, texts, [("a", "b", None)[doc_id % 3] for doc_id in range(len(texts))]
    )
    write_table(
        tmp_path,
        "labels",
        [(doc_id, int(doc_id < 20)) for doc_id in range(5, 150)],
        LABEL_SCHEMA,
    )
    documents = with_clashing_columns(read_table(spark, data_dir, "documents"))
    df, outputs = documents.union(documents.filter("doc_id = 70")), {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents.dtypes
        stage(spark, df, data_dir).write.parquet(f"{data_dir}/{name}.parquet")
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        outputs[name] = sorted(rows(df), key=lambda row: row["doc_id"])
    ids = {
        name: [row["doc_id"] for row in stage_rows]
        for name, stage_rows in outputs.items()
    }

    assert ids["toxicity"] == sorted([*range(20, len(texts)), 70])
    assert (
        ids["near_duplicates"]
        == ids["secrets"]
        == [*range(20, 200), *range(202, len(texts))]
    )
    texts[202] = "log in with [SECRET] today"
    assert all(
        row["text"] == texts[row["doc_id"]]
        for row in outputs["secrets"] + outputs["mixing"]
    )
    assert all(row["n_chars"] == len(row["text"] or "") for row in outputs["secrets"])
    assert set(Counter(ids["mixing"]).values()) == {1, 2}
    word_counts = {
        name: sum(len(words(texts[doc_id])) for doc_id in ids[name])
        for name in ("secrets", "mixing")
    }
    assert 1.4 < word_counts["mixing"] / word_counts["secrets"] < 1.6
    training_order = sorted((row["turn"], row["doc_id"]) for row in outputs["bpe"])
    assert training_order == list(enumerate(read_column(data_dir, "mixing", "doc_id")))
    assert all(
        row["decoded"] == texts[row["doc_id"]]
        for row in rows(load_tokenizer().decode(df))
    )
    assert_clashing_columns_preserved(outputs["bpe"])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_nulls_and_invalid_utf8(spark, tmp_path, name):
    # The invalid UTF-8 bytes are synthetic test data.
    edge_case_rows = [
        (1, b"caf\xe9 \xff au lait", "fr", "web", 14),
        (None, b"no id", None, None, None),
        (2, None, "", "", None),
    ]
    documents = spark.createDataFrame(edge_case_rows, DOCUMENT_SCHEMA.names).withColumn(
        "text", F.col("text").cast("string")
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    output_rows = stage(
        spark,
        documents,
        write_table(tmp_path, "labels", [(1, 0), (2, None)], LABEL_SCHEMA),
    ).collect()
    assert {row["doc_id"] for row in output_rows} == (
        {1, None} if name == "mixing" else {1, None, 2}
    )


def test_empty_input(spark, tmp_path):
    write_table(tmp_path, "labels", [], LABEL_SCHEMA)
    tokens_df = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert "token_ids" in tokens_df.columns and tokens_df.isEmpty()
