"""Convert raw documents to token ids, with each document's position in the training order.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <dataset folder> <new output folder>

Each stage is checkpointed as Parquet under the shared folder and read back, so losing an executor never recomputes an
earlier stage. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.llm import plans
from paperloom.llm.mixing import (
    mix_documents,
    build_ramp_schedules,
    with_training_index,
)
from paperloom.llm.near_duplicates import drop_near_duplicates
from paperloom.llm.secret_scan import SecretScanner, build_training_samples
from paperloom.llm.words import word_count
from paperloom.session import build_session, new_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fit on the dataset's ``labels``. Null and empty texts are kept."""
    return plans.fit_toxicity(spark, docs, sf_dir).keep_below(
        docs, plans.TOXICITY_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, once. Rows without words or without an id all stay."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` if the column exists. No rows are dropped."""
    redacted_df = SecretScanner.fit(build_training_samples(docs)).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each time that training reads a document, in that order. Texts without words are never read."""
    schedules = build_ramp_schedules(docs, plans.SOURCE_WEIGHTS)
    return mix_documents(
        docs, word_count(F.col("text")), schedules, plans.MIX_BUDGET, plans.MAX_EPOCHS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and add the training index ``turn``. Nulls have no tokens."""
    encoded_df = plans.load_tokenizer().encode(with_training_index(docs))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table and return the output of the last stage."""
    docs = plans.read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids, each with its turn in training."
    )
    parser.add_argument(
        "dataset", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.dataset).write.parquet(arguments.output)
