"""Predefined reports, one per operator. Each takes a SparkSession and a dataset folder and processes a full table.

Reports run the operators with production settings and reduce texts, spans and ids to digests that can be compared
across runs or systems.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.llm.bpe import ByteBpe
from paperloom.llm.conversation_digests import (
    compute_repair_digests,
    compute_trie_digests,
)
from paperloom.llm.conversation_repair import repair_conversations
from paperloom.llm.minhash import SimilarityConfig
from paperloom.llm.mixing import plan_mix, build_ramp_schedules
from paperloom.llm.near_duplicates import find_near_duplicate_groups
from paperloom.llm.pii import PiiModel
from paperloom.llm.pii_examples import generate_synthetic_examples
from paperloom.llm.pii_patterns import HIGH_CONFIDENCE_KINDS
from paperloom.llm.prefix_trie import build_prefix_trie
from paperloom.llm.quality import apply_quality_rules
from paperloom.llm.secret_scan import (
    PATTERN_KINDS,
    SecretScanner,
    build_training_samples,
)
from paperloom.llm.sharding import assign_shards
from paperloom.llm.substrings import remove_repeated_passages
from paperloom.llm.top_k import top_k_inner_products, quantize
from paperloom.llm.toxicity import ToxicityModel
from paperloom.llm.urls import (
    Rule,
    UrlModel,
    generate_synthetic_urls,
    label_by_host_words,
)
from paperloom.llm.words import word_count, split_words
from paperloom.operators.joins import with_opaque_column
from paperloom.session import materialize
from paperloom.sources import parquet

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset table with enough parallelism for expensive per-row processing."""
    path = f"{folder}/{name}.parquet"
    return parquet.ensure_parallelism(spark.read.parquet(path), path)


def load_tokenizer(tokenizer_folder: str | None = None) -> ByteBpe:
    """Load the production tokenizer. The folder defaults to the ``TOKENIZER_DIR`` environment variable."""
    return ByteBpe(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def is_held_out() -> Column:
    """Return whether a ``doc_id`` is in the 25% holdout set, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_toxicity(
    spark: SparkSession, documents: DataFrame, folder: str
) -> ToxicityModel:
    return ToxicityModel.fit(
        documents, read_table(spark, folder, "labels").filter(~is_held_out())
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest inner product after quantization."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page's URL is allowed. The dataset has no reviewed URLs, so labels come from hostname words."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return (
        UrlModel.fit(label_by_host_words(pages), always=generate_synthetic_urls(spark))
        .judge(pages, URL_RULES)
        .drop("url")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret count per known pattern, a digest of those spans, and all detected spans."""
    documents = read_table(spark, folder, "documents")
    scanner = SecretScanner.fit(build_training_samples(documents))
    return _build_span_report(documents, scanner.spans(F.col("text")), PATTERN_KINDS)


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's high-confidence PII count per kind, a digest of those spans, and all detected spans."""
    model = PiiModel.fit(generate_synthetic_examples(spark))
    return _build_span_report(
        read_table(spark, folder, "documents"),
        model.spans(F.col("text")),
        HIGH_CONFIDENCE_KINDS,
    )


def _build_span_report(
    documents: DataFrame, spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Count and hash the pattern-matched spans of the given kinds, i.e. those without a ``chance``."""
    scanned = with_opaque_column(documents.select("doc_id", "text"), "spans", spans)
    has_probability = "chance" in scanned.schema["spans"].dataType.elementType.names
    pattern_spans = (
        F.filter("spans", lambda span: span["chance"].isNull())
        if has_probability
        else F.col("spans")
    )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(pattern_spans, lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group at a Jaccard threshold of 0.85 and whether it is kept."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity probability, predicted label and supporting labelled examples."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = fit_toxicity(spark, documents, folder).score(documents)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    tokenized = load_tokenizer(tokenizer_folder).round_trip(
        read_table(spark, folder, "documents")
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count and positions in the training mix, ordered by first position."""
    size = word_count(F.col("text")).alias("size")
    sizes = materialize(
        read_table(spark, folder, "documents").select("doc_id", "source", size)
    )
    plan = plan_mix(
        sizes, build_ramp_schedules(sizes, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    report = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    assigned = assign_shards(
        materialize(doc_metadata), NUM_SHARDS, F.col("size"), F.col("digest")
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report the words removed and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), width=50
    )
    digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, whether it is kept, and what cleaning removes from it."""
    evaluated = apply_quality_rules(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "lost_share", "failed_lines"
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's validation errors, the minimum-cost edits that fix them, and a digest of the result."""
    return compute_repair_digests(
        repair_conversations(read_table(spark, folder, "conversations"))
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation prefix, the conversations that share it, and the words that sharing can save."""
    return compute_trie_digests(
        build_prefix_trie(read_table(spark, folder, "conversations"))
    )


REPORTS = (
    exact_top_k,
    url_verdicts,
    secret_findings,
    near_duplicates,
    toxicity_scores,
    token_digests,
    source_mix,
    balanced_shards,
    repeated_passages,
    quality_verdicts,
    personal_data_findings,
    conversation_repairs,
    conversation_prefixes,
)
