"""Helpers for building small test corpora. All content is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "no\u00a0break\u2003here \x1c\x00 \u0085x",
    "\ufeff𝒜stral 🙂🙂 İß ÉÉ éé 漢字。",
    "x" * 30_000,
    "la " * 5_000,
]
# Names that operators use for temporary columns, plus one that requires quoting.
CLASHING_NAMES = [
    "row",
    "draw",
    "slice",
    "preceding",
    "group",
    "weight",
    "version",
    "words",
    "features",
    "a.b",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic words by mapping each digit of a random integer to a syllable."""
    syllables = "ba de fi go lu ma ne po ri su".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = generate_text(rng, 1)
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = list(enumerate(texts) if ids is None else zip(ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_clashing_columns(documents: DataFrame) -> DataFrame:
    return documents.select("*", *[F.lit(name).alias(name) for name in CLASHING_NAMES])


def assert_clashing_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def write_table(folder: Path, name: str, rows: list[tuple], schema: pa.Schema) -> str:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_documents(
    folder: Path, texts: list[str | None], sources: list[str | None] | None = None
) -> str:
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", sources[doc_id], text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return write_table(folder, "documents", rows, DOCUMENT_SCHEMA)


def read_column(folder: str, table: str, column: str) -> list:
    return pq.read_table(f"{folder}/{table}.parquet", columns=[column])[
        column
    ].to_pylist()


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()
