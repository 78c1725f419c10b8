"""Keyword search with BM25 (Robertson and Zaragoza 2009)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import distinct_terms
from paperloom.operators.joins import lookup
from paperloom.search.postings import WHOLE_CHUNK, idf, segments, with_scope
from paperloom.search.ranking import NO_FILTER, SearchFilter
from paperloom.search.segments import search_segments
from paperloom.session import materialize

# Maximum number of query terms pushed down as an IN list. Longer lists are not selective, so all terms are read.
LISTED_TERMS = 20_000


class TermView(NamedTuple):
    """The postings and corpus statistics a search needs, restricted to the query terms."""

    blocks: DataFrame  # segment rows with their filter scope
    holders: DataFrame  # document frequency: the number of chunks containing each term
    chunk_count: int
    term_count: int
    is_stored: (
        bool  # whether the blocks are read from files, where a scan may split a segment
    )


class Corpus(Protocol):
    """A searchable collection of chunks."""

    @property
    def chunks(self) -> DataFrame: ...

    @property
    def embedded_chunks(self) -> DataFrame:
        """The chunks whose embeddings are comparable with query vectors."""

    def term_view(self, condition: str, search_filter: SearchFilter) -> TermView:
        """Return a view of the corpus restricted to the terms matching a SQL condition on ``term``."""


@dataclass(frozen=True)
class ChunkTable:
    """A corpus without a keyword index. Each search scans the texts once and builds only the postings it needs."""

    chunks: DataFrame

    @property
    def embedded_chunks(self) -> DataFrame:
        return self.chunks

    def term_view(self, condition: str, search_filter: SearchFilter) -> TermView:
        segment_rows = segments(
            self.chunks, columns=list(search_filter.values), condition=condition
        )
        blocks = materialize(with_scope(segment_rows, search_filter))
        doc_freq = F.sum(F.size("frequencies")).alias("chunks")
        total_length = F.aggregate(
            "frequencies", F.lit(0).cast("bigint"), lambda acc, length: acc + length
        )
        chunk_count, term_count = (
            blocks.filter(F.col("term") == WHOLE_CHUNK)
            .agg(doc_freq, F.sum(total_length))
            .first()
        )
        return TermView(
            blocks,
            blocks.groupBy("term").agg(doc_freq),
            chunk_count or 0,
            term_count or 0,
            is_stored=False,
        )


def keyword_hits(
    questions: DataFrame,
    corpus: Corpus,
    k: int,
    search_filter: SearchFilter = NO_FILTER,
) -> DataFrame:
    """Return the exact top ``k`` chunks for each question as ``query_id``, ``rank``, ``id`` and ``score``.

    Term statistics cover the whole corpus, regardless of the filter.
    """
    query_terms = questions.select(
        "query_id",
        search_filter.wanted(),
        F.explode(distinct_terms("query_text")).alias("term"),
    )
    view = corpus.term_view(_build_term_predicate(query_terms), search_filter)
    terms_by_idf = F.sort_array(
        F.collect_list(F.struct(idf(view.chunk_count).alias("idf"), "term")), asc=False
    )
    matched_terms = lookup(query_terms, view.holders, ["term"], "inner")
    queries = matched_terms.groupBy("query_id", "wanted").agg(
        terms_by_idf.alias("features")
    )
    mean_length = view.term_count / view.chunk_count if view.term_count else 1.0
    return search_segments(
        view.blocks, queries, mean_length, k, may_be_cut=view.is_stored
    )


def _build_term_predicate(query_terms: DataFrame) -> str:
    term_rows = query_terms.select("term").distinct().limit(LISTED_TERMS + 1).collect()
    if not 0 < len(term_rows) <= LISTED_TERMS:
        return "true" if term_rows else "false"
    # Terms are alphanumeric, so they need no escaping.
    return "term IN ({})".format(", ".join(f"'{row['term']}'" for row in term_rows))
