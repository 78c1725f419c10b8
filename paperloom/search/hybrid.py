"""Hybrid search: fuse vector and keyword hits into one ranking, then rerank.

Questions have the columns ``query_id``, ``query_text`` and, unless the search embeds them itself, ``query_vector``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import distinct_terms
from paperloom.models.embedders import Embedder
from paperloom.operators.groups import top_k
from paperloom.operators.joins import prefilter_by_keys, union_all
from paperloom.operators.papers import get_current_papers
from paperloom.schemas import EMBEDDING_DIMENSIONS
from paperloom.search.approximate import CellIndex
from paperloom.search.keywords import Corpus, keyword_hits
from paperloom.search.nearest import to_queries, vector_hits
from paperloom.search.ranking import NO_FILTER, SearchFilter, top_k_hits, quantize_score
from paperloom.search.vector_store import VectorStore, with_query_vectors
from paperloom.session import materialize, run_concurrently

# Scores a candidate from its ``query_text`` and any columns of its chunk; higher is better.
Reranker = Callable[[Column], Column]

# Constant added to every rank in reciprocal rank fusion (Cormack et al. 2009).
RRF_RANK_CONSTANT = 60
COVERAGE_WEIGHTS = {"text": 5, "title": 3, "summary": 2}


def coverage_reranker(weights: Mapping[str, int] = COVERAGE_WEIGHTS) -> Reranker:
    """Return a reranker that scores by the weighted mean fraction of query terms found in each named column.

    Integer weights and a single division ensure that equal fractions produce identical scores.
    """

    def score(query_text: Column) -> Column:
        query_terms = distinct_terms(query_text)
        overlaps = {
            name: F.size(F.array_intersect(query_terms, distinct_terms(name)))
            for name in weights
        }
        weighted_overlap = sum(
            overlaps[name] * weight for name, weight in weights.items()
        )
        return weighted_overlap / (
            F.greatest(F.size(query_terms), F.lit(1)) * sum(weights.values())
        )

    return score


def with_chunk_columns(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join each hit to its chunk, prefiltering where possible to avoid shuffling unmatched chunks."""
    hits = materialize(hits)
    return prefilter_by_keys(chunks, hits, ["id"], unique=True).join(hits, "id")


@dataclass(frozen=True)
class HybridSearch:
    """Searches one corpus, returning ``hits`` results per question out of ``candidates`` from each retriever.

    Attributes:
        embedder: the model that embedded the corpus, used when questions have no vector.
        cells: a cell index of the corpus with the same filter. Makes vector search approximate and much cheaper.
        reranker: the default reranker for ``reranked``.
    """

    corpus: Corpus
    search_filter: SearchFilter = NO_FILTER
    hits: int = 5
    candidates: int = 50
    dimensions: int = EMBEDDING_DIMENSIONS
    embedder: Embedder | VectorStore | None = None
    cells: CellIndex | None = None
    reranker: Reranker | None = None

    def fused(self, questions: DataFrame) -> DataFrame:
        """Return the top hits by fused ``score``, with their ``vector_rank`` and ``keyword_rank`` where available."""
        return top_k_hits(self._candidates(questions), self.hits)

    def reranked(
        self,
        questions: DataFrame,
        columns: Sequence[str] = ("id", "text"),
        reranker: Reranker | None = None,
    ) -> DataFrame:
        """Rerank all candidates and return the top hits with the given columns. The fused score breaks ties."""
        candidates = self._candidates(questions).select(
            "query_id", "id", quantize_score("score").alias("_fused")
        )
        with_query_text = candidates.join(
            questions.select("query_id", "query_text"), "query_id"
        )
        score = (reranker or self.reranker or coverage_reranker())(F.col("query_text"))
        scored = with_chunk_columns(with_query_text, self.corpus.chunks).withColumn(
            "score", score
        )
        top_hits = top_k(
            scored, ["query_id"], [F.desc("score"), F.desc("_fused"), "id"], self.hits
        )
        return top_hits.select("query_id", "rank", *columns, "score")

    def latest_papers(self, questions: DataFrame, papers: DataFrame) -> DataFrame:
        """Return the most recently published paper among each question's fused hits, breaking ties by rank."""
        paper_hits = materialize(
            with_chunk_columns(
                self.fused(questions).select("query_id", "rank", "id"),
                self.corpus.chunks,
            )
            .groupBy("query_id", "paper_id")
            .agg(F.min("rank").alias("best_rank"), F.count("*").alias("hits"))
        )
        metadata = get_current_papers(
            prefilter_by_keys(papers, paper_hits, ["paper_id"]), "title", "published"
        )
        published_hits = metadata.filter(F.col("published").isNotNull()).join(
            paper_hits, "paper_id"
        )
        latest = top_k(
            published_hits, ["query_id"], [F.desc("published"), "best_rank"], 1
        )
        return latest.select(
            "query_id", "paper_id", "title", "published", "best_rank", "hits"
        )

    def _candidates(self, questions: DataFrame) -> DataFrame:
        vector_results, keyword_results = run_concurrently(
            questions.sparkSession,
            lambda: self._by_vector(questions),
            lambda: keyword_hits(
                questions, self.corpus, self.candidates, self.search_filter
            ),
        )
        rankings = {"vector_rank": vector_results, "keyword_rank": keyword_results}
        score = sum(
            F.coalesce(1.0 / (F.col(rank) + RRF_RANK_CONSTANT), F.lit(0.0))
            for rank in rankings
        )
        return (
            union_all(
                hits.select("query_id", "id", F.col("rank").alias(rank))
                for rank, hits in rankings.items()
            )
            .groupBy("query_id", "id")
            .agg(*[F.min(rank).alias(rank) for rank in rankings])
            .select("query_id", "id", score.alias("score"), *rankings)
        )

    def _by_vector(self, questions: DataFrame) -> DataFrame:
        dimensions = self.embedder.dimensions if self.embedder else self.dimensions
        if self.embedder:
            questions = materialize(with_query_vectors(questions, self.embedder))
        if self.cells:
            return self.cells.search(
                to_queries(questions, self.search_filter, dimensions), self.candidates
            )
        return vector_hits(
            questions,
            self.corpus.embedded_chunks,
            self.candidates,
            self.search_filter,
            dimensions,
        )
