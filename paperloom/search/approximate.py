"""Approximate nearest neighbour search using a two-level inverted file (IVF) index with product quantization (PQ).

A query probes its nearest cells, then the nearest leaves within them. The members of those leaves are ranked by
their PQ codes, which are 1/14 the size of the vectors, and only a shortlist is rescored with the full vectors.

The required probe counts and shortlist size depend on the data, so they are tuned on caller-supplied queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.vectors import is_valid_vector, vector_sum
from paperloom.matrices import (
    round_to_fixed_point,
    sum_by_label,
    to_list_array,
    to_matrix,
    unit_rows,
)
from paperloom.operators.groups import top_k
from paperloom.operators.joins import broadcast_if_small, union_all
from paperloom.operators.tasks import Batches, map_batches
from paperloom.schemas import EMBEDDING_DIMENSIONS
from paperloom.search.cells import (
    Cells,
    closeness,
    draw,
    fit_cells,
    with_cells,
    with_nearest_cells,
)
from paperloom.search.leaves import MAX_LEAVES, fit_leaves, with_leaves
from paperloom.search.nearest import nearest
from paperloom.search.quantizer import (
    SUBVECTOR_DIMENSIONS,
    CODEBOOK_SIZE,
    ProductQuantizer,
)
from paperloom.search.ranking import NO_FILTER, SCORE_SCALE
from paperloom.session import materialize, new_scratch_folder, run_concurrently
from paperloom.sources.layers import LayeredStore, LayeredTable, merge_upserts

log = logging.getLogger(__name__)

TARGET_RECALL = 0.98
TUNING_QUERIES = 200
CODE_TRAINING_VECTORS = 4096

# A deleted id is stored as a tombstone: a members row with a null cell.
_TABLES = {
    "centres": LayeredTable("cell int, centre array<double>"),
    "words": LayeredTable("part int, words array<double>"),
    "leaves": LayeredTable("cell int, leaf int, features array<float>"),
    "members": LayeredTable(
        "id string, scope array<string>, features array<float>, cell int, distance double, leaf int, code binary",
        merge_upserts("id", nullable=False),
        sort_by=("leaf", "id"),
    ),
}
_MEAN_BITS = 36
# A small sample may underestimate the required search depth, so the measured depth is multiplied by this factor.
_DEPTH_SAFETY_FACTOR = 2
_INITIAL_DEPTH = 256


class ProbeConfig(NamedTuple):
    """Per-query counts of cells and leaves to probe and candidates to score exactly (None scores all candidates)."""

    cells: int
    leaves: int
    shortlist: int | None


class CellIndex:
    """Persistent index of centroids, with vectors and PQ codes sorted by leaf. Inputs use ``search.nearest`` schemas.

    Regardless of index size, the driver holds only the first-level centroids and a few thousand vectors.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = LayeredStore(spark, root, _TABLES)
        self._quantizer: ProductQuantizer | None = None

    @property
    def revision(self) -> int | None:
        """The source revision that the index reflects, if one was passed to ``build`` or ``update``."""
        return self.store.properties.get("revision")

    @property
    def filter_columns(self) -> list[str]:
        """The columns that make up the members' ``scope``, if any were passed to ``build``."""
        return self.store.properties.get("filter_columns", [])

    @property
    def effort(self) -> ProbeConfig | None:
        """The probe config stored by ``tune`` since the last build, if any."""
        stored_config = self.store.properties.get("effort")
        return stored_config and ProbeConfig(*stored_config)

    def build(
        self,
        members: DataFrame,
        revision: int | None = None,
        filter_columns: Sequence[str] = (),
    ) -> None:
        """Cluster and encode the members, and overwrite the stored index."""
        members, spark, layers = (
            materialize(members),
            self.store.spark,
            dict.fromkeys(_TABLES),
        )
        cells, self._quantizer = fit_cells(members), None
        if len(cells.centres):
            centres = _array_to_dataframe(spark, cells.centres, "cell", "centre")
            assigned = materialize(with_cells(members, cells))
            layers["centres"], layers["leaves"], self._quantizer = run_concurrently(
                spark,
                lambda: self.store.write_layer("centres", centres),
                lambda: self.store.write_layer("leaves", fit_leaves(assigned, centres)),
                lambda: ProductQuantizer.fit(
                    draw(members, CODE_TRAINING_VECTORS, members.count()), cells.centres
                ),
            )
            layers["words"] = _array_to_dataframe(
                spark, self._quantizer.words, "part", "words"
            )
            layers["members"] = with_leaves(
                assigned,
                self.store.read_layer("leaves", layers["leaves"]),
                self._quantizer,
            )
        self.store.commit(
            layers,
            replace=True,
            revision=revision,
            effort=None,
            filter_columns=list(filter_columns),
        )

    def update(
        self, members: DataFrame, deleted_ids: DataFrame, revision: int | None = None
    ) -> None:
        """Upsert members into their nearest existing leaves, and delete each ``id`` in ``deleted_ids``."""
        if not self.store.layers("leaves"):
            self.build(members, revision, self.filter_columns)
            return
        quantizer = self.quantizer()
        assigned = materialize(
            with_cells(members, Cells(quantizer.centres, quantizer.centres))
        )
        upserts = with_leaves(assigned, self.store.read("leaves"), quantizer)
        self.store.commit(
            {"members": union_all([upserts, deleted_ids.select("id")])},
            revision=revision,
        )

    def members(self) -> DataFrame:
        return self.store.read("members").filter(F.col("cell").isNotNull())

    def quantizer(self) -> ProductQuantizer:
        """Return the quantizer holding the first-level centroids and PQ codebooks. An empty index has none."""
        if self._quantizer is None:
            centres = to_matrix(
                self.store.read("centres").toArrow().sort_by("cell")["centre"]
            )
            codebooks = to_matrix(
                self.store.read("words").toArrow().sort_by("part")["words"]
            )
            self._quantizer = ProductQuantizer(
                centres, codebooks.reshape(-1, CODEBOOK_SIZE, SUBVECTOR_DIMENSIONS)
            )
        return self._quantizer

    def search(
        self, queries: DataFrame, k: int, probes: int | ProbeConfig | None = None
    ) -> DataFrame:
        """Return the top ``k`` members found for each query, with exact scores.

        ``probes`` trades compute for recall. An integer scans all vectors in that many cells, so a large enough value
        makes the search exact. It defaults to the config stored by ``tune``, or exact search if the index is untuned.
        Queries with fewer than ``k`` hits after filtering fall back to exact search.
        """
        probe_config = probes or self.effort
        all_members = self.members().select("id", "scope", "features")
        if probe_config is None or not self.store.layers("leaves"):
            return nearest(queries, all_members, k)
        if isinstance(probe_config, ProbeConfig):
            hits = self._search_leaves(materialize(queries), k, probe_config)
        else:
            routed_queries = with_nearest_cells(
                queries, self.quantizer().centres, probe_config
            )
            hits = nearest(
                routed_queries, self.members().select(*all_members.columns, "cell"), k
            )
        hits = materialize(hits)
        complete_query_ids = hits.filter(F.col("rank") == k).select("query_id")
        fallback_queries = queries.join(complete_query_ids, "query_id", "left_anti")
        return hits.join(complete_query_ids, "query_id", "left_semi").unionByName(
            nearest(fallback_queries, all_members, k)
        )

    def tune(
        self,
        sample: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        by_codes: bool = True,
    ) -> ProbeConfig | None:
        """Store and return the probe config that reaches ``target_recall`` on a small sample of queries.

        Exact search provides the ground truth, whose positions in the cell, leaf and PQ code rankings set the depths.
        Returns None if the sample has no neighbours. Pass ``by_codes=False`` when there are enough queries to
        shortlist every member, since ranking by PQ codes then saves no work.
        """
        exact_hits = nearest(
            sample, self.members().select("id", "scope", "features", "leaf"), k
        )
        ground_truth = materialize(exact_hits.select("query_id", "id", "leaf"))
        if ground_truth.isEmpty():
            return None
        num_cells = _tune_cell_probes(
            sample, ground_truth, self.quantizer().centres, target_recall
        )
        num_leaves = _tune_depth(
            ground_truth,
            "leaf",
            lambda depth: self._near_leaves(sample, num_cells, depth),
            target_recall,
        )
        probe_config = ProbeConfig(num_cells, num_leaves, None)
        if by_codes:
            routed_queries = materialize(
                _with_probed_leaves(
                    sample, self._near_leaves(sample, num_cells, num_leaves)
                )
            )
            reachable_hits = ground_truth.join(routed_queries, "query_id").filter(
                F.array_contains("cell", F.col("leaf"))
            )
            shortlist_size = _tune_depth(
                reachable_hits,
                "id",
                lambda depth: self._shortlist(routed_queries, depth),
                target_recall,
            )
            probe_config = probe_config._replace(shortlist=shortlist_size)
        self.store.commit({}, effort=probe_config)
        return probe_config

    def report_recall(
        self, queries: DataFrame, hits: DataFrame, k: int
    ) -> float | None:
        """Compute, log and store recall@k: the fraction of hits that score at least as well as the last exact hit."""
        exact_hits = nearest(
            queries, self.members().select("id", "scope", "features"), k
        )
        thresholds = exact_hits.groupBy("query_id").agg(
            (F.min("score") - 1 / SCORE_SCALE).alias("bar")
        )
        recall = (
            hits.join(thresholds, "query_id")
            .agg(F.avg((F.col("score") >= F.col("bar")).cast("int")))
            .first()[0]
        )
        log.info("recall at %d against exact search: %s", k, recall)
        self.store.commit({}, measured_recall=recall)
        return recall

    def _search_leaves(
        self, queries: DataFrame, k: int, effort: ProbeConfig
    ) -> DataFrame:
        candidates = self._near_leaves(queries, effort.cells, effort.leaves)
        members = self.members()
        if effort.shortlist:
            candidates = materialize(
                self._shortlist(
                    _with_probed_leaves(queries, candidates),
                    max(effort.shortlist, _DEPTH_SAFETY_FACTOR * k),
                )
            )
            members = members.join(
                broadcast_if_small(candidates.select("id").distinct()),
                "id",
                "left_semi",
            )
        members_by_leaf = members.select(
            "id", "scope", "features", F.col("leaf").alias("cell")
        )
        return nearest(_with_probed_leaves(queries, candidates), members_by_leaf, k)

    def _near_leaves(self, queries: DataFrame, cells: int, count: int) -> DataFrame:
        """Return each query's ``count`` nearest leaves within its nearest cells, with their ``rank``."""
        unfiltered_queries = queries.select("query_id", NO_FILTER.wanted(), "features")
        leaves = self.store.read("leaves").select(
            F.col("leaf").alias("id"), NO_FILTER.scope(), "features", "cell"
        )
        leaf_hits = nearest(
            with_nearest_cells(unfiltered_queries, self.quantizer().centres, cells),
            leaves,
            count,
        )
        return leaf_hits.withColumnRenamed("id", "leaf")

    def _shortlist(self, routed_queries: DataFrame, count: int) -> DataFrame:
        """Return each query's top ``count`` members ranked by PQ code, without reading the full vector column."""
        quantizer_bc = self.store.spark.sparkContext.broadcast(self.quantizer())
        encoded_members = self.members().selectExpr(
            "id", "scope", "code AS features", "leaf AS cell", "leaf"
        )
        return nearest(
            routed_queries,
            encoded_members,
            count,
            lambda codes: quantizer_bc.value.decode(codes),
        )


def sample_queries(queries: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of at most ``size`` queries."""
    return materialize(
        queries.orderBy(F.xxhash64(F.lit(seed), "query_id"), "query_id").limit(size)
    )


def related_papers(
    chunks: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    tuning_sample_size: int = TUNING_QUERIES,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Return each paper's ``k`` most similar other papers as ``paper_id``, ``rank``, ``related_id`` and ``score``.

    Exact search on ``tuning_sample_size`` papers determines how many leaves to probe to reach ``target_recall``.
    """
    papers = materialize(paper_vectors(chunks, dimensions))
    queries = papers.select(
        F.col("id").alias("query_id"), NO_FILTER.wanted(), "features"
    )
    # Fetch one extra hit for the self-match. Among papers with identical vectors, only the first k + 1 by id can be hits.
    fetch_k = k + 1
    index = CellIndex(
        chunks.sparkSession, new_scratch_folder(chunks.sparkSession, "papers")
    )
    index.build(
        top_k(papers, ["features"], ["id"], fetch_k).select(
            "id", NO_FILTER.scope(), "features"
        )
    )
    index.tune(
        sample_queries(queries, tuning_sample_size),
        fetch_k,
        target_recall,
        by_codes=False,
    )
    # Round scores so that floating-point error in the matrix product cannot break ties between identical vectors.
    neighbours = (
        index.search(queries, fetch_k)
        .filter(F.col("query_id") != F.col("id"))
        .withColumnsRenamed({"query_id": "paper_id", "id": "related_id"})
        .withColumn("score", F.round("score", 12))
    )
    return top_k(neighbours, ["paper_id"], [F.desc("score"), "related_id"], k)


def paper_vectors(
    chunks: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Sum the normalized chunk embeddings into ``features`` per paper ``id``, dropping papers with no non-zero sum."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            paper_ids = pc.dictionary_encode(batch["paper_id"])
            units = round_to_fixed_point(
                unit_rows(to_matrix(batch["embedding"])), _MEAN_BITS
            )
            labels, sums, _ = sum_by_label(paper_ids.indices.to_numpy(), units)
            yield pa.record_batch(
                {
                    "id": paper_ids.dictionary.take(labels),
                    "features": to_list_array(sums),
                }
            )

    valid_chunks = chunks.filter(is_valid_vector("embedding", dimensions)).select(
        "paper_id", "embedding"
    )
    return (
        map_batches(
            valid_chunks, compute_partial_sums, "id string, features array<double>"
        )
        .groupBy("id")
        .agg(vector_sum("features", dimensions))
        .withColumn("features", F.col("features").cast("array<float>"))
        .filter(F.exists("features", lambda value: value != 0))
    )


def _array_to_dataframe(
    spark: SparkSession, values: np.ndarray, number: str, name: str
) -> DataFrame:
    table = pa.table(
        {
            number: np.arange(len(values), dtype=np.int32),
            name: to_list_array(values.reshape(len(values), -1)),
        }
    )
    return spark.createDataFrame(table).coalesce(1)


def _with_probed_leaves(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each query's candidate ``leaf`` values as the ``cell`` array column that ``search.tiles`` expects."""
    return queries.join(
        candidates.groupBy("query_id")
        .agg(F.collect_set("leaf").alias("cell"))
        .hint("merge"),
        "query_id",
    )


def _tune_cell_probes(
    sample: DataFrame,
    ground_truth: DataFrame,
    centres: np.ndarray,
    target_recall: float,
) -> int:
    """Return the number of cells to probe to reach ``target_recall``, at least the square root of the cell count."""
    true_cells_agg = F.collect_list(F.floor(F.col("leaf") / MAX_LEAVES)).alias("homes")
    query_table = (
        ground_truth.groupBy("query_id")
        .agg(true_cells_agg)
        .join(sample, "query_id")
        .toArrow()
    )
    scores = np.vstack(
        [
            batch_scores
            for _, batch_scores in closeness(
                unit_rows(to_matrix(query_table["features"])), centres
            )
        ]
    )
    cell_ranks = [
        np.sum(row >= row[cell])
        for row, true_cells in zip(scores, query_table["homes"].to_pylist())
        for cell in true_cells
    ]
    return max(
        int(np.quantile(cell_ranks, target_recall, method="higher")),
        math.ceil(math.sqrt(len(centres))),
    )


def _tune_depth(
    ground_truth: DataFrame,
    key: str,
    rank_fn: Callable[[int], DataFrame],
    target_recall: float,
) -> int:
    """Return the ranking depth that covers ``target_recall`` of the retrieved ground-truth hits, with a safety margin."""
    # Square the target because the previous stage may already have lost some of the hits.
    depth = _INITIAL_DEPTH
    required_hits = target_recall**2 * ground_truth.count()
    while True:
        ranked = materialize(rank_fn(depth).select("query_id", key, "rank"))
        ranks = [
            rank
            for [rank] in ranked.join(F.broadcast(ground_truth), ["query_id", key])
            .select("rank")
            .collect()
        ]
        if (
            len(ranks) >= required_hits
            or ranked.filter(F.col("rank") == depth).isEmpty()
        ):
            return _DEPTH_SAFETY_FACTOR * int(
                np.quantile(ranks or [depth], target_recall, method="higher")
            )
        depth *= 8
