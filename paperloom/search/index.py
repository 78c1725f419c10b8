"""The persistent search index: chunks with their embeddings, plus the keyword search tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import has_terms
from paperloom.functions.vectors import is_valid_vector
from paperloom.models.embedders import Embedder
from paperloom.models.hosted import EmbeddingService
from paperloom.operators.changes import (
    precedence_key,
    resolve_latest_changes,
    get_metadata_updates,
)
from paperloom.operators.joins import prefilter_by_keys
from paperloom.schemas import CHUNK_COLUMNS, INDEXED_CHUNKS
from paperloom.search.keyword_index import KEYWORD_TABLES, KeywordIndex
from paperloom.search.keywords import ChunkTable, TermView
from paperloom.search.postings import DOC_METADATA_COLUMNS
from paperloom.search.ranking import SearchFilter
from paperloom.search.vector_store import VectorStore, prepare_embedder, with_embeddings
from paperloom.session import materialize, run_concurrently
from paperloom.sources import parquet
from paperloom.sources.layers import LayeredStore, LayeredTable, Layers, merge_upserts
from paperloom.sources.storage import HadoopPath

# ``commit_version`` is the source version an entry reflects, ``embedded_version`` the version at which its embedding
# was requested from ``model``, and ``revision`` the index revision that wrote it; each may be null for the initial
# load. An entry is ``pending`` until the model returns its embedding. A deleted id is kept as a tombstone (``live`` is
# false), so that an older, late-arriving change cannot restore it.
_ENTRIES = LayeredTable(
    f"""{INDEXED_CHUNKS}, commit_version bigint, embedded_version bigint, model string, revision int,
    pending boolean, live boolean""",
    merge_upserts("id", nullable=False),
    bucket_by="id",
)
_KEYWORD_INDEX_COLUMNS = ("id", "text", *DOC_METADATA_COLUMNS)


class SearchIndex:
    """An index keyed by chunk id. Every update is atomic across all of its tables.

    Embeddings from different models are not comparable, so the index rejects any embedder other than its own.
    Responses from a hosted embedder are cached alongside the index, unless it already has its own vector store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        embedder: Embedder | EmbeddingService | VectorStore,
    ) -> None:
        self.store = LayeredStore(spark, root, {"entries": _ENTRIES, **KEYWORD_TABLES})
        self.keywords = KeywordIndex(self.store)
        model = self.store.properties.get("model", embedder.name)
        if model != embedder.name:
            raise ValueError(
                f"the index at {root} was embedded with {model!r}, not with {embedder.name!r}"
            )
        self.embedder = prepare_embedder(spark, f"{root}/vectors", embedder)

    @property
    def revision(self) -> int:
        """The number of commits to the index."""
        return self.store.version

    @property
    def exists(self) -> bool:
        return self.revision > 0

    @property
    def synced_version(self) -> int | None:
        """The highest chunk table version the index has processed."""
        return self.store.properties.get("synced_version")

    @property
    def chunks(self) -> DataFrame:
        return self._entries().filter("live").drop("live")

    @property
    def embedded_chunks(self) -> DataFrame:
        """The chunks embedded with the index's model, whose vectors are comparable with its query vectors."""
        return self.chunks.filter(self.is_of_own_model())

    @property
    def pending_chunks(self) -> DataFrame:
        """The chunks that have failed to embed so far. Keyword search still finds them, and every sync retries them."""
        return self._with_defaults(self.store.read("entries").filter("pending")).drop(
            "live"
        )

    def is_of_own_model(self) -> Column:
        return F.col("model") == self.embedder.name

    def changed_since(self, revision: int) -> DataFrame:
        """Return the entries written after a revision. Deleted chunks are not ``live`` and have no embedding."""
        return self._entries(lambda layer: layer.filter(F.col("revision") > revision))

    def term_counts(self) -> DataFrame:
        return self.keywords.term_counts()

    def term_view(self, condition: str, search_filter: SearchFilter) -> TermView:
        """Read only the matching terms' posting blocks. Filtering on an unindexed column falls back to a text scan."""
        is_indexed = self.keywords.exists and self.keywords.can_filter(search_filter)
        return (self.keywords if is_indexed else ChunkTable(self.chunks)).term_view(
            condition, search_filter
        )

    def build(self, chunks: DataFrame) -> bool:
        """Embed and index the chunks, unless the index already exists. Return whether it was built."""
        if self.exists:
            return False
        self._create(
            chunks.select(*CHUNK_COLUMNS).withColumns(
                {"commit_version": F.lit(None), "live": F.lit(True)}
            )
        )
        return True

    def adopt(self, path: str, model: str, with_keywords: bool = False) -> None:
        """Initialize the index from Parquet chunks already embedded with ``model``. The files are read in place.

        If ``model`` is not the index's model, vector search finds these chunks only after ``repair_vectors``.
        Without keyword tables, syncs are cheaper but every keyword search scans all texts.
        """
        if not self.exists:
            self._start_from(
                str(HadoopPath(self.store.spark, path)),
                with_keywords,
                first_model=model,
            )

    def sync(self, changes: DataFrame) -> None:
        """Apply a change feed, creating the index if needed. Only new, changed and pending text is embedded.

        A change applies only if it is newer than the stored entry, so feeds may overlap, repeat or arrive out of order.
        """
        max_version_df = changes.agg(
            F.greatest(F.max("commit_version"), F.lit(self.synced_version))
        )
        if not self.exists:
            self._create(resolve_latest_changes(changes), max_version_df.first()[0])
            return
        [max_version], updates = run_concurrently(
            self.store.spark,
            max_version_df.first,
            lambda: self._effective_updates(changes),
        )
        entries = self._answered_at_last(updates)
        layers = {}
        if not updates.isEmpty():
            changed = self._with_vectors(updates)
            entries = (
                changed
                if entries is None
                else changed.unionByName(entries, allowMissingColumns=True)
            )
            layers = self._keyword_layers(updates)
        if entries is not None:
            layers["entries"] = self._as_next_revision(entries)
        if layers or max_version != self.synced_version:
            self._commit(layers, synced_version=max_version)

    def refresh_metadata(self, papers: DataFrame) -> DataFrame:
        """Update chunks with their paper's current metadata, keeping texts and vectors. Return the updated chunks."""
        layer, updated = self._rewritten(get_metadata_updates(self.chunks, papers))
        keyword_layers = (
            self.keywords.changed_layers(updated, updated)
            if self.keywords.exists
            else {}
        )
        self._commit({"entries": layer, **keyword_layers})
        return updated

    def repair_vectors(self) -> DataFrame:
        """Re-embed and return the chunks whose vector is missing, invalid or from a different model."""
        is_invalid = ~is_valid_vector(
            "embedding", self.embedder.dimensions
        ) & has_terms("text")
        layer, repaired = self._rewritten(
            self._embedded(self.chunks.filter(is_invalid | ~self.is_of_own_model()))
        )
        self._commit({"entries": layer})
        return repaired

    def pack_keywords(self) -> None:
        """Rebuild the keyword tables as full segments without deleted chunks. Search results are unchanged."""
        self.store.commit(
            self.keywords.whole_layers(self.chunks),
            replace=True,
            model=self.embedder.name,
        )

    def _commit(self, layers: Layers, **properties: object) -> None:
        may_have_pending = isinstance(self.embedder, VectorStore)
        self.store.commit(
            layers,
            model=self.embedder.name,
            may_have_pending=may_have_pending,
            **properties,
        )
        merged, replaced = self.keywords.merged_layers()
        if merged:
            self.store.commit(merged, instead_of=replaced)

    def _embedded(self, chunks: DataFrame) -> DataFrame:
        status_columns = {
            "model": F.lit(self.embedder.name),
            "pending": F.isnull("embedding") & F.isnotnull("text"),
        }
        return with_embeddings(chunks, self.embedder).withColumns(status_columns)

    def _rewritten(self, chunks: DataFrame) -> tuple[str, DataFrame]:
        layer = self.store.write_layer(
            "entries", self._as_next_revision(chunks).withColumn("live", F.lit(True))
        )
        return layer, self.store.read_layer("entries", layer).drop("live")

    def _entries(
        self, layer_filter: Callable[[DataFrame], DataFrame] = lambda layer: layer
    ) -> DataFrame:
        return self._with_defaults(self.store.read("entries", layer_filter))

    def _with_defaults(self, entries: DataFrame) -> DataFrame:
        first_model = self.store.properties.get("first_model", self.embedder.name)
        return entries.fillna({"live": True, "pending": False, "model": first_model})

    def _create(self, snapshot: DataFrame, synced_version: int | None = None) -> None:
        is_hosted = isinstance(self.embedder, VectorStore)
        if is_hosted:
            entries = parquet.repartition_by_bucket(
                self._embedded(materialize(snapshot)), "id"
            )
        else:
            # Repartition by bucket before embedding to avoid shuffling the vectors.
            entries = self._embedded(parquet.repartition_by_bucket(snapshot, "id"))
        entries = entries.withColumns(
            {
                "embedding": F.when(F.col("live"), F.col("embedding")),
                "embedded_version": F.col("commit_version"),
                "revision": F.lit(None),
            }
        )
        layer = self.store.write_layer("entries", entries, in_buckets=True)
        self._start_from(
            layer,
            with_keywords=True,
            synced_version=synced_version,
            may_have_pending=is_hosted,
        )

    def _start_from(
        self, layer: str, with_keywords: bool, **properties: object
    ) -> None:
        entries = self.store.read_layer("entries", layer)
        invalid_ids = (
            entries.groupBy("id")
            .count()
            .filter(F.col("id").isNull() | (F.col("count") > 1))
        )
        live_chunks = parquet.ensure_parallelism(entries, layer).filter(
            ~F.col("live").eqNullSafe(False)
        )
        invalid, layers = run_concurrently(
            self.store.spark,
            invalid_ids.first,
            lambda: self.keywords.whole_layers(live_chunks) if with_keywords else {},
        )
        if invalid:
            raise ValueError(
                f"chunk ids must be unique and not null, but {invalid['count']} chunks have {invalid['id']!r}"
            )
        self.store.commit(
            {"entries": layer, **layers}, model=self.embedder.name, **properties
        )

    def _effective_updates(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each id, unless the stored entry is at least as recent.

        The stored embedding is reused if the text is unchanged. ``posted`` holds the previously indexed values.
        """
        latest_changes = materialize(resolve_latest_changes(changes))
        stored = prefilter_by_keys(self._entries(), latest_changes, ["id"], unique=True)
        reusable = F.when(F.col("text") == F.col("old.text"), F.col("old"))
        return materialize(
            latest_changes.join(
                stored.select("id", F.struct("*").alias("old")), "id", "left"
            )
            .filter(
                F.col("old.commit_version").isNull()
                | (precedence_key() > precedence_key("old"))
            )
            .withColumns(
                {
                    name: reusable[name]
                    for name in ("embedding", "embedded_version", "model", "pending")
                }
            )
            .withColumn(
                "posted",
                F.when(
                    F.col("old.live"),
                    F.struct(*[f"old.{name}" for name in _KEYWORD_INDEX_COLUMNS]),
                ),
            )
            .drop("old")
        )

    def _with_vectors(self, updates: DataFrame) -> DataFrame:
        needs_embedding = F.col("live") & ~F.col("pending").eqNullSafe(False)
        embedded = self._embedded(updates.filter(needs_embedding)).withColumn(
            "embedded_version", F.col("commit_version")
        )
        return embedded.unionByName(updates.filter(~needs_embedding))

    def _answered_at_last(self, updates: DataFrame) -> DataFrame | None:
        """Retry embedding the pending entries not in ``updates``. Return those that succeed, or None if none do."""
        if not self.store.properties.get("may_have_pending"):
            return None
        pending = materialize(self.pending_chunks.join(updates, "id", "left_anti"))
        if pending.isEmpty():
            return None
        embedded = (
            self._embedded(pending)
            .filter(~F.col("pending"))
            .withColumn("live", F.lit(True))
        )
        return None if embedded.isEmpty() else embedded

    def _as_next_revision(self, entries: DataFrame) -> DataFrame:
        return entries.withColumn("revision", F.lit(self.revision + 1))

    def _keyword_layers(self, updates: DataFrame) -> Layers:
        if not self.keywords.exists:
            return {}
        changed = updates.filter(
            ~F.col("posted").eqNullSafe(
                F.when(F.col("live"), F.struct(*_KEYWORD_INDEX_COLUMNS))
            )
        )
        return self.keywords.changed_layers(
            changed.filter("live"), changed.dropna(subset=["posted"]).select("posted.*")
        )
