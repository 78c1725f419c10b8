"""Storage for keyword search: segments, plus tombstones for the chunks deleted since they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.operators.joins import broadcast_if_small, fits_broadcast, union_all
from paperloom.search import postings
from paperloom.search.keywords import TermView
from paperloom.search.merging import merged_segments
from paperloom.search.postings import END_OF_SEGMENT, DOC_METADATA_COLUMNS, WHOLE_CHUNK
from paperloom.search.ranking import SearchFilter
from paperloom.sources.layers import LayeredStore, LayeredTable, Layers, merge_counts

KEYWORD_TABLES = {
    # Segments are sorted by term, so small pages let a scan for a few terms skip nearly all the others.
    "segments": LayeredTable(postings.segment_schema(), page_rows=256),
    "retired": LayeredTable("segment bigint, place int", union_all),
    "term_counts": LayeredTable(
        "term string, frequency int, chunks bigint", merge_counts("chunks")
    ),
}

# Once the ratio of deleted to live chunks reaches this threshold, a merge includes all segments regardless of size.
_MAX_DELETED_RATIO = 0.5


class KeywordIndex:
    """Reads a store's ``KEYWORD_TABLES`` and prepares new layers for the caller to commit."""

    def __init__(self, store: LayeredStore) -> None:
        self._store = store

    @property
    def exists(self) -> bool:
        return bool(self._store.layers("segments"))

    def can_filter(self, search_filter: SearchFilter) -> bool:
        return search_filter.values.keys() <= set(DOC_METADATA_COLUMNS)

    def term_counts(self) -> DataFrame:
        return self._store.read("term_counts")

    def term_view(self, condition: str, search_filter: SearchFilter) -> TermView:
        counts = self.term_counts()
        blocks = self.blocks(condition, search_filter)
        term_stats = postings.term_statistics(counts.filter(condition))
        return TermView(
            blocks, term_stats, *postings.corpus_size(counts), is_stored=True
        )

    def blocks(self, condition: str, search_filter: SearchFilter) -> DataFrame:
        """Return the segments filtered to terms matching a SQL condition, in the format ``search_segments`` expects."""
        rows = self._store.read("segments").filter(
            F.expr(condition) | F.col("term").isin(WHOLE_CHUNK, END_OF_SEGMENT)
        )
        rows = postings.with_scope(rows, search_filter)
        if not self._store.layers("retired"):
            return rows
        tombstones = (
            self._store.read("retired")
            .groupBy("segment")
            .agg(F.collect_set("place").alias("retired"))
        )
        if fits_broadcast(tombstones):
            rows = rows.join(F.broadcast(tombstones), "segment", "left")
        else:
            # A shuffle join can scatter a segment's rows across partitions, so repartition and sort afterwards.
            header_tombstones = tombstones.withColumn("term", F.lit(WHOLE_CHUNK))
            rows = rows.join(header_tombstones, ["segment", "term"], "left")
            rows = rows.repartition("segment").sortWithinPartitions("segment", "term")
        return rows.withColumn(
            "retired", F.when(F.col("term") == WHOLE_CHUNK, F.col("retired"))
        )

    def whole_layers(self, chunks: DataFrame) -> Layers:
        """Build layers that replace all existing ones. Each text is tokenized only once."""
        layer = self._store.write_layer(
            "segments", postings.segments(chunks, self._store.version)
        )
        counts = postings.term_counts(
            self._store.read_layer("segments", layer), F.lit(1)
        )
        return {"segments": layer, "retired": None, "term_counts": counts}

    def changed_layers(self, added: DataFrame, removed: DataFrame) -> Layers:
        """Build incremental layers that delete the ``removed`` chunks (as previously indexed) and insert ``added``."""
        layer = self._store.write_layer(
            "segments", postings.segments(added, self._store.version)
        )
        signed_segments = [
            self._store.read_layer("segments", layer).withColumn("sign", F.lit(1)),
            postings.segments(removed).withColumn("sign", F.lit(-1)),
        ]
        headers = self._store.read("segments").filter(F.col("term") == WHOLE_CHUNK)
        ordinals = headers.select("segment", F.posexplode("ids").alias("place", "id"))
        return {
            "segments": layer,
            "retired": ordinals.join(
                broadcast_if_small(removed.select("id")), "id", "left_semi"
            ),
            "term_counts": postings.term_counts(
                union_all(signed_segments), F.col("sign")
            ),
        }

    def merged_layers(self) -> tuple[Layers, list[str]]:
        """Compact the segments if they span too many layers. Return the merged layers and the ones they replace."""
        layers_to_merge = self._store.due_for_merging(self._store.layers("segments"))
        if not layers_to_merge:
            return {}, []
        tombstones, (live_count, _) = self._store.read(
            "retired"
        ).distinct(), postings.corpus_size(self.term_counts())
        if tombstones.count() >= live_count * _MAX_DELETED_RATIO:
            layers_to_merge = self._store.layers("segments")
        rows = union_all(
            self._store.read_layer("segments", layer) for layer in layers_to_merge
        )
        segment_ids = rows.filter(F.col("term") == WHOLE_CHUNK).select("segment")
        layers = {
            "segments": merged_segments(
                rows,
                tombstones.join(segment_ids, "segment", "left_semi"),
                self._store.version,
            ),
            "retired": tombstones.join(segment_ids, "segment", "left_anti"),
        }
        return layers, layers_to_merge + self._store.layers("retired")
