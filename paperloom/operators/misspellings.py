"""Fuzzy substring matching of dictionary values in texts, within a small edit distance and without a cross join.

Given d + 1 non-overlapping n-grams of a value, d edits leave at least one intact (the pigeonhole principle). Each value
is split into n-grams of several widths, and the d + 1 that are rarest in the texts are selected. A text is then checked
only in a window around each occurrence of a selected n-gram.

Values that differ in only a few digits have no rare n-grams. When a hot n-gram would pair many values with many texts,
the pairs are never generated: both sides are co-partitioned into tiles of bounded size, where the texts are matched
against a trie of the values.

Spark estimates the size of n-grams and matches from their compressed source files, and would broadcast data that is a
hundred times larger. Every join here therefore has a strategy hint, and only data measured to be small passes through
the driver.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.text import normalize_whitespace, fingerprint
from paperloom.operators.edit_trie import PackedStrings, Trie
from paperloom.operators.groups import top_k
from paperloom.operators.joins import (
    fits_broadcast,
    lookup,
    union_all,
    with_opaque_column,
)
from paperloom.operators.tasks import Batches, coalesce_batches, map_batches
from paperloom.session import materialize

MAX_DISTANCE = 2
MIN_LENGTH = 10

# N-gram widths, as multiples of the width that the shortest value allows.
_NGRAM_WIDTHS = (1, 2, 4, 8)
# Long values have enough wide n-grams to choose from, so they skip narrower widths that yield more n-gram sets than this.
_MAX_SETS = 8
# N-grams that occur at most this often in the texts are treated as equally rare, so their counts are not looked up.
_RARE_NGRAM_OCCURRENCES = 2
# An n-gram is hot if it produces more (occurrence, value) pairs than this.
_MOST_PAIRS = 16
# A task handles about this many code points of a hot n-gram's texts, and the same number from its values.
_TILE_LETTERS = 2_000_000
_MATCHES_PER_BATCH = 10_000


def find_fuzzy_mentions(
    questions: DataFrame,
    text: str,
    dictionary: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Join each question to every ``value_dictionary`` row whose value it contains within ``max_distance`` edits.

    ``distance`` is the minimum Levenshtein distance, in code points, between the whole value and any substring of the
    text. Both are lowercased, with whitespace collapsed. Values shorter than ``min_length`` would match nearly
    anything and are excluded. No other match is missed.
    """
    if not 0 <= max_distance < min_length:
        raise ValueError(
            "the greatest distance must be at least 0 and less than the least length"
        )
    questions = _normalise_and_filter(
        questions, text, "asked", min_length - max_distance
    )
    texts = _with_surrogate_id(
        _repartition_by_key(questions.select("asked"), "asked").distinct(), "asked_key"
    )
    dictionary = _with_surrogate_id(
        _normalise_and_filter(dictionary, "value", "sought", min_length), "sought_key"
    )
    values = dictionary.select("sought_key", "sought")
    candidates = candidate_places(
        texts, values, max_distance + 1, min_length // (max_distance + 1)
    )

    # A match begins within ``max_distance`` of ``start``. Left-pad with line feeds, which normalized text never contains.
    padded_text = F.concat(F.lit("\n" * 2 * max_distance), "asked")
    value_length = F.length("sought")
    window = F.substring(
        padded_text, F.col("start") + max_distance + 1, value_length + 2 * max_distance
    )
    unscored = _merged(
        candidates.filter(F.isnull("distance")).distinct(), texts, "asked_key"
    )
    scored = with_opaque_column(
        with_opaque_column(unscored, "window", window),
        "distance",
        _substring_edit_distance(max_distance),
    )
    matches_by_pair = (
        union_all([candidates, scored])
        .filter(F.col("distance") >= 0)
        .groupBy("asked_key", "sought_key")
    )
    matches = _merged(
        dictionary.drop("sought"),
        matches_by_pair.agg(F.min("distance").alias("distance")),
        "sought_key",
    )
    questions, text_keys = (
        df.withColumn("asked", fingerprint("asked")) for df in (questions, texts)
    )
    return _merged(_merged(questions, text_keys, "asked"), matches, "asked_key").drop(
        "asked", "asked_key", "sought_key"
    )


def candidate_places(
    asked: DataFrame, sought: DataFrame, pieces: int, least_width: int
) -> DataFrame:
    """Generate candidate matches: the text key, value key, value and ``start`` offset implied by a shared n-gram.

    For hot n-grams, return only the keys of verified matches, with their ``distance`` instead.
    """
    widths = [least_width * factor for factor in _NGRAM_WIDTHS]
    value_length = F.length("sought")

    def explode_ngrams(
        rows: DataFrame, side: str, ngrams_by_width: dict[int, Column]
    ) -> DataFrame:
        ngram_structs = [
            F.struct(F.lit(width).alias("width"), ngrams.alias("grams"))
            for width, ngrams in ngrams_by_width.items()
        ]
        ngram_arrays = rows.select(f"{side}_key", F.inline(F.array(*ngram_structs)))
        exploded = ngram_arrays.select(
            f"{side}_key", "width", F.posexplode("grams").alias("number", "gram")
        )
        return exploded.withColumn("gram", F.xxhash64("gram"))

    def extract_disjoint_ngrams(width: int) -> Column:
        is_eligible = (value_length >= width * pieces) & (
            (value_length <= width * pieces * _MAX_SETS) | F.lit(width == widths[-1])
        )
        return F.when(
            is_eligible, F.regexp_extract_all("sought", F.lit(f"(?s).{{{width}}}"), 0)
        )

    def extract_overlapping_ngrams(width: int) -> Column:
        return F.regexp_extract_all("asked", F.lit(f"(?s)(?=(.{{{width}}}))."), 1)

    # Repartition the values by key before splitting them, so selecting their rarest n-grams needs no shuffle.
    sought = _repartition_by_key(sought, "sought_key")
    value_ngrams = explode_ngrams(
        sought, "sought", {width: extract_disjoint_ngrams(width) for width in widths}
    )
    text_ngrams = explode_ngrams(
        asked, "asked", {width: extract_overlapping_ngrams(width) for width in widths}
    ).drop("width")
    ngram_counts = materialize(text_ngrams.groupBy("gram").count())

    ngrams_with_counts = value_ngrams.join(
        _with_join_hint(ngram_counts.filter(F.col("count") > _RARE_NGRAM_OCCURRENCES)),
        "gram",
        "left",
    ).fillna({"count": 0})
    rarest_ngrams = _merged(
        _select_rarest_ngrams(ngrams_with_counts, pieces), ngram_counts, "gram"
    )
    # Each value has only a few n-grams, so this join needs no skew handling and can reuse the values' partitioning.
    rarest_ngrams = materialize(rarest_ngrams.join(sought.hint("merge"), "sought_key"))

    tile_plan = materialize(_plan_ngram_tiles(rarest_ngrams, pieces - 1))
    cold_ngrams = _with_join_hint(tile_plan.filter("NOT is_crowded").select("gram"))
    hot_ngrams = _with_join_hint(tile_plan.filter("is_crowded"))
    ngram_matches = _merged(
        text_ngrams.join(cold_ngrams, "gram"),
        rarest_ngrams.join(cold_ngrams, "gram"),
        "gram",
    )
    start_offsets = ngram_matches.select(
        "asked_key",
        "sought_key",
        "sought",
        (F.col("number") - F.col("offset")).alias("start"),
    )
    candidates = start_offsets.filter(F.col("start") > -pieces)

    hot_occurrences = _merged(text_ngrams.join(hot_ngrams, "gram"), asked, "asked_key")
    hot_values = rarest_ngrams.join(hot_ngrams, "gram")
    total_chars = tile_plan.filter("is_crowded").agg(F.sum("letters")).first()[0] or 0
    return materialize(
        union_all(
            [
                candidates,
                _meet_in_tiles(hot_occurrences, hot_values, total_chars, pieces - 1),
            ]
        )
    )


def _select_rarest_ngrams(ngrams_with_counts: DataFrame, pieces: int) -> DataFrame:
    """Select each value's ``pieces`` rarest n-grams at the width with the lowest total count; ties go to the widest."""
    rarest_per_width = top_k(
        ngrams_with_counts, ["sought_key", "width"], ["count", "number"], pieces
    )
    total_count = F.sum("count").over(Window.partitionBy("sought_key", "width"))
    best_width = F.min_by("width", F.struct("total", -F.col("width"))).over(
        Window.partitionBy("sought_key")
    )
    rarest_ngrams = (
        rarest_per_width.withColumn("total", total_count)
        .withColumn("best", best_width)
        .filter("width = best")
    )
    return rarest_ngrams.select(
        "sought_key", (F.col("number") * F.col("width")).alias("offset"), "gram"
    )


def _plan_ngram_tiles(rarest_ngrams: DataFrame, most: int) -> DataFrame:
    """Compute each n-gram's match extent (``back`` and ``ahead``) and number of text ``blocks`` and value ``shards``."""
    ngram_stats = rarest_ngrams.groupBy("gram", "count").agg(
        (F.col("count") * F.count("*") > _MOST_PAIRS).alias("is_crowded"),
        (F.max("offset") + most).alias("back"),
        (F.max(F.length("sought") - F.col("offset")) + most).alias("ahead"),
        F.sum(F.length("sought")).alias("letters"),
    )
    text_chars = F.col("count") * (F.col("back") + F.col("ahead"))
    value_chars = F.col("letters")
    num_blocks = F.ceil(text_chars / _TILE_LETTERS)
    num_shards = F.ceil(value_chars / _TILE_LETTERS)
    size_cols = {
        "blocks": num_blocks,
        "shards": num_shards,
        "letters": text_chars * num_shards + value_chars * num_blocks,
    }
    return ngram_stats.withColumns(size_cols).drop("count")


def _meet_in_tiles(
    places: DataFrame, values: DataFrame, letters: int, most: int
) -> DataFrame:
    """Find matches for hot n-grams. Each pair of an occurrence block and a value shard is one tile, run in one task."""

    def assign_tiles(
        rows: DataFrame, side: str, position: Column, hash_dim: str, replicate_dim: str
    ) -> DataFrame:
        window_start = F.greatest(position - F.col("back"), F.lit(0))
        salted = rows.withColumn(
            hash_dim, F.pmod(F.xxhash64(f"{side}_key", position), F.col(f"{hash_dim}s"))
        )
        return salted.withColumn(
            replicate_dim,
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_dim}s") - 1)),
        ).select(
            F.xxhash64("gram", "block", "shard").alias("tile"),
            f"{side}_key",
            F.reverse(
                F.substring(side, window_start + 1, position - window_start)
            ).alias("back"),
            F.substring(side, position + 1, F.col("ahead")).alias("ahead"),
        )

    text_blocks = assign_tiles(places, "asked", F.col("number"), "block", "shard")
    value_shards = assign_tiles(values, "sought", F.col("offset"), "shard", "block")
    num_partitions = max(
        letters // _TILE_LETTERS, places.sparkSession.sparkContext.defaultParallelism
    )
    copartitioned = union_all([text_blocks, value_shards]).repartition(
        num_partitions, "tile"
    )
    matches = map_batches(
        copartitioned,
        partial(_match_tiles, most),
        "asked_key long, sought_key array<long>, distance int",
    )
    return matches.withColumn("sought_key", F.explode("sought_key"))


def _match_tiles(most: int, batches: Batches) -> Batches:
    """Match each occurrence against its tile's values: forward from the n-gram, then backward with the remaining edits."""
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches)
    values = table.filter(table["sought_key"].is_valid()).combine_chunks()
    tile_ids, roots = np.unique(values["tile"].to_numpy(), return_inverse=True)
    # Values are hash-partitioned, so a shard may be empty.
    occurrences = table.filter(
        table["asked_key"].is_valid().to_numpy() & np.isin(table["tile"], tile_ids)
    ).combine_chunks()
    if not len(occurrences):
        return
    forward_trie = Trie(roots, values["ahead"])
    forward_texts = PackedStrings.of(occurrences["ahead"])
    backward_trie = Trie(forward_trie.leaf, values["back"])
    backward_texts = PackedStrings.of(occurrences["back"])
    # Values that differ only in case or whitespace end in the same leaf.
    leaf_groups = pa.table(
        [backward_trie.leaf, values["sought_key"]], ["leaf", "key"]
    ).group_by("leaf", use_threads=False)
    keys_by_leaf = leaf_groups.aggregate([("key", "list")]).sort_by("leaf")["key_list"]
    initial_states = (
        np.arange(len(occurrences)),
        np.searchsorted(tile_ids, occurrences["tile"].to_numpy()),
        np.zeros(len(occurrences), int),
    )

    def generate_matches() -> Batches:
        for forward_states in forward_trie.near(forward_texts, most, *initial_states):
            for occurrence_indices, leaves, distances in backward_trie.near(
                backward_texts, most, *forward_states
            ):
                keys = occurrences["asked_key"].take(
                    occurrence_indices
                ), keys_by_leaf.take(leaves)
                matches = pa.table(
                    [*keys, distances.astype(np.int32)],
                    ["asked_key", "sought_key", "distance"],
                )
                yield from matches.to_batches()

    yield from coalesce_batches(generate_matches(), _MATCHES_PER_BATCH)


def _merged(rows: DataFrame, details: DataFrame, key: str) -> DataFrame:
    return lookup(rows.hint("merge"), details, [key], "inner")


def _with_join_hint(side: DataFrame) -> DataFrame:
    """Hint a broadcast join if this side's measured size allows it, and a sort-merge join otherwise."""
    return side.hint("broadcast" if fits_broadcast(side) else "merge")


def _normalise_and_filter(
    rows: DataFrame, text: str, name: str, min_length: int
) -> DataFrame:
    """Add the normalized text as column ``name`` and keep the rows where it has at least ``min_length`` characters."""
    return with_opaque_column(rows, name, normalize_whitespace(F.lower(text))).filter(
        F.length(name) >= min_length
    )


def _with_surrogate_id(rows: DataFrame, key: str) -> DataFrame:
    """Add a numeric surrogate key, which is much cheaper to shuffle than a digest. Materializing keeps it stable."""
    return materialize(rows.withColumn(key, F.monotonically_increasing_id()))


def _repartition_by_key(texts: DataFrame, key: str) -> DataFrame:
    # Set the partition count explicitly: AQE would size partitions by the texts, which are much smaller than their n-grams.
    return texts.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _substring_edit_distance(most: int) -> Column:
    """Return the minimum edit distance between ``sought`` and a substring of ``window``, or null if it exceeds ``most``.

    Shifting either end of the substring by one position costs an edit, so only a few substrings need to be checked.
    """
    shifts = range(-most, most + 1)
    shift_pairs = [
        (start_shift, end_shift)
        for start_shift in shifts
        for end_shift in shifts
        if abs(start_shift) + abs(end_shift) <= most
    ]
    substrings = [
        F.substring(
            "window",
            most + start_shift + 1,
            F.length("sought") - start_shift + end_shift,
        )
        for start_shift, end_shift in shift_pairs
    ]
    return F.array_min(
        F.array_remove(
            F.array(
                *[F.levenshtein("sought", substring, most) for substring in substrings]
            ),
            -1,
        )
    )
