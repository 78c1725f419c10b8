"""Trie-based edit distance search between many values and many texts within a task, without comparing all pairs.

Values with a common prefix share rows of the edit distance matrix, and a prefix that already exceeds the maximum
distance from a text prunes its whole subtree (Shang and Merrett 1996). Strings must not contain line feeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CODE_POINT_RADIX = 1 << 21
_STEPS_PER_BATCH = 1 << 17


class PackedStrings(NamedTuple):
    """Strings packed into a contiguous array of code points, each terminated by a line feed."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> PackedStrings:
        code_points = np.frombuffer(
            "\n".join([*strings.to_pylist(), ""]).encode("utf-32-le"), "<i4"
        )
        ends = np.flatnonzero(code_points == ord("\n"))
        return cls(code_points, np.append(0, ends[:-1] + 1), ends)


class Trie:
    """A trie of values under consecutively numbered roots. Equal values under a root share an id in ``leaf``."""

    def __init__(self, roots: np.ndarray, values: pa.ChunkedArray) -> None:
        dedup_keys = (
            roots * len(values)
            + pc.dictionary_encode(values.combine_chunks()).indices.to_numpy()
        )
        _, self.value_of_leaf, self.leaf = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        self._built, self._deeper = [], _build_levels(
            roots[self.value_of_leaf], PackedStrings.of(values.take(self.value_of_leaf))
        )

    def near(
        self,
        texts: PackedStrings,
        max_edits: int,
        text_ids: np.ndarray,
        roots: np.ndarray,
        initial_edits: np.ndarray,
    ) -> Iterator:
        """Yield (text id, leaf id, edit count) arrays for values under each text's root that fuzzy-match its prefix.

        Edit counts include ``initial_edits`` and do not exceed ``max_edits``.
        """
        # A band holds the edit distances from a node to the text prefixes within ``max_edits`` of its length.
        offsets = np.arange(-max_edits, max_edits + 1)[:, None]
        stack = [
            (
                0,
                text_ids,
                roots,
                np.where(offsets < 0, max_edits + 1, initial_edits + offsets).astype(
                    np.int16
                ),
            )
        ]
        while stack:
            depth, text_ids, nodes, band = stack.pop()
            if depth == len(self._built):
                self._built.append(next(self._deeper))
            leaf_ids, bounds, edge_chars = self._built[depth]
            child_counts = bounds[nodes + 1] - bounds[nodes]
            if child_counts.sum() > _STEPS_PER_BATCH and len(nodes) > 1:
                halves = slice(len(nodes) // 2), slice(len(nodes) // 2, None)
                stack += [
                    (depth, text_ids[half], nodes[half], band[:, half])
                    for half in halves
                ]
                continue
            if len(terminal := np.flatnonzero(leaf_ids[nodes] >= 0)):
                yield text_ids[terminal], leaf_ids[nodes[terminal]], band.take(
                    terminal, axis=1
                ).min(axis=0)

            parents = np.repeat(np.arange(len(nodes)), child_counts)
            children = (bounds[nodes + 1] - child_counts.cumsum())[parents] + np.arange(
                len(parents)
            )
            text_chars = texts.letters.take(
                np.minimum(
                    texts.starts[text_ids] + depth + offsets, texts.ends[text_ids]
                ),
                mode="clip",
            )
            band = _next_band(
                band.take(parents, axis=1),
                text_chars.take(parents, axis=1) != edge_chars[children],
            )
            if len(candidates := np.flatnonzero(band.min(axis=0) <= max_edits)):
                stack.append(
                    (
                        depth + 1,
                        text_ids[parents[candidates]],
                        children[candidates],
                        band.take(candidates, axis=1),
                    )
                )


def _build_levels(
    nodes: np.ndarray, values: PackedStrings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per depth: each node's leaf id (or -1), the index bounds of its children, and their edge code points."""
    value_ids = np.arange(len(nodes))
    num_nodes = nodes.max() + 1
    for depth in count():
        leaf_ids = np.full(num_nodes, -1)
        is_terminal = values.starts[value_ids] + depth == values.ends[value_ids]
        leaf_ids[nodes[is_terminal]] = value_ids[is_terminal]
        value_ids = value_ids[~is_terminal]
        nodes = nodes[~is_terminal]
        edges, nodes = np.unique(
            nodes * _CODE_POINT_RADIX
            + values.letters[values.starts[value_ids] + depth],
            return_inverse=True,
        )
        parents, edge_chars = np.divmod(edges, _CODE_POINT_RADIX)
        yield leaf_ids, np.searchsorted(
            parents, np.arange(num_nodes + 1)
        ), edge_chars.astype(np.int32)
        num_nodes = len(edges)


def _next_band(prev_band: np.ndarray, is_mismatch: np.ndarray) -> np.ndarray:
    band = prev_band + is_mismatch
    np.minimum(band[:-1], prev_band[1:] + 1, out=band[:-1])
    for i in range(1, len(band)):
        np.minimum(band[i], band[i - 1] + 1, out=band[i])
    return band
